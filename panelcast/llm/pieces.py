"""SentencePiece-style encoding and decoding: the likeliest split of a text into pieces.

The vocabulary's pieces lie in a double-array trie.  All pieces that start anywhere in a batch
of words are found by walking the trie from all places at once, and the Viterbi recursion then
picks the split with the highest sum of log scores.  Characters without a piece fall back to
byte pieces, so decoding gives back every text exactly.

Pieces hold a space only at their start, so a text splits into words that are encoded once each
per batch.  A null text has no pieces (null stays null in decoding); an empty text has none.  The
marker character U+2581 in a text counts as a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.bytespans import blocks, prefix_sums, span_hashes
from panelcast.llm.corpus import read_table

MARKER = "▁"


class Trie(NamedTuple):
    """Double-array trie: the child of node s by byte c is base[s] + c if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for text, number in pieces.items():
        node = 0
        for byte in text:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        ends[node] = number
    size = 4 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    check[0] = 0
    slot, lowest, found, queue = {0: 0}, 1, 1, [0]
    for node in queue:
        own = sorted(children[node])
        piece[slot[node]] = ends.get(node, -1)
        if not own:
            continue
        while check[lowest] >= 0:
            lowest += 1
        span, start, low = 4096, lowest - own[0], max(lowest, found - 1024)
        while len(own) > 1 or start < 1:
            free = np.flatnonzero(check[low : low + span] < 0) + low - own[0]
            fits = free > 0
            for byte in own:
                fits &= check[np.minimum(free + byte, len(check) - 1)] < 0
            if fits.any():
                start = int(free[np.argmax(fits)])
                found = start + own[0]
                break
            span *= 2
        base[slot[node]] = start
        for byte in own:
            child = children[node][byte]
            slot[child] = start + byte
            check[start + byte] = slot[node]
            queue.append(child)
    used = int(np.flatnonzero(check >= 0)[-1]) + 257
    return Trie(*(np.r_[x[:used], np.full(max(0, used - len(x)), fill)].astype(np.int32) for x, fill in ((base, 0), (check, -1), (piece, -1))))


class Vocabulary:
    """Pieces with log scores, loaded from a sentencepiece model file."""

    def __init__(self, pieces: list[str], scores: list[float], byte_pieces: dict[int, int], skipped: set[int] = frozenset()):
        """``byte_pieces`` maps each byte to its piece; ``skipped`` are control pieces."""
        self.text = [b"" if k in skipped else p.replace(MARKER, " ").encode() for k, p in enumerate(pieces)]
        for byte, number in byte_pieces.items():
            self.text[number] = bytes([byte])
        as_bytes = set(byte_pieces.values())
        own = {p: k for k, p in enumerate(self.text) if p and k not in as_bytes}
        if any(b" " in p.lstrip(b" ") for p in own):
            raise ValueError("a piece holds a space after its start")
        self.trie = build_trie(own)
        self.scores = np.asarray(scores, float)
        self.unknown = min(self.scores[list(own.values())], default=0.0) - 10.0
        self.bytes = np.array([byte_pieces[b] for b in range(256)])
        self.sizes = np.array([len(p) for p in self.text])
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.joined = np.frombuffer(b"".join(self.text), np.uint8)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``.model`` file.

        Scores of a merge-based model are ranks (0, -1, -2, ...), not logarithms.  Its pieces get
        log scores by Zipf's law instead: the chance of a piece is proportional to 1 / (rank + 1).
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(k) for k in ids])
        byte_pieces = {int(model.id_to_piece(k)[3:5], 16): k for k in ids if model.is_byte(k)}
        skipped = {k for k in ids if model.is_control(k) or model.is_unknown(k) or model.is_unused(k)}
        if scores.min() < -1000:
            scores = -np.log1p(-scores)
            plain = [k for k in ids if k not in skipped and not model.is_byte(k)]
            scores -= np.log(np.exp(scores[plain]).sum())
        return cls([model.id_to_piece(k) for k in ids], list(scores), byte_pieces, skipped)

    def _split_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of the words data[offsets[k]:offsets[k + 1]]: ids, and where each starts."""
        size = len(data)
        last = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        within = np.arange(size) - np.repeat(offsets[:-1], np.diff(offsets))
        lead = (data & 0xC0) != 0x80
        place = np.flatnonzero(lead).astype(np.int32)
        width = np.diff(place, append=np.int32(size))
        single = np.zeros(size, bool)
        step = np.zeros(size, np.int32)
        step[place] = width
        begins, lengths, numbers = [], [], []
        at, state, depth = place, np.zeros(len(place), np.int32), 0
        while len(at):
            target = self.trie.base[state] + data[at + depth]
            alive = (self.trie.check[target] == state) & (self.trie.base[state] > 0)
            at, state, depth = at[alive], target[alive], depth + 1
            number = self.trie.piece[state]
            found = number >= 0
            begins.append(at[found])
            lengths.append(np.full(found.sum(), depth, np.int32))
            numbers.append(number[found])
            single[at[found & (step[at] == depth)]] = True
            more = at + depth < last[at]
            at, state = at[more], state[more]
        alone = place[~single[place]]
        begins.append(alone)
        lengths.append(step[alone])
        numbers.append(np.full(len(alone), -1, np.int32))
        begin, length, number = map(np.concatenate, (begins, lengths, numbers))
        score = np.where(number >= 0, self.scores[number], self.unknown)
        narrow = np.uint16 if len(within) and within.max() < 1 << 16 else np.int64  # sorted by radix
        order = np.argsort(within[begin].astype(narrow), kind="stable")
        begin, length, number, score = begin[order], length[order], number[order], score[order]
        steps = np.flatnonzero(np.r_[True, np.diff(within[begin]) > 0, True]) if len(begin) else np.zeros(1, int)
        # Scores at the places between bytes; word k uses places offsets[k] + k onwards.
        word = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
        source = begin + word[begin]
        end = source + length
        best = np.full(size + len(offsets), -np.inf)
        best[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
        back = np.full(len(best), -1, np.int32)
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            total = best[source[low:high]] + score[low:high]
            better = np.flatnonzero(total > best[end[low:high]])
            best[end[low + better]] = total[better]
            back[end[low + better]] = low + better
        owner, edges = [], []
        current, own = offsets[1:] + np.arange(len(offsets) - 1), np.arange(len(offsets) - 1)
        while len(own):
            edge = back[current]
            live = edge >= 0
            own, edge = own[live], edge[live]
            owner.append(own)
            edges.append(edge)
            current = source[edge]
        owner, edge = np.concatenate(owner)[::-1], np.concatenate(edges)[::-1]
        order = np.argsort(owner, kind="stable")
        owner, edge = owner[order], edge[order]
        spread = np.where(number[edge] < 0, length[edge], 1)
        part = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
        edge = np.repeat(edge, spread)
        ids = np.where(number[edge] < 0, self.bytes[data[begin[edge] + part]], number[edge])
        return ids, np.r_[0, np.cumsum(np.bincount(owner, spread, len(offsets) - 1).astype(np.int64))]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of piece ids, one for each text."""
        texts = pc.replace_substring(texts.fill_null(""), MARKER, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        out = []
        for block in blocks(texts, 1_000_000):
            data, count = block.data, len(block.offsets) - 1
            space = data == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
            start = np.flatnonzero(begins)
            bounds = np.r_[start, len(data)]
            _, first, inverse = np.unique(span_hashes(prefix_sums(data), start, bounds[1:]), return_index=True, return_inverse=True)
            size = np.diff(bounds)[first]
            offsets = np.r_[0, np.cumsum(size)]
            gather = np.repeat(start[first] - offsets[:-1], size) + np.arange(offsets[-1])
            ids, at = self._split_words(data[gather], offsets) if len(first) else (np.zeros(0, int), np.zeros(1, int))
            many = np.diff(at)[inverse]
            ends = np.r_[0, np.cumsum(many)]
            chosen = ids[np.repeat(at[:-1][inverse] - ends[:-1], many) + np.arange(ends[-1])]
            edge = ends[np.searchsorted(start, block.offsets, "left")]
            out.append(pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(chosen, pa.int32())))
            assert len(edge) == count + 1
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of piece ids; markers become spaces and the first one is dropped."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        numbers = ids.flatten().to_numpy()
        size = self.sizes[numbers]
        ends = np.r_[0, np.cumsum(size)]
        data = self.joined[np.repeat(self.starts[numbers] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = ends[np.r_[0, np.cumsum(lengths)]]
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return pc.if_else(ids.is_valid(), pc.utf8_replace_slice(texts, 0, 1, ""), None)


@cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.load(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Columns doc_id, n_pieces, pieces (ids) and round_trip for every row of docs.

    ``round_trip`` tells whether decoding the pieces gives the text back.  The driver reads the
    model file and sends the trie to the tasks.
    """

    vocabulary = _vocabulary(model_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part.column("text").fill_null("")
                ids = vocabulary.encode(texts)
                same = pc.equal(vocabulary.decode(ids), texts.cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.list_value_length(ids), ids, same], ["doc_id", "n_pieces", "pieces", "round_trip"]
                )
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, n_pieces int, pieces array<int>, round_trip boolean")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every document, by ``piece_bpe_32k.model`` in ``TOKENIZER_DIR`` by default."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_path)
