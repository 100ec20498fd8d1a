"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

WORDS = ["the", "of", "river", "stone", "Light", "paper", "été", "walks", "ñandú", "green", "over", "under", "seven", "wind"]


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", str(rng.randrange(50))]) for _ in range(size))


def odd_documents(seed: int = 1, count: int = 60) -> list[tuple[int | None, str | None, str]]:
    """Rows (doc_id, text, score): copies, near copies, a shared passage, and odd texts.

    The column ``score`` has the name of a result column.
    """
    rng = random.Random(seed)
    passage, base = sentence(rng, 30), sentence(rng, 120)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "a b c d", "ß😀 \x00 x", "De " * 300, base, base, base.upper()]
    for _ in range(6):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    while len(texts) < count:
        own = sentence(rng, rng.randrange(20, 90))
        texts.append(f"{own}\n{passage}\n{own[:50]}" if rng.random() < 0.4 else own)
    return [(k, text, "extra") for k, text in enumerate(texts)]


COLUMNS = "doc_id long, text string, score string"
