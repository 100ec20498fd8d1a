"""Token counts of texts through a cache of counts by content digest.

A count depends only on the text and the tokenizer file, so it is stored under the SHA-256
digests of both.  Counting joins the texts' digests to the stored counts, encodes one text for
each digest that is missing, and appends the new counts to the cache for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.llm.corpus import read_table
from panelcast.plans.output import run_folder

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"


def _version(tokenizer_path: str) -> str:
    with open(tokenizer_path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@cache
def _encoder(path: str):
    """Function from a list of texts to their token counts, loaded once per worker process."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(x.ids) for x in model.encode_batch(texts, add_special_tokens=False)]


def stored_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer version; none if the cache doesn't exist yet."""
    try:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        found = spark.createDataFrame([], CACHE_SCHEMA)
    return found.where(F.col("tokenizer") == version).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Columns doc_id, n_bytes and n_tokens for every row of ``docs`` (doc_id, text).

    No begin, end or padding tokens are counted.  A null text counts as empty.  Repeated rows
    stay and get equal counts.  ``cache_dir`` must be reachable by all executors, and so must
    ``tokenizer_path`` (a sentencepiece ``.model`` or a tokenizers ``.json`` file).
    """
    spark = docs.sparkSession
    version = _version(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("content"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _encoder(tokenizer_path)
        for batch in batches:
            column, counts = batch.column("text"), []
            for first in range(0, len(column), 64):
                counts += count(column.slice(first, 64).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    misses = (
        texts.select(F.sha2("text", 256).alias("content"), "text")
        .dropDuplicates(["content"])
        .join(stored_counts(spark, cache_dir, version), "content", "left_anti")
    )
    (
        misses.mapInArrow(encoded, "content string, n_tokens long")
        .withColumn("tokenizer", F.lit(version))
        .write.mode("append")
        .parquet(cache_dir)
    )
    return keyed.join(stored_counts(spark, cache_dir, version), "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, cache_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Token count of every document, and whether it is over the context ``limit``.

    The tokenizer defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.  Pass a
    lasting ``cache_dir`` to reuse counts between runs; by default the cache is a new folder.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path, cache_dir or run_folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
