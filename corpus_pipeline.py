"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
same columns; the last returns the encoded texts.  Between stages the documents are written to
shared storage, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_table
from panelcast.llm.decontamination import without_contamination
from panelcast.llm.near_duplicates import without_near_duplicates
from panelcast.llm.pieces import encode_texts
from panelcast.llm.quality_model import learn_quality, quality_score
from panelcast.llm.repeated_passages import without_repeats
from panelcast.llm.storage import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.5."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
