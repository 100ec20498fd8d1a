"""Classifiers by held-out accuracy, URL rules by example, and the whole pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import quality_model, toxicity, url_rules
from panelcast.llm.corpus import read_table


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(("job", "label", "least"), [(quality_model.score_quality, "quality", 0.97), (toxicity.score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    scored = job(spark, data_dir)
    assert scored.count() == read_table(spark, data_dir, "documents").count()
    right = scored.where("held_out").join(read_table(spark, data_dir, "labels"), "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least


def test_models_without_both_classes(spark):
    docs = spark.createDataFrame([("some words", 0), (None, 0)], "text string, label int")
    assert toxicity.fit(docs).intercept < 0
    assert not quality_model.fit_texts(docs).edges
    assert 0 < docs.select(toxicity.toxicity_score(toxicity.fit(docs.where("false")), F.col("text"))).first()[0] < 1


def test_additive_model_finds_an_interaction():
    rng = np.random.default_rng(3)
    values = rng.random((4000, 4))
    label = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(int)
    model = quality_model.fit(values, label, rounds=60)
    assert (0, 1) in model.pairs
    assert ((model.log_odds(values) > 0) == label).mean() > 0.95


def test_url_rules(spark):
    urls = {
        "https://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/1?x=/en/": ("example.net", "/fr/1", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/5#a": ("www.example.com", "/de/5", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://spam-shop.info/win/cash/7": ("spam-shop.info", "/win/cash/7", None, "block"),
        "http://spam-shop.info/help/7": ("spam-shop.info", "/help/7", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # Made-up labels: pages under /win/ with /cash/ are bad, either word alone isn't.
    labelled = [(f"http://h{k % 7}.info/{path}/{k}", path == "win/cash") for k in range(40) for path in ("win/cash", "win/cup", "save/cash", "help")]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(0, next(iter(urls)))], "page_id long, url string")
    found = url_rules.judge_urls(pages, mined).collect()
    assert len(found) == len(urls) + 1
    assert {r.page_id: tuple(r)[1:] for r in found} == dict(enumerate(urls.values()))


def test_pipeline_keeps_columns_and_rows(spark, data_dir):
    import corpus_pipeline

    docs = read_table(spark, data_dir, "documents").limit(150).withColumn("found", F.lit(1)).withColumn("Repeats", F.lit(2)).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        docs = kept.cache()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).where("round_trip").count() == docs.count() > 90
