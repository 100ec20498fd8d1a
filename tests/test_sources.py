"""Typed reads: CSV round trip, required columns, missing inputs."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from panelcast.config import MISSING_TOKENS
from panelcast.sources.tables import MissingInputError, load_inputs, read_sales, read_table


def test_csv_round_trip_gives_the_parquet_tables(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    tables = dict(zip(("store_sales", "store_features", "store_info"), load_inputs(spark, d)))
    for name, df in tables.items():
        path = os.path.join(scratch, f"{name}.csv")
        (df.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        back = read_table(spark, path, name, fmt="csv")
        assert back.schema == df.schema
        # text that marks a missing value reads back as null, like an empty field
        expected = df.select(*[F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).alias(f.name)
                               if f.dataType.simpleString() == "string" else F.col(f.name)
                               for f in df.schema.fields])
        assert_same(back, expected.toPandas(), rel=1e-12)


def test_missing_file_fails_clearly(spark, scratch):
    with pytest.raises(MissingInputError, match="store_sales"):
        read_sales(spark, os.path.join(scratch, "nothing.parquet"))


def test_missing_required_column_fails_clearly(spark, scratch):
    path = os.path.join(scratch, "sales.parquet")
    spark.createDataFrame([(1, 2)], "Store long, Dept int").write.parquet(path)
    with pytest.raises(MissingInputError, match="Date"):
        read_sales(spark, path)


def test_optional_columns_added_and_alias_renamed(spark, scratch):
    path = os.path.join(scratch, "sales.parquet")
    spark.createDataFrame([(1, 2, "2021-01-08", 3.5)], "Store long, Dept int, Date string, weekly_sales double") \
        .write.parquet(path)
    df = read_sales(spark, path)
    row = df.first()
    assert row["Weekly_Sales"] == 3.5 and row["IsHoliday"] is None and row["loaded_at"] is None
    assert str(row["Date"]) == "2021-01-08"


def test_csv_exports_give_the_same_table(spark, tmp_path):
    """Made-up exports, one row with a malformed date."""
    from panelcast.plans.ingest import ingest_sales_files

    rows = [(1, 2, "2024-01-05", "10.5", "TRUE", "2024-01-08 00:00:00", "a"), (1, 2, "2024-13-45", "3", "no", "2024-01-08 00:00:00", "a")]
    names = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday", "loaded_at", "source_file"]
    text = spark.createDataFrame(rows, names)
    text.write.option("header", True).csv(str(tmp_path / "c" / "store_sales.csv"))
    text.selectExpr("Store", "CAST(Dept AS int) Dept", "try_cast(Date AS date) Date", "CAST(Weekly_Sales AS double) Weekly_Sales",
                    "IsHoliday", "CAST(loaded_at AS timestamp) loaded_at", "source_file").write.parquet(str(tmp_path / "p" / "store_sales.parquet"))
    found = [sorted(map(tuple, ingest_sales_files(spark, str(tmp_path / kind)).collect())) for kind in ("c", "p")]
    assert found[0] == found[1] and len(found[0]) == 1


def test_jobs_need_only_the_tables_they_read(spark, data_root, scratch):
    from panelcast.plans import preparation

    os.symlink(os.path.join(data_root, "sf0.001", "store_sales.parquet"), os.path.join(scratch, "store_sales.parquet"))
    assert preparation.lag_features(spark, scratch).count() > 0
    with pytest.raises(MissingInputError, match="store_features"):
        preparation.covariate_medians(spark, scratch)
