"""Loading checks the declared schema and keys before any report reads a table."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from partnerlens.sources.tables import KeyViolation, SchemaMismatch, check_key, conform, load_table
from partnerlens.sources import schemas
from tests.builders import frame, store


def test_load_keeps_declared_columns_and_all_rows(spark, sf0001):
    df = load_table(spark, os.path.join(sf0001, "reviews.parquet"), "reviews")
    assert df.schema == schemas.REVIEWS
    raw = spark.read.parquet(os.path.join(sf0001, "reviews.parquet"))
    assert df.count() == raw.count()


def test_undeclared_columns_are_dropped(spark):
    df = frame(spark, "stores", [store(1)]).withColumn("extra", F.lit(1))
    assert conform(df, schemas.STORES, "stores").columns == [f.name for f in schemas.STORES.fields]


def test_missing_or_retyped_column_fails(spark):
    df = frame(spark, "stores", [store(1)])
    with pytest.raises(SchemaMismatch, match="missing column city"):
        conform(df.drop("city"), schemas.STORES, "stores")
    with pytest.raises(SchemaMismatch, match="store_id is int"):
        conform(df.withColumn("store_id", F.col("store_id").cast("int")), schemas.STORES, "stores")


def test_repeated_or_null_key_fails(spark):
    with pytest.raises(KeyViolation, match="occurs 2 times"):
        check_key(frame(spark, "stores", [store(1), store(1), store(2)]), "store_id", "stores")
    with pytest.raises(KeyViolation, match="NULL"):
        check_key(frame(spark, "stores", [store(None), store(2)]), "store_id", "stores")
    check_key(frame(spark, "stores", [store(1), store(2)]), "store_id", "stores")


def test_every_file_must_have_the_declared_columns(spark, tmp_path):
    rows = frame(spark, "reviews", [dict(store_id=1, rating=5)]).coalesce(1)
    for lacking in (rows.drop("rating"), rows.withColumn("store_id", F.col("store_id").cast("int"))):
        for first, second in ((rows, lacking), (lacking, rows)):
            folder = str(tmp_path / uuid.uuid4().hex)
            first.write.parquet(folder)
            second.write.mode("append").parquet(folder)
            with pytest.raises(SchemaMismatch):
                load_table(spark, folder, "reviews", validate_key=True)
