"""Each stage of the corpus pipeline on a small table. Texts and credentials are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

GOOD = ["river", "stone", "walks", "below", "green", "light", "seven", "songs", "garden", "winter"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, shouted ones, copies and odd rows, with a column that has a name of the operators' own."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    draw = random.Random(3)
    texts = [" ".join(draw.choices(GOOD, k=80)) if k % 4 else "!! ".join(draw.choices(GOOD, k=80)).upper() for k in range(400)]
    texts[1] += " password=abcdef123"
    rows = [(k, text, len(text), f"r{k}") for k, text in enumerate(texts)]
    rows += [(500, texts[2], len(texts[2]), "copy"), (2, texts[2], len(texts[2]), "again"), (None, texts[3], len(texts[3]), "no id"),
             (501, None, None, "null"), (502, "", 0, "empty")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _row string")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id < 400 and doc_id % 2 = 1 or doc_id % 8 = 0").selectExpr(
        "doc_id", "cast(doc_id % 4 != 0 as int) quality").write.parquet(f"{path}/labels.parquet")
    return path


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_quality_keeps_good_texts_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage("quality")(spark, docs, folder)
    ids = [row.doc_id for row in kept.collect() if row.doc_id is not None and row.doc_id < 400]
    assert kept.schema == docs.schema
    assert sum(k % 4 > 0 for k in ids) > 290 and sum(k % 4 == 0 for k in ids) < 5


def test_one_document_of_each_group_stays_with_its_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage("near duplicates")(spark, docs, folder)
    marks = {row._row for row in kept.collect()}
    assert kept.schema == docs.schema
    assert len(marks & {"r2", "again", "copy"}) == 1 and "copy" not in marks
    assert "r3" in marks and "no id" not in marks and len(marks & {"null", "empty"}) == 1


def test_secrets_are_masked(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = {row._row: row for row in stage("secrets")(spark, docs, folder).collect()}
    assert len(masked) == docs.count() and masked["r1"].text.endswith(" [secret]") and masked["r1"].n_chars == len(masked["r1"].text)
    assert masked["null"].text is None


def test_the_whole_pipeline_packs_what_stays(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert len({row.sequence_id for row in found}) == len(found) > 290 and all(row.length <= 2048 for row in found)


def test_an_empty_table_gives_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
