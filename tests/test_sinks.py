"""JSON export round trip and the store-table refresh."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from partnerlens import Partner
from partnerlens.operators import scorecard
from partnerlens.plans.jobs import SCORECARD_SCHEMA
from partnerlens.session import shared_folder
from partnerlens.sources import sinks
from tests.builders import frame, metric, order, review, store, tables

RUN = Partner("ua", "NORDA", "2025-09-01", "2026-02-11")


def _target(spark, name):
    return shared_folder(spark, "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def _scorecard_tables(spark):
    big = 2**53 + 1
    return tables(
        spark,
        stores=[store(big, "Кав'ярня", None), store(2, "Cafe", "Lviv")],
        orders=[order(1, big, "2026-01-13", name="Кав'ярня", city=None), order(2, 2, "2026-01-20")],
        metrics=[metric(2, "2026-01-26 00:00:00", avail=(0.5, 2))],
        reviews=[review(big, "2026-01-13", comment="Дуже смачно")],
    )


def test_export_ready_values(spark):
    rows = [metric(1, "2026-01-12 00:00:00", acc=(0.9, 3)),
            metric(2**53 + 1, "2026-01-12 10:00:00.120000", acc=(None, 3))]
    out = sinks.export_ready(frame(spark, "store_metrics", rows)).orderBy("store_id").collect()
    assert out[0].metric_ts == "2026-01-12T00:00:00" and out[0].acceptance_value == 0.9
    assert out[1].metric_ts == "2026-01-12T10:00:00.120000" and out[1].acceptance_value is None
    assert out[1].store_id == 2**53 + 1


def test_scorecard_json_round_trip(spark):
    t = _scorecard_tables(spark)
    card = scorecard.store_scorecard(t, RUN)
    target = _target(spark, "export")
    sinks.write_json(card, target)
    sinks.write_json(card, target)  # a second run replaces the folder's contents
    back = sinks.read_json(spark, target, SCORECARD_SCHEMA)
    assert sorted(back.collect()) == sorted(card.collect())
    local = target.replace("file:", "")
    lines = []
    for name in sorted(os.listdir(local)):
        if name.endswith(".json"):
            with open(os.path.join(local, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    assert len(lines) == 3
    text = "\n".join(lines)
    assert "Кав'ярня" in text and "\\u" not in text
    assert f'"store_id":{2**53 + 1}' in text
    assert '"city":null' in text
    assert all(set(json.loads(line)) == set(SCORECARD_SCHEMA.names) for line in lines)


def test_refresh_replaces_only_the_window(spark):
    target = _target(spark, "refresh")
    old = spark.createDataFrame(
        [("2025-12-01", 1, "Old", "X", 1, 1.0, 1.0, None, None, None, None, 0, 0),
         ("2026-01-12", 9, "Gone", "X", 1, 1.0, 1.0, None, None, None, None, 0, 0),
         ("2026-01-19", 9, "Gone", "X", 1, 1.0, 1.0, None, None, None, None, 0, 0)],
        SCORECARD_SCHEMA)
    sinks.refresh_table(old, target, SCORECARD_SCHEMA, partition="period",
                        first="2025-12-01", last="2026-01-25")
    t = _scorecard_tables(spark)
    new = scorecard.store_scorecard(t, RUN)
    got = sinks.refresh_table(new, target, SCORECARD_SCHEMA, partition="period",
                              first="2026-01-12", last="2026-02-08")
    assert sorted(got.collect()) == sorted(new.collect())
    table = sinks.read_table(spark, target, SCORECARD_SCHEMA, "period")
    assert {r.period for r in table.collect()} == {"2025-12-01", "2026-01-12", "2026-01-19", "2026-01-26"}
    assert table.where(F.col("store_id") == 9).count() == 0
    # a repeated run leaves the table unchanged
    again = sinks.refresh_table(new, target, SCORECARD_SCHEMA, partition="period",
                                first="2026-01-12", last="2026-02-08")
    assert sorted(again.collect()) == sorted(new.collect())
    assert sinks.read_table(spark, target, SCORECARD_SCHEMA, "period").count() == 4


def test_refresh_drops_window_periods_without_new_rows(spark):
    target = _target(spark, "refresh-stale")
    old = spark.createDataFrame(
        [("2026-01-05", 1, "Keep", "X", 1, 1.0, 1.0, None, None, None, None, 0, 0),
         ("2026-02-02", 7, "Stale", "X", 3, 3.0, 1.0, None, None, None, None, 0, 0)],
        SCORECARD_SCHEMA)
    sinks.refresh_table(old, target, SCORECARD_SCHEMA, partition="period",
                        first="2026-01-05", last="2026-02-08")
    new = scorecard.store_scorecard(_scorecard_tables(spark), RUN)
    got = sinks.refresh_table(new, target, SCORECARD_SCHEMA, partition="period",
                              first="2026-01-12", last="2026-02-08")
    assert sorted(got.collect()) == sorted(new.collect())
    table = sinks.read_table(spark, target, SCORECARD_SCHEMA, "period")
    assert table.where(F.col("store_name") == "Stale").count() == 0
    assert [r.store_name for r in table.where(F.col("period") == "2026-01-05").collect()] == ["Keep"]


def test_iso_text_keeps_wall_clock_time_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
    try:
        given = spark.sql("select timestamp_ntz'2026-03-29 03:30:00' a, timestamp_ntz'2026-03-29 03:30:00.5' b")
        assert tuple(sinks.export_ready(given).first()) == ("2026-03-29T03:30:00", "2026-03-29T03:30:00.500000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
