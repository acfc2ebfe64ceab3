"""The partner report: every section of a run, nested or as flat rows.

``partner_report`` returns one row per run of the scope (one partner, every
partner, or every request) holding the run's metadata and windows, a
``monthly`` and a ``weekly`` struct of KPI series, the current quality,
top stores, the catalogue and its size, the store-by-week scorecard and the
review feed. A section with no rows is an empty list, never a missing field.
``report_sections`` returns the same document as one row per section row, and
``weekly_sections`` its weekly series only.

Each section is built by its operator keyed by the run. The sections are then
stacked, and one aggregation per run gathers them all.

The section caps apply (15 top stores, 1,000 catalogue stores, 2,000
reviews); the scorecard list has every row, zero-order stores included.

For a narrow scope (one partner, a list of requests) the scope's orders,
reviews and store metrics of every window are filtered and written once as
Parquet, and every section reads its columns of those copies: otherwise each
of about a dozen order sections (and several review and metric sections)
would scan all partners' rows of its window to keep a thin slice. Review order
references still look up the whole orders table, since a review may cite any
order.

``report_payload`` turns report rows into the single-line JSON text a
dashboard page embeds; ``write_report`` writes the documents as JSON lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.calendar import Grain
from partnerlens.operators import kpis, rollup, stores
from partnerlens.operators.scorecard import SCORECARD_COLUMNS, scorecard_frame, scorecard_order
from partnerlens.plans.scope import Scope
from partnerlens.session import stored_copy
from partnerlens.sources.sinks import export_ready, write_json
from partnerlens.sources.tables import Tables

SERIES = ("financial", "operational", "failed_orders", "failed_reasons", "campaigns",
          "acceptance_availability")


def _series(tables: Tables, scope: Scope, grain: Grain) -> dict[str, DataFrame]:
    quality_grain = Grain.MONTH if grain is Grain.MONTH else Grain.DAY
    return {
        "financial": kpis.financial(tables, scope, grain),
        "operational": kpis.operational(tables, scope, grain),
        "failed_orders": kpis.failed_orders(tables, scope, grain),
        "failed_reasons": kpis.failed_reasons(tables, scope, grain),
        "campaigns": kpis.campaigns(tables, scope, grain),
        "acceptance_availability": kpis.quality(tables, scope, quality_grain),
    }


def _stacked(frames: list[DataFrame]) -> DataFrame:
    """All rows of ``frames``, NULL in the columns that a frame lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _section_tables(tables: Tables, scope: Scope) -> tuple[Tables, Tables]:
    """The tables the sections read: for a narrow scope, its own rows once.

    Returns (tables for every section but the review feed, tables for the
    review feed). For a narrow scope the first holds the in-scope orders,
    reviews and metrics dated in any window of the scope, each written once to
    the shared folder; the orders lack ``order_ref``, so the review
    feed keeps the whole orders table for its order lookup.
    """
    tables.stores  # load and key-check the stores before the copies share them
    if not scope.narrow:
        return tables, tables
    rows = {
        "delivery_orders": scope.own_rows(
            tables, tables.delivery_orders.drop("order_ref"), on="order_date"),
        "reviews": scope.own_rows(tables, tables.reviews, on="created_date"),
        "store_metrics": scope.own_rows(
            tables, tables.store_metrics, on="metric_ts", timestamp=True),
    }
    # A thin slice of a large window would keep the scan's many near-empty
    # partitions; rebalancing lets adaptive execution pack it into partitions
    # of the advisory size (and split a hot partner's slice). The three writes
    # are independent jobs, submitted together.
    with ThreadPoolExecutor(len(rows)) as pool:
        copies = dict(zip(rows, pool.map(lambda name: stored_copy(rows[name].hint("rebalance"), name), rows)))
    orders = copies.pop("delivery_orders")
    own = tables.replaced(**copies)
    return own.replaced(delivery_orders=orders), own


def _sections(tables: Tables, s: Scope) -> dict[str, DataFrame]:
    """Every section of keyed scope ``s`` by its path in the document, each sorted by run and in its own order."""
    t, feed = _section_tables(tables, s)
    card = scorecard_frame(t, s)
    return {
        **{f"monthly.{name}": df for name, df in _series(t, s, Grain.MONTH).items()},
        **{f"weekly.{name}": df for name, df in _series(t, s, Grain.WEEK).items()},
        "acceptance_current": kpis.quality_current(t, s),
        "top_stores": stores.top_stores(t, s, 15),
        "network_stores": stores.network_stores(t, s, 1000),
        "store_weekly": card.orderBy(*s.keys, *scorecard_order()).select(*s.keys, *SCORECARD_COLUMNS),
        "customer_reviews": stores.customer_reviews(feed, s, 2000),
    }


def _runs(tables: Tables, s: Scope) -> DataFrame:
    """Each run's metadata and windows with the size of its catalogue."""
    return s.spine(tables).join(stores.network_store_count(tables, s), list(s.keys), "left").withColumn(
        "network_store_count", F.coalesce("network_store_count", F.lit(0).cast("bigint")))


def partner_report(
    tables: Tables,
    scope: Scope,
    *,
    generated_at: str | Column | None = None,
) -> DataFrame:
    """One nested report row per run of ``scope``.

    ``generated_at`` is the run stamp text; by default the query's start
    time in UTC to the minute.
    """
    s = scope.keyed()
    keys = list(s.keys)
    found = _sections(tables, s)
    fields = {name: [c for c in df.columns if c not in keys] for name, df in found.items()}
    # The position taken right after a section's sort keeps its order through the gathering.
    rows = _stacked([
        export_ready(df).select(*keys, F.struct(F.monotonically_increasing_id().alias("_pos"), *fields[name]).alias(name))
        for name, df in found.items()
    ])
    # Every run has a row of current quality, so none is missing here.
    lists = rows.groupBy(*keys).agg(*[F.array_sort(F.collect_list(f"`{name}`")).alias(name) for name in found])
    doc = _runs(tables, s).join(lists, keys)

    def section(name: str) -> Column:
        return F.transform(f"`{name}`", lambda row: F.struct(*[row[c].alias(c) for c in fields[name]])).alias(
            name.split(".")[-1])

    if generated_at is None:
        stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm 'UTC'")
    elif isinstance(generated_at, str):
        stamp = F.lit(generated_at)
    else:
        stamp = generated_at

    run_keys = [k for k in keys if k not in ("country", "partner")]
    return doc.select(
        *run_keys,
        "country",
        stamp.alias("generated_at"),
        *[F.date_format(c, "yyyy-MM-dd").alias(c)
          for c in ("data_start", "data_end", "weekly_start", "weekly_end")],
        F.col("partner").alias("partner_name"),
        "partner_display",
        *[F.struct(*[section(f"{prefix}.{name}") for name in SERIES]).alias(prefix) for prefix in ("monthly", "weekly")],
        section("acceptance_current"),
        section("top_stores"),
        section("network_stores"),
        "network_store_count",
        section("store_weekly"),
        section("customer_reviews"),
    )


def report_sections(tables: Tables, scope: Scope) -> DataFrame:
    """The report of each run as flat rows: its keys, ``section``, ``position`` and the section's columns.

    ``position`` counts a section's rows from 1. Section ``run`` holds the
    run's metadata, windows and catalogue size in one row.
    """
    s = scope.keyed()
    keys = list(s.keys)
    # Runs hold aggregated or capped rows only, so numbering one section of a run is a small sort.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_pos")).cast("bigint").alias("position")
    sections = [
        df.withColumn("_pos", F.monotonically_increasing_id()).select(
            *keys, F.lit(name).alias("section"), place, *[c for c in df.columns if c not in keys])
        for name, df in {"run": _runs(tables, s), **_sections(tables, s)}.items()
    ]
    return _stacked(sections)


def weekly_sections(tables: Tables, scope: Scope) -> DataFrame:
    """The weekly KPI series of each run as flat rows: its keys, ``section`` and the section's columns.

    The series of orders share one grouping of the orders; failure reasons
    read the undelivered ones again, to join them by id.
    """
    s = scope.keyed()
    week, placed = Grain.WEEK, F.lit(True)
    done = F.col("orders") > 0
    shared = {
        "financial": (done, kpis.financial_columns(week)),
        "operational": (done, [kpis.financial_columns(week)[0], "delivered_orders", *kpis.operational_columns()]),
        "failed_orders": (placed, kpis.failed_orders_columns(week)),
        "campaigns": (done, [kpis.financial_columns(week)[0], *kpis.campaign_columns()]),
    }
    totals = rollup.order_measures(tables, s, week)
    types = {name: totals.select(*columns).schema for name, (_, columns) in shared.items()}
    every = {field.name: field.dataType for schema in types.values() for field in schema}
    rows = totals.select(*s.keys, *[F.when(holds, F.struct(*columns)).alias(name) for name, (holds, columns) in shared.items()])
    sections = F.array(*[F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("section"), *[
        (F.col(name)[c] if c in types[name].names else F.lit(None).cast(kind)).alias(c) for c, kind in every.items()]))
        for name in shared])
    others = {
        "failed_reasons": kpis.failed_reasons(tables, s, week),
        "acceptance_availability": kpis.quality(tables, s, Grain.DAY),
    }
    stacked = _stacked([rows.select(*s.keys, F.inline(F.array_compact(sections))), *[
        df.select(*s.keys, F.lit(name).alias("section"), *[c for c in df.columns if c not in s.keys])
        for name, df in others.items()]])
    reasons = ["reason", "actor_type", "cnt"]
    place = stacked.columns.index("campaigns_discount_local")
    rest = [c for c in stacked.columns if c not in reasons]
    return stacked.select(*rest[:place], *reasons, *rest[place:])


def report_payload(report: DataFrame, keys: tuple[str, ...] = ("country", "partner_name")) -> DataFrame:
    """The report of each run as one line of JSON text, NULL fields kept."""
    body = [c for c in report.columns]
    return report.select(
        *[F.col(k) for k in keys if k in report.columns],
        F.to_json(F.struct(*body), {"ignoreNullFields": "false"}).alias("payload"),
    )


def write_report(report: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON document per report row (JSON lines)."""
    write_json(report, path)
