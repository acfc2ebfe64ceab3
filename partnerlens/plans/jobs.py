"""Report jobs: each reads a folder of input tables and returns one result.

Every job takes the session and the folder holding ``<table>.parquet``
inputs, plus keyword parameters. Without parameters a job runs the
``DEFAULT_RUN``: partner group NORDA in Ukraine, monthly series from
2025-09-01, run date 2026-02-11. Jobs for every partner take the same dates;
jobs per request take each request's own scope and dates.

Jobs that write (exports, the refreshed store table, report documents) take
a target folder; by default a new folder under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.calendar import Grain, Span, period_label, span_bounds
from partnerlens.operators import (audit, benchmarks, customers, delivery_times, history, kpis, quarantine, rollup, scorecard,
                                   spellings, store_trends, stores)
from partnerlens.operators.windows import report_windows as _report_windows
from partnerlens.plans import report as _report
from partnerlens.plans.scope import AllPartners, Partner, Requests
from partnerlens.session import fresh_folder
from partnerlens.sources import sinks
from partnerlens.sources.tables import (
    REPORT_KEY_CHECKS,
    Tables,
    load_table,
    load_tables,
    table_path,
)

DEFAULT_RUN = Partner("ua", "NORDA", date(2025, 9, 1), date(2026, 2, 11), "Norda Pizza")


def _all(run: Partner) -> AllPartners:
    return AllPartners(run.data_start, run.as_of)


def _t(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


# --- loads ----------------------------------------------------------------------


def _load(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return load_table(spark, table_path(folder, name), name, validate_key=True)
    job.__name__ = f"load_{name}"
    job.__doc__ = f"The {name} table in its declared schema, keys checked."
    return job


load_stores = _load("stores")
load_delivery_orders = _load("delivery_orders")
load_order_resolutions = _load("order_resolutions")
load_store_metrics = _load("store_metrics")
load_reviews = _load("reviews")


# --- one partner ------------------------------------------------------------------


def financial_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.financial(_t(spark, folder), run, Grain.MONTH)


def financial_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.financial(_t(spark, folder), run, Grain.WEEK)


def operational_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.operational(_t(spark, folder), run, Grain.MONTH)


def operational_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.operational(_t(spark, folder), run, Grain.WEEK)


def failed_orders_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_orders(_t(spark, folder), run, Grain.MONTH)


def failed_orders_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_orders(_t(spark, folder), run, Grain.WEEK)


def failed_reasons_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_reasons(_t(spark, folder), run, Grain.MONTH)


def failed_reasons_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_reasons(_t(spark, folder), run, Grain.WEEK)


def campaigns_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.campaigns(_t(spark, folder), run, Grain.MONTH)


def campaigns_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.campaigns(_t(spark, folder), run, Grain.WEEK)


def quality_current(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.quality_current(_t(spark, folder), run)


def quality_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.quality(_t(spark, folder), run, Grain.MONTH)


def quality_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.quality(_t(spark, folder), run, Grain.DAY)


def active_users_monthly_approx(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.active_users_approx(_t(spark, folder), run, Grain.MONTH)


def active_users_weekly_approx(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.active_users_approx(_t(spark, folder), run, Grain.WEEK)


def top_stores(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.top_stores(_t(spark, folder), run, 15)


def network_stores(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.network_stores(_t(spark, folder), run, 1000)


def network_store_count(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.network_store_count(_t(spark, folder), run)


def store_sales_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.store_sales(_t(spark, folder), run, 5000)


def store_quality_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.store_quality(_t(spark, folder), run, 5000)


def store_ratings_weekly(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.store_ratings(_t(spark, folder), run, 5000)


def customer_reviews(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.customer_reviews(_t(spark, folder), run, 2000)


def store_sales_enriched(spark, folder, run: Partner = DEFAULT_RUN):
    return scorecard.store_sales_enriched(_t(spark, folder), run)


def zero_order_stores(spark, folder, run: Partner = DEFAULT_RUN):
    return scorecard.zero_order_stores(_t(spark, folder), run)


def store_scorecard(spark, folder, run: Partner = DEFAULT_RUN):
    return scorecard.store_scorecard(_t(spark, folder), run)


# --- every partner ----------------------------------------------------------------


def financial_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.financial(_t(spark, folder), _all(run), Grain.MONTH)


def financial_weekly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.financial(_t(spark, folder), _all(run), Grain.WEEK)


def operational_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.operational(_t(spark, folder), _all(run), Grain.MONTH)


def failed_orders_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_orders(_t(spark, folder), _all(run), Grain.MONTH)


def failed_reasons_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_reasons(_t(spark, folder), _all(run), Grain.MONTH)


def campaigns_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.campaigns(_t(spark, folder), _all(run), Grain.MONTH)


def quality_monthly_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.quality(_t(spark, folder), _all(run), Grain.MONTH)


def active_users_monthly_approx_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.active_users_approx(_t(spark, folder), _all(run), Grain.MONTH)


def active_users_weekly_approx_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.active_users_approx(_t(spark, folder), _all(run), Grain.WEEK)


def quality_current_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.quality_current(_t(spark, folder), _all(run))


def top_stores_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.top_stores(_t(spark, folder), _all(run), 15, with_rank=True)


def network_store_count_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.network_store_count(_t(spark, folder), _all(run))


def store_scorecard_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return scorecard.store_scorecard(_t(spark, folder), _all(run))


def customer_reviews_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    return stores.customer_reviews(_t(spark, folder), _all(run), 2000)


def customer_retention_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    """How many customers won in each month kept ordering from the partner."""
    return customers.retention(_t(spark, folder), _all(run))


def delivery_time_percentiles_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    """Median and 95th-percentile delivery and courier times of every partner and week."""
    return delivery_times.delivery_times(_t(spark, folder), _all(run))


def customer_lifetime_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    """How long new customers keep ordering from each partner."""
    return customers.lifetimes(_t(spark, folder), _all(run))


def customer_reach_all_partners(spark, folder, run: Partner = DEFAULT_RUN, target: str | None = None):
    """Exact customers of every partner over any run of weeks.

    They are read from a table at ``target`` that answers the same for any
    choice of weeks, without the orders (``customers.reached``).
    """
    target = target or fresh_folder(spark, "customer_weeks")
    sets = customers.week_sets(_t(spark, folder), _all(run))
    sets.write.mode("overwrite").parquet(target)
    first, last = span_bounds(Span.WEEK_HISTORY, run.data_start, run.as_of)
    runs = customers.reach_of_runs(spark.read.schema(sets.schema).parquet(target), first, last - timedelta(days=6))
    return runs.select("country", "partner", *[period_label(F.col(c), Grain.WEEK).alias(c) for c in ("first_week", "last_week")],
                       "customers")


def partner_customer_overlap(spark, folder, run: Partner = DEFAULT_RUN):
    """How many of a partner's customers also order from each other partner of its country."""
    return customers.overlap(_t(spark, folder), _all(run))


def partner_benchmarks_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    """Where each partner stands among all partners of its country, measure by measure."""
    return benchmarks.partner_benchmarks(_t(spark, folder), _all(run))


def campaign_effect_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    """Whether stores sell more in the week after a campaign than like stores without one."""
    return store_trends.campaign_effect(_t(spark, folder), _all(run))


def order_drilldown_monthly(spark, folder, run: Partner = DEFAULT_RUN):
    """All monthly order measures for every country, partner, city and store in one table."""
    return rollup.drilldown(_t(spark, folder), _all(run))


def store_sales_shifts(spark, folder, run: Partner = DEFAULT_RUN):
    """Weeks in which a store's sales moved to a lasting higher or lower level."""
    return store_trends.sales_shifts(_t(spark, folder), _all(run))


def store_failure_causes(spark, folder, run: Partner = DEFAULT_RUN):
    """The reasons that dominate each store's failed orders."""
    return store_trends.failure_causes(_t(spark, folder), _all(run))


def weekly_report_all_partners(spark, folder, run: Partner = DEFAULT_RUN):
    """The weekly KPI series of every partner as flat rows."""
    return _report.weekly_sections(_t(spark, folder), _all(run))


# --- per request ------------------------------------------------------------------


def report_windows(spark, folder):
    return _report_windows(load_table(spark, table_path(folder, "report_requests"), "report_requests"))


def financial_monthly_by_request(spark, folder):
    return kpis.financial(_t(spark, folder), Requests(), Grain.MONTH)


def store_scorecard_by_request(spark, folder):
    return scorecard.store_scorecard(_t(spark, folder), Requests())


def partner_report_sections(spark, folder):
    """The report of every request as flat rows, to query or check row by row."""
    return _report.report_sections(load_tables(spark, folder, validate_keys=REPORT_KEY_CHECKS), Requests())


# --- history ----------------------------------------------------------------------


def financial_weekly_history(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.financial(_t(spark, folder), run, Grain.WEEK, Span.WEEK_HISTORY)


def operational_weekly_history(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.operational(_t(spark, folder), run, Grain.WEEK, Span.WEEK_HISTORY)


def campaigns_weekly_history(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.campaigns(_t(spark, folder), run, Grain.WEEK, Span.WEEK_HISTORY)


def failed_orders_weekly_history(spark, folder, run: Partner = DEFAULT_RUN):
    return kpis.failed_orders(_t(spark, folder), run, Grain.WEEK, Span.WEEK_HISTORY)


def store_scorecard_history(spark, folder, run: Partner = DEFAULT_RUN):
    return scorecard.store_scorecard(_t(spark, folder), run, Span.WEEK_HISTORY)


def store_name_history(spark, folder):
    """Since when each store traded under which name and city."""
    return history.store_names(_t(spark, folder).delivery_orders)


def store_quality_by_name(spark, folder):
    """Ratings and service quality of every store under each name it traded under."""
    return history.quality_by_name(_t(spark, folder))


def store_name_spellings(spark, folder):
    """Store names entered under several spellings, with one proposed for each."""
    return spellings.name_spellings(_t(spark, folder).stores)


def report_input_audit(spark, folder):
    """Input rows that a report would drop, double or misplace, by table and check."""
    return audit.input_audit(_t(spark, folder))


def report_input_quarantine(spark, folder, target: str | None = None):
    """Write usable and rejected rows of the fact tables apart; return the rejected ones with the reason."""
    return quarantine.quarantine(_t(spark, folder), target or fresh_folder(spark, "quarantine"))


# --- outputs ----------------------------------------------------------------------

SCORECARD_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("merchant_price_local", T.DoubleType()),
    T.StructField("aov_local", T.DoubleType()),
    T.StructField("availability_rate", T.DoubleType()),
    T.StructField("acceptance_rate", T.DoubleType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("avg_review_rating", T.DoubleType()),
    T.StructField("reviews_count", T.LongType()),
    T.StructField("comments_count", T.LongType()),
])
PARTNER_SCORECARD_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("partner", T.StringType()), *SCORECARD_SCHEMA.fields])


def export_ready(spark, folder):
    """The store_metrics table with JSON-safe values."""
    return sinks.export_ready(load_table(spark, table_path(folder, "store_metrics"), "store_metrics"))


def scorecard_export(spark, folder, run: Partner = DEFAULT_RUN, target: str | None = None):
    """Write the run's store scorecard as JSON lines to ``target``; read it back."""
    target = target or fresh_folder(spark, "scorecard_export")
    sinks.write_json(scorecard.store_scorecard(_t(spark, folder), run), target)
    return sinks.read_json(spark, target, SCORECARD_SCHEMA)


def _refresh_scorecard(rows: DataFrame, run: Partner, target: str, schema: T.StructType) -> DataFrame:
    first, last = span_bounds(Span.WEEKS, run.data_start, run.as_of)
    return sinks.refresh_table(rows, target, schema, partition="period",
                               first=first.isoformat(), last=last.isoformat())


def store_scorecard_refresh(spark, folder, run: Partner = DEFAULT_RUN, target: str | None = None):
    """Merge the run's scorecard into the store-week table at ``target``.

    Replaces the rows of the run's four weeks and returns them.
    """
    rows = scorecard.store_scorecard(_t(spark, folder), run)
    return _refresh_scorecard(rows, run, target or fresh_folder(spark, "store_scorecard"), SCORECARD_SCHEMA)


def store_scorecard_refresh_all_partners(spark, folder, run: Partner = DEFAULT_RUN, target: str | None = None):
    """The same for one store-week table of every partner; rows of stores that changed partner go too."""
    rows = scorecard.store_scorecard(_t(spark, folder), _all(run))
    return _refresh_scorecard(rows, run, target or fresh_folder(spark, "partner_scorecards"), PARTNER_SCORECARD_SCHEMA)


def order_history_refresh(spark, folder, target: str | None = None):
    """Merge the orders into the order table at ``target``, stored by order date; return all of it."""
    return sinks.merge_table(_t(spark, folder).delivery_orders, target or fresh_folder(spark, "order_history"),
                             key="order_id", partition="order_date")


def partner_report(spark, folder, run: Partner = DEFAULT_RUN, target: str | None = None,
                   generated_at: str | None = None):
    """Build the run's nested report, write it as JSON to ``target``, return it."""
    tables = load_tables(spark, folder, validate_keys=REPORT_KEY_CHECKS)
    doc = _report.partner_report(tables, run, generated_at=generated_at)
    target = target or fresh_folder(spark, "partner_report")
    _report.write_report(doc, target)
    return spark.read.schema(doc.schema).json(target)


def report_payload(spark, folder, run: Partner = DEFAULT_RUN, generated_at: str | None = None):
    """The run's report as single-line JSON text."""
    doc = _report.partner_report(_t(spark, folder), run, generated_at=generated_at)
    return _report.report_payload(doc)


def partner_reports_batch(spark, folder, target: str | None = None,
                          generated_at: str | None = None):
    """One full report per distinct report request, written as JSON lines."""
    tables = load_tables(spark, folder, validate_keys=REPORT_KEY_CHECKS)
    doc = _report.partner_report(tables, Requests(), generated_at=generated_at)
    target = target or fresh_folder(spark, "partner_reports")
    _report.write_report(doc, target)
    return spark.read.schema(doc.schema).json(target)
