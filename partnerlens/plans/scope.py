"""Which partners, and which report dates, a run covers.

Every operator takes a ``Scope``. The scope decides which stores are in the
run, which columns key the output, and where each window begins and ends:

* ``Partner``: one (country, partner) pair and one run date, the classic
  report. Output has no scope columns.
* ``AllPartners``: every (country, partner) pair of the stores table at one
  run date, in one pass; output gains ``country`` and ``partner``. A store
  belongs to exactly one pair, so no fact row is counted twice.
* ``Requests``: every distinct row of a report-request table, each with its
  own pair, first month and run date; output gains ``request_id``. Two
  requests for one partner each get that partner's rows.

``attach`` is the shared front half of every operator: it filters a fact
table to the scope's window (a literal range, so it reaches the Parquet
scan; for requests the union of all requests' windows, then each row's own
window after the join), joins the in-scope stores on ``store_id``
(broadcast when a bounded count proves the store side small), and adds the
period key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions import calendar as cal
from partnerlens.functions.calendar import Grain, Span, TimeBound
from partnerlens.functions.joins import at_most, broadcast_limit, join_small
from partnerlens.functions.predicates import active_store, has_partner, partner_store
from partnerlens.functions.topk import top_k
from partnerlens.sources.tables import Tables

PERIOD = "_period"


class Scope:
    """Base of the three scopes; see the module docstring."""

    keys: tuple[str, ...] = ()
    out_keys: tuple[str, ...] = ()
    single: bool = False

    # -- to be provided by each scope -------------------------------------

    def _store_rows(self, tables: Tables, active: bool, columns: Sequence[str]) -> DataFrame:
        raise NotImplementedError

    def spine(self, tables: Tables) -> DataFrame:
        """One row per scope: its keys and the run's metadata and windows."""
        raise NotImplementedError

    def envelope(self, tables: Tables, span: Span) -> tuple[date, date] | None:
        """Literal day range covering ``span`` for every run in the scope."""
        raise NotImplementedError

    def row_bounds(self, span: Span) -> tuple[Column, Column] | None:
        """Per-row bounds of ``span`` after the store join, if runs differ."""
        return None

    # -- shared -------------------------------------------------------------

    def stores(
        self, tables: Tables, *, active: bool = False, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Stores in the scope: scope keys, ``store_id`` and ``columns``.

        ``active`` keeps only catalogue stores (status active, ready for work).
        The frame is built once per tables and scope, so every section of a
        report shares one store plan (and one broadcast).
        """
        cache = self.memo(tables)
        key = ("stores", active, tuple(columns))
        if key not in cache:
            cache[key] = self._store_rows(tables, active, tuple(columns))
        return cache[key]

    def memo_key(self) -> tuple:
        """Identity of the scope for results memoized on a ``Tables``."""
        return (type(self).__name__, self)

    def memo(self, tables: Tables) -> dict:
        """Per-(tables, scope) memo of small planning facts (sizes, windows)."""
        return tables.memo.setdefault(self.memo_key(), {})

    def _store_side_is_small(self, tables: Tables, active: bool, columns: tuple) -> bool:
        """Whether the scope's store rows fit a broadcast.

        One bounded count of all in-scope stores answers for every variant:
        extra columns do not add rows and the active stores are a subset.
        """
        cache = self.memo(tables)
        if "small" not in cache:
            dim = self.stores(tables)
            cache["small"] = at_most(dim, broadcast_limit(dim))
        return cache["small"]

    def attach(
        self,
        tables: Tables,
        facts: DataFrame,
        *,
        on: str,
        span: Span,
        grain: Grain | None = None,
        active: bool = False,
        store_columns: Sequence[str] = (),
        timestamp: bool = False,
        bound: TimeBound = TimeBound.STAMP,
    ) -> DataFrame:
        """Fact rows of in-scope stores within ``span``, with keys and period.

        ``on`` is the fact's date (or timestamp, with ``timestamp=True``)
        column. ``store_columns`` are copied from the stores table.
        """
        env = self.envelope(tables, span)
        if env is None:
            facts = facts.where(F.lit(False))
        else:
            facts = facts.where(
                cal.in_span(F.col(on), F.lit(env[0]), F.lit(env[1]),
                            timestamp=timestamp, bound=bound)
            )
        columns = tuple(store_columns)
        clash = set(columns) & (set(facts.columns) - {"store_id"})
        if clash:
            raise ValueError(f"store columns {sorted(clash)} already in the fact table")
        dim = self.stores(tables, active=active, columns=columns)
        joined = join_small(
            facts, dim, "store_id",
            small_is_bounded=self._store_side_is_small(tables, active, columns),
        )
        rb = self.row_bounds(span)
        if rb is not None:
            joined = joined.where(
                cal.in_span(F.col(on), rb[0], rb[1], timestamp=timestamp, bound=bound)
            )
        if grain is not None:
            joined = joined.withColumn(PERIOD, cal.period_start(F.col(on), grain, timestamp=timestamp))
        return joined

    def by_day(self, tables: Tables, orders: DataFrame, by: Sequence[str]) -> DataFrame:
        """Orders ready for ``attach``, in as few rows as the scope gains from.

        ``orders`` has ``store_id``, ``order_date``, the columns ``by`` and
        otherwise measures to be summed. Where each order serves one run, they
        are left as they are.
        """
        return orders

    def top_k(
        self, df: DataFrame, order: Sequence[Column], k: int | None,
        *, rank_col: str | None = None, ties: bool = False,
    ) -> DataFrame:
        """First ``k`` rows of each scope in ``order``, with ``ties`` also those equal to the last."""
        keys = () if self.single else self.keys
        return top_k(df, keys, order, k, rank_col=rank_col, ties=ties)

    def output(
        self, df: DataFrame, columns: Sequence[str | Column], order: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Project the scope's output keys and ``columns``; sort if asked."""
        out = df.select(*self.out_keys, *columns)
        if order:
            out = out.orderBy(*self.out_keys, *order)
        return out

    def keyed(self) -> "Scope":
        """The same scope with its keys kept in every output."""
        return KeyedScope(self)

    # True when the scope's rows are a thin slice of each window (one partner,
    # a list of requests), so writing them once beats rescanning the window.
    narrow = False

    def own_rows(
        self, tables: Tables, facts: DataFrame, *, on: str, timestamp: bool = False
    ) -> DataFrame:
        """Rows of ``facts`` of in-scope stores dated within any span's window.

        A superset of every ``attach`` of this scope over ``facts`` (by date,
        or with ``timestamp=True`` timestamp, column ``on``; a window's last
        day is kept whole), with the columns of ``facts``: the store ids are a
        semi-join, so a store shared by several runs keeps one copy of a row.
        """
        windows = [w for w in (self.envelope(tables, s) for s in Span) if w is not None]
        if not windows:
            return facts.where(F.lit(False))
        lo, hi = min(w[0] for w in windows), max(w[1] for w in windows)
        dated = facts.where(cal.in_span(F.col(on), F.lit(lo), F.lit(hi),
                                        timestamp=timestamp, bound=TimeBound.DAY))
        return join_small(
            dated, self.stores(tables).select("store_id"), "store_id", "left_semi",
            small_is_bounded=self._store_side_is_small(tables, False, ()),
        )


class KeyedScope(Scope):
    """A scope whose outputs keep all scope keys, for nesting sections per run."""

    def __init__(self, inner: Scope):
        self.inner = inner
        self.keys = inner.keys
        self.out_keys = inner.keys
        self.single = inner.single
        self.narrow = inner.narrow

    def memo(self, tables):
        return self.inner.memo(tables)

    def _store_rows(self, tables, active, columns):
        return self.inner._store_rows(tables, active, columns)

    def _store_side_is_small(self, tables, active, columns):
        return self.inner._store_side_is_small(tables, active, columns)

    def by_day(self, tables, orders, by):
        return self.inner.by_day(tables, orders, by)

    def spine(self, tables):
        return self.inner.spine(tables)

    def envelope(self, tables, span):
        return self.inner.envelope(tables, span)

    def row_bounds(self, span):
        return self.inner.row_bounds(span)


def _metadata(data_start: Column, as_of: Column) -> list[Column]:
    return [
        data_start.alias("data_start"),
        as_of.alias("as_of"),
        cal.data_end_col(as_of).alias("data_end"),
        cal.weekly_start_col(as_of).alias("weekly_start"),
        cal.weekly_end_col(as_of).alias("weekly_end"),
    ]


@dataclass(frozen=True)
class Partner(Scope):
    """One partner's report at one run date."""

    country: str
    partner: str
    data_start: date
    as_of: date
    partner_display: str | None = None

    keys = ("country", "partner")
    out_keys = ()
    narrow = True
    single = True

    def __post_init__(self):
        object.__setattr__(self, "data_start", cal.as_date(self.data_start))
        object.__setattr__(self, "as_of", cal.as_date(self.as_of))

    def memo_key(self):
        return ("partner", self.country, self.partner)

    def _store_rows(self, tables, active, columns):
        cond = partner_store(self.country, self.partner)
        if active:
            cond = cond & active_store()
        return tables.stores.where(cond).select("country", "partner", "store_id", *columns)

    def envelope(self, tables, span):
        return cal.span_bounds(span, self.data_start, self.as_of)

    def spine(self, tables):
        display = self.partner_display if self.partner_display is not None else self.partner
        return tables.spark.range(1).select(
            F.lit(self.country).alias("country"),
            F.lit(self.partner).alias("partner"),
            F.lit(display).alias("partner_display"),
            *_metadata(F.lit(self.data_start), F.lit(self.as_of)),
        )


@dataclass(frozen=True)
class AllPartners(Scope):
    """Every (country, partner) pair of the stores table, at one run date."""

    data_start: date
    as_of: date

    keys = ("country", "partner")
    out_keys = ("country", "partner")
    single = False

    def __post_init__(self):
        object.__setattr__(self, "data_start", cal.as_date(self.data_start))
        object.__setattr__(self, "as_of", cal.as_date(self.as_of))

    def memo_key(self):
        return ("all_partners",)

    def _store_rows(self, tables, active, columns):
        cond = has_partner()
        if active:
            cond = cond & active_store()
        return tables.stores.where(cond).select("country", "partner", "store_id", *columns)

    def envelope(self, tables, span):
        return cal.span_bounds(span, self.data_start, self.as_of)

    def spine(self, tables):
        pairs = tables.stores.where(has_partner()).select("country", "partner").distinct()
        return pairs.select(
            "country", "partner", F.col("partner").alias("partner_display"),
            *_metadata(F.lit(self.data_start), F.lit(self.as_of)),
        )


@dataclass(frozen=True)
class Requests(Scope):
    """Every distinct report request, each with its own scope and dates.

    ``requests`` defaults to the run's ``report_requests`` table. Repeated
    request rows are one request.
    """

    requests: DataFrame | None = field(default=None, compare=False)

    keys = ("request_id",)
    out_keys = ("request_id",)
    single = False
    narrow = True

    def memo_key(self):
        return ("requests", self.requests)

    def _requests(self, tables: Tables) -> DataFrame:
        df = self.requests if self.requests is not None else tables.report_requests
        return df.distinct()

    def _store_rows(self, tables, active, columns):
        stores = tables.stores
        if active:
            stores = stores.where(active_store())
        req = self._requests(tables).select(
            "request_id", "country", "partner",
            F.col("data_start").alias("_data_start"), F.col("as_of").alias("_as_of"),
        )
        joined = join_small(stores.select("country", "partner", "store_id", *columns),
                            req, ["country", "partner"])
        return joined.select("request_id", "store_id", *columns, "_data_start", "_as_of")

    def envelope(self, tables, span):
        """Union of every request's ``span``; all spans come from one aggregate."""
        cache = self.memo(tables)
        if "envelopes" not in cache:
            aggs = []
            for s in Span:
                lo, hi = cal.span_bound_cols(s, F.col("data_start"), F.col("as_of"))
                aggs += [F.min(lo).alias(f"{s.value}_lo"), F.max(hi).alias(f"{s.value}_hi")]
            row = self._requests(tables).agg(*aggs).first()
            cache["envelopes"] = {
                s: None if row is None or row[f"{s.value}_lo"] is None
                else (row[f"{s.value}_lo"], row[f"{s.value}_hi"])
                for s in Span
            }
        return cache["envelopes"][span]

    def by_day(self, tables, orders, by):
        """The orders of requested stores summed per day, so that requests for one store copy sums, not orders."""
        keys = ["store_id", "order_date", *by]
        own = self.own_rows(tables, orders, on="order_date")
        return own.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in own.columns if c not in keys])

    def row_bounds(self, span):
        return cal.span_bound_cols(span, F.col("_data_start"), F.col("_as_of"))

    def spine(self, tables):
        req = self._requests(tables)
        return req.select(
            "request_id", "country", "partner", "partner_display",
            *_metadata(F.col("data_start"), F.col("as_of")),
        )
