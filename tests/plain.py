"""Report sections worked out row by row in plain Python, to check the Spark jobs on whole tables.

The dates are those of the standard run: monthly series from 2025-09-01, run
date 2026-02-11. A section is a function of the tables, the partner keys and
its window, and returns a list of rows as dictionaries.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

MONTHS = date(2025, 9, 1), date(2026, 1, 31)
WEEKS = date(2026, 1, 12), date(2026, 2, 8)
HISTORY = date(2025, 9, 1), date(2026, 2, 8)
LAST_MONTH = date(2026, 1, 1), date(2026, 1, 31)


def month(day):
    return f"{day:%Y-%m}"


def week(day):
    return str(day - timedelta(days=day.weekday()))


def mean(values):
    known = [value for value in values if value is not None]
    return float(sum(known) / len(known)) if known else None


def share(part, whole):
    return 100 * part / whole if whole else None


def total(values):
    known = [value for value in values if value is not None]
    return float(sum(known)) if known else None


def rounded(rows, measure, scale, digits):
    """Weighted mean of a measure, rounded half up from its exact value."""
    weight = sum(row[f"{measure}_weight"] or 0 for row in rows)
    known = [row for row in rows if None not in (row[f"{measure}_value"], row[f"{measure}_weight"])]
    if not weight or not known:
        return None
    exact = sum(Fraction(row[f"{measure}_value"]) * row[f"{measure}_weight"] for row in known) / weight * scale
    step = Decimal(1).scaleb(-digits)
    return float((Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(step, ROUND_HALF_UP))


class Plain:
    """The tables of a folder as lists of rows, joined with the stores of one partner or of all."""

    def __init__(self, folder: str, partner: tuple[str, str] | None = ("ua", "NORDA")):
        self.tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
                       for name in ("stores", "delivery_orders", "order_resolutions", "store_metrics", "reviews")}
        self.keys = [] if partner else ["country", "partner"]
        self.stores = {row["store_id"]: row for row in self.tables["stores"]
                       if None not in (row["country"], row["partner"]) and (not partner or (row["country"], row["partner"]) == partner)}
        self.active = {key: row for key, row in self.stores.items()
                       if (row["status"], row["lifecycle"]) == ("active", "ready_for_work")}

    def rows(self, table, column, window, stores=None):
        first, last = (datetime(*day.timetuple()[:3]) for day in window) if column == "metric_ts" else window
        stores = self.stores if stores is None else stores
        return [row for row in self.tables[table]
                if row["store_id"] in stores and row[column] is not None and first <= row[column] <= last]

    def grouped(self, rows, *names, **labels):
        """Groups of rows by partner (of all partners), columns and labels."""
        groups = defaultdict(list)
        for row in rows:
            own = self.stores[row["store_id"]]
            groups[(*(own[key] for key in self.keys), *(label(row) for label in labels.values()), *(row[name] for name in names))].append(row)
        columns = [*self.keys, *labels, *names]
        return [(dict(zip(columns, key)), group) for key, group in groups.items()]

    def delivered(self, window, stores=None):
        return [row for row in self.rows("delivery_orders", "order_date", window, stores) if row["state"] == "delivered"]

    def operational(self, window, label):
        def rate(rows, flag):
            return share(sum(row[flag] is True for row in rows), len(rows))

        return [{**key, "delivered_orders": len(rows), "active_stores": len({row["store_id"] for row in rows}),
                 "honey_order_rate": rate(rows, "is_honey"), "bad_order_rate": rate(rows, "is_bad"),
                 "late_delivery_rate": rate(rows, "is_late_delivery"), "late_pickup_rate": rate(rows, "is_late_pickup"),
                 "avg_delivery_minutes": mean(row["delivery_minutes"] for row in rows),
                 "avg_courier_delivery_min": mean(row["courier_minutes"] for row in rows)}
                for key, rows in self.grouped(self.delivered(window), period=lambda row: label(row["order_date"]))]

    def failed_orders(self, window, label):
        found = []
        for key, rows in self.grouped(self.rows("delivery_orders", "order_date", window), period=lambda row: label(row["order_date"])):
            states = [row["state"] for row in rows]
            failed = sum(state not in (None, "delivered") for state in states)
            found.append({**key, "total_placed": len(rows), "delivered": states.count("delivered"), "failed_total": failed,
                          "failed_rate_pct": share(failed, len(rows))})
        return found

    def failed_reasons(self, window, label):
        failed = {row["order_id"]: row for row in self.rows("delivery_orders", "order_date", window)
                  if row["state"] not in (None, "delivered")}
        rows = [{**failed[row["order_id"]], **row} for row in self.tables["order_resolutions"] if row["order_id"] in failed]
        return [{**key, "cnt": len(rows)} for key, rows in
                self.grouped(rows, "reason", "actor_type", period=lambda row: label(row["order_date"]))]

    def quality(self, window, label):
        return [{**key, **self._rates(rows)} for key, rows in
                self.grouped(self.rows("store_metrics", "metric_ts", window), period=lambda row: label(row["metric_ts"].date()))]

    @staticmethod
    def _rates(rows):
        return {"acceptance_rate": rounded(rows, "acceptance", 100, 1), "availability_rate": rounded(rows, "availability", 100, 1),
                "avg_rating": rounded(rows, "rating", 1, 3)}

    def quality_current(self):
        first, end = datetime(2026, 2, 4), datetime(2026, 2, 12)
        rows = [row for row in self.tables["store_metrics"]
                if row["store_id"] in self.stores and row["metric_ts"] and first <= row["metric_ts"] < end]
        groups = {tuple(store[key] for key in self.keys): [] for store in self.stores.values()} or {(): []}
        for row in rows:
            groups[tuple(self.stores[row["store_id"]][key] for key in self.keys)].append(row)
        return [{**dict(zip(self.keys, key)), **self._rates(rows)} for key, rows in groups.items()]

    def top_stores(self):
        found = [{**key, "orders": len(rows), "merchant_price_local": total(row["menu_price"] for row in rows)}
                 for key, rows in self.grouped(self.delivered(LAST_MONTH), "store_name", "city")]
        place = defaultdict(int)
        kept = []
        for row in sorted(found, key=lambda row: (-(row["merchant_price_local"] or 0), row["store_name"] or "", row["city"] or "")):
            run = tuple(row[key] for key in self.keys)
            place[run] += 1
            if place[run] <= 15:
                kept.append({**({"rank": place[run]} if self.keys else {}), **row})
        return kept

    def catalogue(self):
        return [{name: row[name] for name in ("store_id", "store_name", "city")} for row in self.active.values()]

    def catalogue_size(self):
        sizes = dict.fromkeys((tuple(row[key] for key in self.keys) for row in self.stores.values()), 0) or {(): 0}
        for row in self.active.values():
            sizes[tuple(row[key] for key in self.keys)] += 1
        return [{**dict(zip(self.keys, key)), "network_store_count": size} for key, size in sizes.items()]

    def store_sales(self, window=WEEKS):
        return [{**key, "orders": len(rows), "merchant_price_local": total(row["menu_price"] for row in rows),
                 "aov_local": None if (menu := total(row["menu_price"] for row in rows)) is None else menu / len(rows)}
                for key, rows in self.grouped(self.delivered(window, self.active), "store_id", "store_name", "city",
                                              period=lambda row: week(row["order_date"]))]

    def store_quality(self, window=WEEKS):
        rows = self.rows("store_metrics", "metric_ts", window, self.active)
        return [{**key, "store_name": self.stores[key["store_id"]]["store_name"], **self._rates(rows)}
                for key, rows in self.grouped(rows, "store_id", period=lambda row: str(row["metric_ts"].date()))]

    def store_ratings(self, window=WEEKS):
        rows = [row for row in self.rows("reviews", "created_date", window, self.active) if not row["is_ignored"]]
        return [{**key, "avg_review_rating": mean(row["rating"] for row in rows), "reviews_count": len(rows),
                 "comments_count": sum(bool((row["comment"] or "").strip(" ")) for row in rows)}
                for key, rows in self.grouped(rows, "store_id", period=lambda row: week(row["created_date"]))]

    def reviews(self):
        refs = {row["order_id"]: row["order_ref"] for row in self.tables["delivery_orders"]}
        return [{**{key: self.stores[row["store_id"]][key] for key in self.keys}, "period": week(row["created_date"]), "store_id": row["store_id"],
                 "store_name": self.stores[row["store_id"]]["store_name"], "city": self.stores[row["store_id"]]["city"],
                 "rating": row["rating"], "comment": row["comment"],
                 "created_at": None if row["created_ts"] is None else str(row["created_ts"]), "order_ref": refs.get(row["order_id"])}
                for row in self.rows("reviews", "created_date", WEEKS, self.active)
                if not row["is_ignored"] and (row["comment"] or "").strip(" ")]

    def scorecard(self, window=WEEKS):
        """Sales rows first, then rows of stores that were rated but sold nothing."""
        quality, ratings = ({(row["period"], row["store_id"]): row for row in rows}
                            for rows in (self.store_quality(window), self.store_ratings(window)))
        none = {"orders": 0, "merchant_price_local": 0.0, "aov_local": None}
        sales = self.store_sales(window)
        sold = {(row["period"], row["store_id"]) for row in sales}
        idle = [{**row, "city": self.stores[row["store_id"]]["city"], **none} for key, row in quality.items() if key not in sold]
        rates = ("availability_rate", "acceptance_rate", "avg_rating")
        return [{**row, **{name: quality.get(key, {}).get(name) for name in rates},
                 "avg_review_rating": ratings.get(key, {}).get("avg_review_rating"),
                 **{name: ratings.get(key, {}).get(name, 0) for name in ("reviews_count", "comments_count")}}
                for row in sales + idle for key in [(row["period"], row["store_id"])]]
