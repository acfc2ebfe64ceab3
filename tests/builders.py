"""Small input tables built in tests, in the declared schemas.

Rows are dicts; columns a test does not mention are NULL. Every value is
made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from partnerlens.sources import schemas
from partnerlens.sources.tables import Tables


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table][0]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    data = [tuple(_value(r.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def _value(v):
    if isinstance(v, float):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def rate(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def store(store_id, name="S", city="Kyiv", country="ua", partner="NORDA", status="active",
          lifecycle="ready_for_work"):
    return dict(store_id=store_id, store_name=name, city=city, country=country, partner=partner,
                status=status, lifecycle=lifecycle)


def order(order_id, store_id, day, *, state="delivered", menu=10, gmv=10, gmv_eur=1, user=1,
          name="S", city="Kyiv", **extra):
    row = dict(order_id=order_id, order_ref=f"R{order_id}", store_id=store_id, store_name=name,
               city=city, user_id=user, order_date=_d(day), state=state, menu_price=money(menu),
               gmv_local=money(gmv), gmv_eur=money(gmv_eur))
    for k, v in extra.items():
        if k in ("refunded", "incentive_local") or k.startswith(("platform_spend", "merchant_spend")):
            v = money(v)
        row[k] = v
    return row


def metric(store_id, ts, *, acc=(None, None), avail=(None, None), rating=(None, None)):
    return dict(store_id=store_id, metric_ts=_ts(ts),
                acceptance_value=rate(acc[0]), acceptance_weight=acc[1],
                availability_value=rate(avail[0]), availability_weight=avail[1],
                rating_value=rate(rating[0]), rating_weight=rating[1])


def review(store_id, day, *, order_id=None, rating=5, comment="ok", ignored=None, ts=None):
    return dict(store_id=store_id, order_id=order_id, created_date=_d(day),
                created_ts=_ts(ts or f"{day} 12:00:00"), rating=rating, comment=comment,
                is_ignored=ignored)


def _d(v):
    return date.fromisoformat(v) if isinstance(v, str) else v


def _ts(v):
    return datetime.fromisoformat(v) if isinstance(v, str) else v


def tables(spark, *, stores=(), orders=(), resolutions=(), metrics=(), reviews=(), requests=None):
    frames = {
        "stores": frame(spark, "stores", list(stores)),
        "delivery_orders": frame(spark, "delivery_orders", list(orders)),
        "order_resolutions": frame(spark, "order_resolutions", list(resolutions)),
        "store_metrics": frame(spark, "store_metrics", list(metrics)),
        "reviews": frame(spark, "reviews", list(reviews)),
    }
    if requests is not None:
        frames["report_requests"] = frame(spark, "report_requests", list(requests))
    return Tables(spark, frames=frames)


def resolution_rows(triples) -> list[dict]:
    return [dict(order_id=o, reason=r, actor_type=a) for o, r, a in triples]
