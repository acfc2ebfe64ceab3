"""Declared schemas of the input tables.

Each report reads its inputs through these schemas: a column that is missing
or stored with another type fails the load, and undeclared columns are
dropped, so the operators can rely on exact types (money as exact decimals,
local wall-clock timestamps without a zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)

# The six campaign kinds; each has a platform-funded and a merchant-funded
# spend column in delivery_orders.
CAMPAIGN_KINDS = (
    "am_spend",
    "liquidity",
    "marketing",
    "user_lifecycle",
    "merchant_lifecycle",
    "other",
)
PLATFORM_SPEND_COLUMNS = tuple(f"platform_spend_{k}" for k in CAMPAIGN_KINDS)
MERCHANT_SPEND_COLUMNS = tuple(f"merchant_spend_{k}" for k in CAMPAIGN_KINDS)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


STORES = _fields(
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("partner", T.StringType()),
    ("status", T.StringType()),
    ("lifecycle", T.StringType()),
)

DELIVERY_ORDERS = _fields(
    ("order_id", T.LongType()),
    ("order_ref", T.StringType()),
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("city", T.StringType()),
    ("user_id", T.LongType()),
    ("order_date", T.DateType()),
    ("state", T.StringType()),
    ("menu_price", MONEY),
    ("gmv_local", MONEY),
    ("gmv_eur", MONEY),
    ("refunded", MONEY),
    ("is_first_order", T.BooleanType()),
    ("is_honey", T.BooleanType()),
    ("is_bad", T.BooleanType()),
    ("is_late_delivery", T.BooleanType()),
    ("is_late_pickup", T.BooleanType()),
    ("delivery_minutes", T.DoubleType()),
    ("courier_minutes", T.DoubleType()),
    ("incentive_local", MONEY),
    *((name, MONEY) for name in PLATFORM_SPEND_COLUMNS),
    *((name, MONEY) for name in MERCHANT_SPEND_COLUMNS),
)

ORDER_RESOLUTIONS = _fields(
    ("order_id", T.LongType()),
    ("reason", T.StringType()),
    ("actor_type", T.StringType()),
)

STORE_METRICS = _fields(
    ("store_id", T.LongType()),
    ("metric_ts", T.TimestampNTZType()),
    ("acceptance_value", RATE),
    ("acceptance_weight", T.LongType()),
    ("availability_value", RATE),
    ("availability_weight", T.LongType()),
    ("rating_value", RATE),
    ("rating_weight", T.LongType()),
)

REVIEWS = _fields(
    ("store_id", T.LongType()),
    ("order_id", T.LongType()),
    ("created_date", T.DateType()),
    ("created_ts", T.TimestampNTZType()),
    ("rating", T.IntegerType()),
    ("comment", T.StringType()),
    ("is_ignored", T.BooleanType()),
)

REPORT_REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("country", T.StringType()),
    ("partner", T.StringType()),
    ("partner_display", T.StringType()),
    ("data_start", T.DateType()),
    ("as_of", T.DateType()),
    ("requested_at", T.TimestampNTZType()),
)

# Table name -> (declared schema, unique non-NULL key column or None).
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "stores": (STORES, "store_id"),
    "delivery_orders": (DELIVERY_ORDERS, "order_id"),
    "order_resolutions": (ORDER_RESOLUTIONS, None),
    "store_metrics": (STORE_METRICS, None),
    "reviews": (REVIEWS, None),
    "report_requests": (REPORT_REQUESTS, None),
}
