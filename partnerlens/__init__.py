"""partnerlens: partner performance reporting for a delivery marketplace, on Spark.

The package turns five warehouse tables (stores, delivery orders, order
resolutions, weekly store metrics and customer reviews) into the monthly and
weekly KPI series, store rankings, the store-by-week scorecard, the review
feed and the nested partner report that a partner dashboard consumes.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst prunes columns, pushes date
filters into the Parquet scans and plans the joins and aggregates.
"""

from partnerlens.plans.scope import AllPartners, Partner, Requests, Scope
from partnerlens.sources.tables import Tables, load_table, load_tables

__all__ = [
    "AllPartners",
    "Partner",
    "Requests",
    "Scope",
    "Tables",
    "load_table",
    "load_tables",
]
