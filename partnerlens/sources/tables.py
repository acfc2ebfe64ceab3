"""Loading the input tables with their declared schemas.

``load_table`` reads one table, checks the stored schema against the declared
one (metadata only: Parquet footers, no data pass) and projects the declared
columns in declared order. ``check_key`` is the data pass that proves a key
column non-NULL and unique; it is one aggregation over the key column, run
once before a report reads the table.

``Tables`` bundles the inputs of a report run and loads each table on first
use, so a query that needs two tables never touches the other four.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class KeyViolation(ValueError):
    """A declared key column holds a NULL or a repeated value."""


def conform(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and project the declared columns.

    Types must match exactly (``decimal(18,2)`` is not ``decimal(38,2)``, and
    ``timestamp_ntz`` is not ``timestamp``). Column names match
    case-sensitively. Only a projection is added to the plan, so pruning and
    filter pushdown still reach the scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def check_key(df: DataFrame, key: str, name: str = "table") -> DataFrame:
    """Fail unless ``key`` is non-NULL and unique in ``df``; return ``df``.

    One hash aggregation over the key column (partial counts per task, then a
    shuffle of the key and its count); the first offending key stops the job.
    """
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        value, n = bad[0][key], bad[0]["n"]
        if value is None:
            raise KeyViolation(f"{name}: {key} is NULL in {n} row(s)")
        raise KeyViolation(f"{name}: {key} = {value} occurs {n} times")
    return df


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def check_files(df: DataFrame, path: str, declared: T.StructType, name: str) -> None:
    """Fail unless every file of a table has the declared columns and types.

    Spark infers a table's schema from one file and fills a column that
    another file lacks with NULL. Only file footers are read.
    """
    files = df.inputFiles()
    if len(files) > 1:
        reader = df.sparkSession.read.option("basePath", path)
        with ThreadPoolExecutor(16) as pool:
            for schema_only in pool.map(reader.parquet, files):
                conform(schema_only, declared, name)


def load_table(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    validate_key: bool = False,
) -> DataFrame:
    """Read table ``name`` from Parquet ``path`` with its declared schema.

    With ``validate_key`` every file's schema is checked and the declared key
    (store_id for stores, order_id for delivery_orders) is proven non-NULL and
    unique before the frame is returned.
    """
    declared, key = schemas.TABLES[name]
    stored = spark.read.parquet(path)
    df = conform(stored, declared, name)
    if validate_key:
        check_files(stored, path, declared, name)
    if validate_key and key is not None:
        check_key(df, key, name)
    return df


# Tables whose keys a report run proves before reading: the store dimension.
REPORT_KEY_CHECKS = ("stores",)


class Tables:
    """The input tables of a report run, each loaded on first access.

    ``paths`` maps table names to Parquet locations; tables not listed are
    looked up as ``<folder>/<name>.parquet``. Frames may also be passed in
    directly (``frames``), which is how tests hand in rows they build.

    ``validate_keys`` is True (check every declared key), False, or the names
    of the tables whose keys to check. Checking ``delivery_orders`` shuffles
    every order id, so report runs check only the small store dimension,
    whose duplicates would multiply every total, and leave the order key to
    the load check of each new table version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        paths: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        validate_keys: bool | Collection[str] = False,
    ):
        self.spark = spark
        self.folder = folder
        self.paths = dict(paths or {})
        self.validate_keys = validate_keys
        self.memo: dict = {}
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            declared, key = schemas.TABLES[name]
            df = conform(df, declared, name)
            if self._checks(name) and key is not None:
                check_key(df, key, name)
            self._frames[name] = df

    def _checks(self, name: str) -> bool:
        if isinstance(self.validate_keys, bool):
            return self.validate_keys
        return name in self.validate_keys

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            path = self.paths.get(name)
            if path is None:
                if self.folder is None:
                    raise KeyError(f"no location given for table {name}")
                path = table_path(self.folder, name)
            self._frames[name] = load_table(
                self.spark, path, name, validate_key=self._checks(name)
            )
        return self._frames[name]

    def replaced(self, **frames: DataFrame) -> "Tables":
        """A copy that reads ``frames`` in place of the tables they name.

        The copy shares this one's loaded frames and planning memo, so store
        dimensions and size checks are not repeated; ``frames`` are taken as
        they are, without a schema or key check.
        """
        other = Tables(self.spark, self.folder, paths=self.paths, validate_keys=False)
        other.memo = self.memo
        other._frames = {**self._frames, **frames}
        return other

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def delivery_orders(self) -> DataFrame:
        return self.table("delivery_orders")

    @property
    def order_resolutions(self) -> DataFrame:
        return self.table("order_resolutions")

    @property
    def store_metrics(self) -> DataFrame:
        return self.table("store_metrics")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")


def load_tables(
    spark: SparkSession, folder: str, *, validate_keys: bool | Collection[str] = False
) -> Tables:
    """The report inputs stored as ``<folder>/<name>.parquet``."""
    return Tables(spark, folder, validate_keys=validate_keys)
