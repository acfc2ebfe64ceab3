"""Report outputs: JSON-safe projections, JSON-lines files, the store table.

* ``export_ready``: timestamps as ISO text, decimals as doubles, dates as
  ISO dates; integers stay exact ``bigint`` (ids above 2^53 keep every
  digit, which a double cannot).
* ``write_json``: JSON lines in UTF-8, non-ASCII text unescaped, NULL
  fields written as ``null``.
* ``refresh_table``: replace one window of periods in a long-lived
  period-partitioned Parquet table, leaving other periods untouched.
* ``merge_table``: replace rows with equal keys in a long-lived partitioned
  Parquet table and add new ones, touching only the partitions that change.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.functions.joins import at_most, broadcast_limit, join_small
from partnerlens.session import checkpointed, stored_copy

# Folder that Spark gives a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def iso_timestamp(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.ffffff' only when microseconds are non-zero.

    A timestamp without zone keeps its wall-clock time in any session.
    """
    text = F.translate(ts.cast("string"), " ", "T")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def export_ready(df: DataFrame) -> DataFrame:
    """Same rows and column names, with values JSON can carry exactly."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_timestamp(c)
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_json(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as UTF-8 JSON lines, keeping NULL fields."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, in any file system Spark reads."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def read_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> DataFrame:
    """A table partitioned by ``partition``, in ``schema``'s column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def _replace_partitions(rows: DataFrame, path: str, partition: str, touched: Collection) -> None:
    """Give each ``touched`` partition of the table at ``path`` exactly its rows in ``rows``.

    ``rows`` must not read the table itself. Partitions with new rows are overwritten
    in one write, which sends a partition to few tasks; the rest then get an empty file. No other folder is touched,
    and a repeated call repairs one that broke off.
    """
    (rows.hint("rebalance", F.col(partition)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    if not touched:
        return
    filled = {row[0] for row in rows.select(partition).distinct().collect()}
    nothing = rows.sparkSession.createDataFrame([], rows.drop(partition).schema)
    for value in set(touched) - filled:
        folder = NULL_PARTITION if value is None else value
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={folder}")


def refresh_table(
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    *,
    partition: str,
    first: str,
    last: str,
) -> DataFrame:
    """Replace every row of ``path`` whose ``partition`` lies in [first, last].

    ``rows`` are the new rows of that range; they are computed once. Only
    partitions in the range are written, those without new rows included, so
    other periods' files stay as they are. Returns the table's rows in the
    range after the refresh.
    """
    spark = rows.sparkSession
    in_range = F.col(partition).between(first, last)
    rows = stored_copy(rows.select(*[f.name for f in schema.fields]), "refresh")
    old = []
    if matching_paths(spark, path):
        periods = read_table(spark, path, schema, partition).where(in_range).select(partition).distinct()
        old = [row[0] for row in periods.collect()]
    _replace_partitions(rows, path, partition, old)
    return read_table(spark, path, schema, partition).where(in_range)


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with the greatest row, column by column, of each ``key``.

    Only the keys are shuffled to find repeated ones; whole rows are shuffled
    and compared for these alone.
    """
    repeated = checkpointed(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    few = at_most(repeated, broadcast_limit(repeated))
    known, unknown = rows.where(F.col(key).isNotNull()), rows.where(F.col(key).isNull())
    single = join_small(known, repeated, key, "left_anti", small_is_bounded=few).select(*rows.columns)
    several = join_small(known, repeated, key, "left_semi", small_is_bounded=few).select(*rows.columns).union(unknown)
    return single.union(several.groupBy(key).agg(F.max(F.struct(*rows.columns)).alias("row")).select("row.*"))


def merge_table(rows: DataFrame, path: str, *, key: str, partition: str) -> DataFrame:
    """Merge ``rows`` by ``key`` into the table at ``path``, stored by ``partition``; return the whole table.

    A stored row with an equal key is replaced whole, also when its partition
    changed; other stored rows stay. Of several new rows with one key the
    greatest, column by column, counts. Only partitions that gain, lose or
    change a row are rewritten; the search for stored keys reads two columns.
    A new table is written directly, without a copy of the rows.
    """
    spark, schema = rows.sparkSession, rows.schema
    new, touched = _one_per_key(rows, key), []
    if matching_paths(spark, path):
        new = stored_copy(new, "merge")
        stored, keys = read_table(spark, path, schema, partition), new.select(key)
        moved = join_small(stored.select(key, partition), keys, key, "left_semi").select(partition)
        # One value per partition, so that the scan of the stored rows is pruned to them.
        touched = [row[0] for row in moved.union(new.select(partition)).distinct().collect()]
        changes = F.col(partition).isin([value for value in touched if value is not None])
        if None in touched:
            changes = changes | F.col(partition).isNull()
        new = stored_copy(new.unionByName(join_small(stored.where(changes), keys, key, "left_anti")), "merged")
    _replace_partitions(new, path, partition, touched)
    return read_table(spark, path, schema, partition)
