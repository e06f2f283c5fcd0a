"""Merging rows into a stored table by key, rewriting only touched buckets.

The table is stored as Parquet partitioned by ``_bucket``, a hash of the key
columns. A merge finds the buckets in which its updates change anything (a list
of at most ``buckets`` values), replaces rows whose key is updated, and
overwrites exactly those partitions. Updates carry whole rows, so replaying
the same merge after a failure gives the same table, and replaying a finished
one writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table without its bucket column, or None when nothing is stored."""
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
        df.limit(1).collect()
    except AnalysisException:
        return None
    return df


def _layout_buckets(spark: SparkSession, path: str, buckets: int) -> int:
    """The bucket count the table at ``path`` was created with (recorded on first write)."""
    marker = f"{path.rstrip('/')}_layout"
    try:
        row = spark.read.schema("buckets INT").json(marker).first()
    except AnalysisException:
        row = None
    if row is not None and row[0]:
        return int(row[0])
    spark.createDataFrame([(buckets,)], "buckets INT").coalesce(1).write.mode("overwrite").json(marker)
    return buckets


def stored_near(
    spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType, bucket_keys: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Stored rows, with ``schema``, of all buckets that the ``bucket_keys`` of ``updates`` fall into."""
    stored = read_stored(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    # At most as many rows as the table has buckets: a bounded broadcast that also prunes partitions.
    touched = updates.select(bucket_of(bucket_keys, _layout_buckets(spark, path, buckets)).alias(BUCKET)).distinct()
    return stored.join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)


def stored_beside(
    spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType, bucket_keys: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Stored rows, with ``schema``, whose ``bucket_keys`` occur in ``updates``; only those buckets are read."""
    wanted = updates.select(*bucket_keys).distinct()
    return stored_near(spark, path, wanted, schema, bucket_keys, buckets).join(wanted, list(bucket_keys), "left_semi")


def _digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row's bucket and 128 bits of its content; a hash skips NULLs, so their places are hashed too."""
    values = [*map(F.col, columns), *(F.col(c).isNull() for c in columns)]
    return rows.select(BUCKET, F.xxhash64(*values).alias("_one"), F.xxhash64(*reversed(values)).alias("_two"))


def _changed_buckets(stored: DataFrame, staged: DataFrame, columns: Sequence[str]) -> list[int]:
    """Buckets with a staged row that is not stored as it is."""
    old = stored.join(F.broadcast(staged.select(BUCKET).distinct()), BUCKET, "left_semi")
    new = _digests(staged, columns).join(_digests(old, columns), [BUCKET, "_one", "_two"], "left_anti")
    return [row[0] for row in new.select(BUCKET).distinct().collect()]


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    buckets: int = 64,
    bucket_keys: Sequence[str] | None = None,
) -> None:
    """Insert or replace ``updates`` rows in the table at ``path`` by ``keys``.

    Of several updates with the same key any one is taken. Key columns are compared
    null-safely. ``bucket_keys`` (default ``keys``) chooses the columns that
    place a row in its bucket; they must be fixed for a given key. A table
    keeps the bucket count it was created with, whatever ``buckets`` later
    merges pass, so a key never lands in two buckets.
    """
    schema = updates.schema
    buckets = _layout_buckets(spark, path, buckets)
    staged = updates.withColumn(BUCKET, bucket_of(bucket_keys or keys, buckets))
    rows = staged.withColumn("_stored", F.lit(False))
    stored = read_stored(spark, path, schema)
    if stored is not None:
        changed = _changed_buckets(stored, staged, schema.names)
        if not changed:
            return
        rows = rows.unionByName(stored.withColumn("_stored", F.lit(True))).where(F.col(BUCKET).isin(changed))
    # Updates come first, and a key's first row has none before it. Spark would sort
    # all rows for a row number once more, before it deals them out by key.
    before = F.lag("_stored").over(Window.partitionBy(*keys).orderBy("_stored"))
    merged = rows.withColumn("_before", before).where(F.col("_before").isNull()).drop("_before", "_stored")
    # The merge reads the partitions it overwrites: a dynamic overwrite replaces
    # them only when all new files are written.
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The merged table's rows (empty when nothing has been merged yet)."""
    df = read_stored(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop(BUCKET)
