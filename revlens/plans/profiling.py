"""Profiles of raw and clean tables: shape, missing values, samples, numbers.

Each table is profiled by one aggregate over one scan: every column's
present-value count (and, for numbers, mean, spread, extremes and quartiles)
is computed side by side and then unpivoted into long rows with ``inline``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans.cleaning import CleanTables, sql_round, with_clean_tables
from revlens.sources.raw import RawTables

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_tables(raw: RawTables | None = None, clean: CleanTables | None = None) -> list[tuple[str, str, DataFrame]]:
    """(stage, table name, DataFrame) for the raw and clean stages given."""
    out = []
    if raw is not None:
        out += [("raw", name, df) for name, df in raw.items()]
    if clean is not None:
        out += [("clean", name, df) for name, df in clean.items()]
    return out


def _present(df: DataFrame, name: str) -> F.Column:
    field = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, FLOATING_TYPES):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def profile_shape(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``stage, table_name, row_count, column_count`` per table."""
    return _union(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for stage, name, df in tables
    )


def profile_nulls(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per column: type, present values and the percentage missing.

    NaN counts as missing for float and double columns; empty strings and
    empty arrays or maps are present. The percentage is 0 for an empty table.
    """
    parts = []
    for stage, name, df in tables:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(_present(df, c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        long = wide.select("_rows", F.inline(rows))
        parts.append(
            long.select(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "non_null",
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(F.round((F.col("_rows") - F.col("non_null")) / F.col("_rows") * 100.0, 2))
                .alias("null_pct"),
            )
        )
    return _union(parts)


def profile_sample(tables: list[tuple[str, str, DataFrame]], rows: int = 5, width: int = 50) -> DataFrame:
    """Up to ``rows`` rows of each table in long form, cells cut to ``width`` characters.

    Only ``rows`` rows are read per table (a limit, not a scan); all cells of
    one ``row_no`` come from the same row because the row is unpacked in one
    projection.
    """
    parts = []
    for _stage, name, df in tables:
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.substring(F.col(f"`{c}`").cast("string"), 1, width).alias("value"),
                )
                for c in df.columns
            ]
        )
        few = df.limit(rows).select(F.monotonically_increasing_id().alias("_id"), cells.alias("_cells"))
        numbered = few.withColumn("row_no", F.row_number().over(Window.orderBy("_id")))
        parts.append(
            numbered.select(F.lit(name).alias("table_name"), "row_no", F.inline("_cells"))
        )
    return _union(parts)


def profile_numeric(tables: list[tuple[str, str, DataFrame]], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of every numeric column.

    NULL and NaN are skipped. Quartiles are values of the column whose rank
    lies within ``1 / accuracy`` of the count of the exact rank. Tables without
    numeric columns give no rows.
    """
    parts = []
    for stage, name, df in tables:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if not numeric:
            continue
        aggs = []
        for i, c in enumerate(numeric):
            v = F.when(_present(df, c), F.col(f"`{c}`").cast("double"))
            aggs += [
                F.count(v).alias(f"n{i}"),
                F.avg(v).alias(f"m{i}"),
                F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
                F.max(v).alias(f"hi{i}"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("stddev"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"q{i}")[0].alias("p25"),
                    F.col(f"q{i}")[1].alias("p50"),
                    F.col(f"q{i}")[2].alias("p75"),
                    F.col(f"hi{i}").alias("max"),
                )
                for i, c in enumerate(numeric)
            ]
        )
        parts.append(
            wide.select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), F.inline(rows))
        )
    return _union(parts)


def profile_before_after(raw: RawTables, clean: CleanTables) -> DataFrame:
    """Row counts and missing shares of each table and column, raw against clean."""
    nulls = profile_nulls(stage_tables(raw, clean))
    shape = profile_shape(stage_tables(raw, clean))
    counts = shape.groupBy("table_name").agg(
        F.max(F.when(F.col("stage") == "raw", F.col("row_count"))).alias("raw_rows"),
        F.max(F.when(F.col("stage") == "clean", F.col("row_count"))).alias("clean_rows"),
    )
    per_column = nulls.groupBy("table_name", "column_name").agg(
        F.max(F.when(F.col("stage") == "raw", F.col("null_pct"))).alias("raw_null_pct"),
        F.max(F.when(F.col("stage") == "clean", F.col("null_pct"))).alias("clean_null_pct"),
    )
    # Both sides hold one row per table or column of nine small tables.
    return per_column.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "raw_rows", "clean_rows", "raw_null_pct", "clean_null_pct"
    )


# The same answers in DuckDB SQL over the raw tables, generated from the
# declared schemas: one SELECT per stage, table and column.


def _sql_source(stage: str, table: str) -> str:
    return table if stage == "raw" else {"business": "clean_businesses", "review": "clean_reviews",
                                         "users": "clean_users", "tip": "clean_tips"}[table]


def _sql_present(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, FLOATING_TYPES):
        return f'"{name}" IS NOT NULL AND NOT isnan("{name}")'
    return f'"{name}" IS NOT NULL'


def _stages():
    from revlens.schemas import CLEAN_SCHEMAS, CLEAN_TABLES, RAW_SCHEMAS, RAW_TABLES

    return [("raw", t, RAW_SCHEMAS[t]) for t in RAW_TABLES] + [("clean", t, CLEAN_SCHEMAS[t]) for t in CLEAN_TABLES]


def _profile_shape_sql() -> str:
    parts = [
        f"SELECT '{stage}' AS stage, '{table}' AS table_name, count(*) AS row_count, "
        f"{len(schema.fields)} AS column_count FROM {_sql_source(stage, table)}"
        for stage, table, schema in _stages()
    ]
    return with_clean_tables("\nUNION ALL ".join(parts))


def _profile_nulls_sql() -> str:
    parts = []
    for stage, table, schema in _stages():
        for f in schema.fields:
            present = _sql_present(f.name, f.dataType)
            parts.append(
                f"SELECT '{stage}' AS stage, '{table}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) FILTER (WHERE {present}) AS non_null, "
                f"CASE WHEN count(*) = 0 THEN 0.0 ELSE "
                f"{sql_round(f'(count(*) - count(*) FILTER (WHERE {present})) / count(*) * 100', 2)} END AS null_pct "
                f"FROM {_sql_source(stage, table)}"
            )
    return with_clean_tables("\nUNION ALL ".join(parts))


PROFILE_SHAPE_SQL = _profile_shape_sql()
PROFILE_NULLS_SQL = _profile_nulls_sql()
