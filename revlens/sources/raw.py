"""Reading the five raw tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schemas import RAW_SCHEMAS, RAW_TABLES


@dataclass(frozen=True)
class RawTables:
    """The five raw tables, each with its declared columns and types."""

    business: DataFrame
    review: DataFrame
    users: DataFrame
    checkin: DataFrame
    tip: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in RAW_TABLES]


DEFAULT_TEMPLATE = "{source}/{name}.{suffix}"


@dataclass(frozen=True)
class Delivery:
    """Raw tables that arrive with their own format, file names and column names.

    Every batch job takes one in place of a folder. ``file_names`` maps a table
    to its name in ``template``; ``column_names`` maps a table to its renamed
    columns, ours to theirs: ``{"users": {"member_since": "joined_at"}}``.
    """

    folder: str
    fmt: str = "parquet"
    template: str = DEFAULT_TEMPLATE
    file_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        path = table_path(self.folder, name, self.fmt, self.template, self.file_names)
        return read_raw_table(spark, path, name, self.fmt, self.column_names.get(name))


def delivery(source: str | Delivery, fmt: str = "parquet") -> Delivery:
    """``source`` itself if it is a delivery, else the plain layout of that folder."""
    return source if isinstance(source, Delivery) else Delivery(source, fmt)


def table_path(
    source: str,
    name: str,
    fmt: str = "parquet",
    template: str = DEFAULT_TEMPLATE,
    file_names: dict[str, str] | None = None,
) -> str:
    """Location of one raw table, by default ``{source}/{name}.{suffix}``.

    ``template`` may use ``{source}``, ``{name}`` and ``{suffix}``;
    ``file_names`` maps a table name to the name used in its path (for
    example ``{"users": "user"}``).
    """
    suffix = "json" if fmt == "json" else fmt
    stem = (file_names or {}).get(name, name)
    return template.format(source=source.rstrip("/"), name=stem, suffix=suffix)


def read_raw_table(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one raw table with its declared schema.

    ``json`` reads JSON Lines permissively: unknown fields are ignored, missing
    or mistyped ones become NULL, and a broken line becomes an all-NULL row.
    Columnar formats are read with the declared schema too, so only declared
    columns are scanned and no footer-based schema inference happens.
    ``column_names`` gives the names of renamed columns in the files.
    """
    schema, theirs = RAW_SCHEMAS[name], dict(column_names or {})
    unknown = theirs.keys() - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"table {name} has no columns {sorted(unknown)}")
    in_files = T.StructType([T.StructField(theirs.get(f.name, f.name), f.dataType) for f in schema.fields])
    reader = spark.read.schema(in_files)
    if fmt == "json":
        df = reader.option("mode", "PERMISSIVE").json(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*[F.col(theirs.get(f.name, f.name)).alias(f.name) for f in schema.fields])


def read_raw_tables(
    spark: SparkSession,
    source: str | Delivery,
    fmt: str = "parquet",
    template: str = DEFAULT_TEMPLATE,
    file_names: Mapping[str, str] | None = None,
) -> RawTables:
    """All five raw tables of a delivery, or under a folder (one file or folder per table).

    For a folder, ``template`` and ``file_names`` describe other layouts, such as
    JSON files with a common prefix: ``template="{source}/export_{name}.json"``.
    """
    if isinstance(source, str):
        source = Delivery(source, fmt, template, file_names or {})
    return RawTables(**{name: source.read(spark, name) for name in RAW_TABLES})


def load_report(raw: RawTables) -> DataFrame:
    """One row per raw table: rows read, declared columns and rows with a NULL key.

    Each table is scanned once (one aggregate per table, unioned); empty
    tables still give their row with count 0.
    """
    parts = []
    for name, df in raw.items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                "null_key_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
