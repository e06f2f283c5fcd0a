"""Declared schemas of the raw and clean tables.

Raw tables are read with these schemas, never inferred ones. Every column is
nullable; keys and grains are documented, not enforced.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPLIMENT_COLUMNS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()
_MAP = T.MapType(T.StringType(), T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "business": _struct(
        ("business_id", _S),
        ("name", _S),
        ("city", _S),
        ("state", _S),
        ("stars", _D),
        ("review_count", _I),
        ("is_open", _I),
        ("attributes", _MAP),
        ("categories", _S),
        ("hours", _MAP),
    ),
    "review": _struct(
        ("review_id", _S),
        ("user_id", _S),
        ("business_id", _S),
        ("stars", _D),
        ("date", _S),
        ("useful", _I),
        ("funny", _I),
        ("cool", _I),
    ),
    "users": _struct(
        ("user_id", _S),
        ("name", _S),
        ("review_count", _I),
        ("member_since", _S),
        ("friends", _S),
        ("useful", _I),
        ("funny", _I),
        ("cool", _I),
        ("fans", _I),
        ("elite", _S),
        ("average_stars", _D),
        *[(c, _I) for c in COMPLIMENT_COLUMNS],
    ),
    "checkin": _struct(("business_id", _S), ("date", _S)),
    "tip": _struct(
        ("user_id", _S),
        ("business_id", _S),
        ("text", _S),
        ("date", _S),
        ("compliment_count", _I),
    ),
}

RAW_TABLES = ("business", "review", "users", "checkin", "tip")
CLEAN_TABLES = ("review", "tip", "users", "business")

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "business": _struct(
        ("business_id", _S),
        ("name", _S),
        ("city", _S),
        ("state", _S),
        ("stars", _D),
        ("review_count", _I),
        ("is_open", T.BooleanType()),
        ("categories", T.ArrayType(T.StringType())),
        ("has_free_wifi", T.BooleanType()),
        ("open_days", T.ArrayType(T.StringType())),
        ("checkin_count", _I),
    ),
    "review": _struct(
        ("review_id", _S),
        ("user_id", _S),
        ("business_id", _S),
        ("stars", _D),
        ("date", T.DateType()),
        ("useful", _I),
        ("funny", _I),
        ("cool", _I),
    ),
    "users": _struct(
        ("user_id", _S),
        ("name", _S),
        ("review_count", _I),
        ("member_since", T.DateType()),
        ("useful", _I),
        ("funny", _I),
        ("cool", _I),
        ("fans", _I),
        ("elite", T.ArrayType(T.IntegerType())),
        ("average_stars", _D),
        ("friends_count", _I),
    ),
    "tip": _struct(
        ("user_id", _S),
        ("business_id", _S),
        ("date", T.DateType()),
        ("compliment_count", _I),
    ),
}
