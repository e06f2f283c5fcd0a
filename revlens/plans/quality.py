"""Data-quality jobs: rule checks with quarantine, broken references, declared counts.

Checks of broken references never broadcast a dimension: the id lists of business and
users grow with the data. Reviews and tips are first reduced to one row per
referenced id (with its row count), so the join that finds broken references
runs over distinct ids, and the hot business or member is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import calendar_date
from revlens.plans.cleaning import SQL_DATE_RULE
from revlens.sources.raw import RawTables

# Rules that apply to each raw table, in report order.
TABLE_RULES: dict[str, tuple[str, ...]] = {
    "business": ("null_key", "duplicate_key", "stars_out_of_range"),
    "review": (
        "null_key",
        "duplicate_key",
        "bad_date",
        "missing_date",
        "stars_out_of_range",
        "negative_votes",
        "unknown_business",
        "unknown_user",
    ),
    "users": ("null_key", "duplicate_key", "bad_date", "missing_date"),
    "checkin": ("null_key",),
    "tip": ("null_key", "bad_date", "missing_date", "unknown_business", "unknown_user"),
}
DATE_COLUMN = {"review": "date", "users": "member_since", "tip": "date"}


def _key_ids(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"_has_{key}", F.lit(True))


def _flag_rows(raw: RawTables, name: str) -> DataFrame:
    """The raw table's rows with one boolean column per rule that applies."""
    df = raw.__getattribute__(name)
    key = df.columns[0]
    rules = TABLE_RULES[name]
    out = df
    flags: dict[str, F.Column] = {"null_key": F.col(key).isNull()}
    if "duplicate_key" in rules:
        # Each row gets a position id; the first row of a key is the one with the
        # smallest id, found by a grouped min (combined map-side) and joined
        # back, so even a key with a large share of rows is never one task's
        # work. The ids depend only on the scan's files and row order, so both
        # uses of them agree.
        out = out.withColumn("_row_id", F.monotonically_increasing_id())
        firsts = (
            out.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("_row_id").alias("_first_id"))
        )
        out = out.join(firsts, key, "left")
        flags["duplicate_key"] = F.coalesce(F.col("_row_id") != F.col("_first_id"), F.lit(False))
    if name in DATE_COLUMN:
        c = F.col(DATE_COLUMN[name])
        flags["bad_date"] = c.isNotNull() & calendar_date(c).isNull()
        flags["missing_date"] = c.isNull()
    if "stars_out_of_range" in rules:
        s = F.col("stars")
        flags["stars_out_of_range"] = s.isNull() | (s < 1.0) | (s > 5.0) | F.isnan(s)
    if "negative_votes" in rules:
        negative = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("useful", "funny", "cool")]
        flags["negative_votes"] = negative[0] | negative[1] | negative[2]
    if "unknown_business" in rules:
        out = out.join(_key_ids(raw.business, "business_id"), "business_id", "left")
        flags["unknown_business"] = F.col("_has_business_id").isNull()
    if "unknown_user" in rules:
        out = out.join(_key_ids(raw.users, "user_id"), "user_id", "left")
        flags["unknown_user"] = F.col("_has_user_id").isNull()
    return out.select(*df.columns, *[F.coalesce(flags[r], F.lit(False)).alias(f"_rule_{r}") for r in rules])


def _violation_counts(name: str, flagged: DataFrame) -> DataFrame:
    rules = TABLE_RULES[name]
    wide = flagged.agg(*[F.count_if(F.col(f"_rule_{r}")).alias(r) for r in rules])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])
    return wide.select(F.lit(name).alias("table_name"), F.inline(rows))


def _quarantine(name: str, flagged: DataFrame) -> DataFrame:
    rules = TABLE_RULES[name]
    df_cols = [c for c in flagged.columns if not c.startswith("_rule_")]
    broken = F.filter(F.array(*[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    return flagged.select(
        F.lit(name).alias("table_name"),
        F.explode(broken).alias("rule"),
        F.to_json(F.struct(*df_cols)).alias("row_json"),
    )


def _passing(name: str, flagged: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for r in TABLE_RULES[name]:
        ok = ok & ~F.col(f"_rule_{r}")
    return flagged.where(ok).select(*[c for c in flagged.columns if not c.startswith("_rule_")])


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_tables(raw: RawTables) -> DataFrame:
    """Violations per table and rule, zero counts included; rows can break several rules."""
    return _union_all([_violation_counts(name, _flag_rows(raw, name)) for name in TABLE_RULES])


def validate_and_quarantine(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Store flagged rows once per table, then write quarantine and passing rows from them.

    The rule flags (including the broken-reference joins) are computed in
    one pass per table and stored under ``{root}/flagged``; the quarantine
    table, each table's passing rows and the violation counts are all read
    from those stored rows. Returns the violation counts.
    """
    stored = {}
    for name in TABLE_RULES:
        path = f"{root}/flagged/{name}"
        flagged = _flag_rows(raw, name)
        flagged.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.schema(flagged.schema).parquet(path)
    _union_all([_quarantine(n, df) for n, df in stored.items()]).write.mode("overwrite").parquet(f"{root}/quarantine")
    for name, df in stored.items():
        _passing(name, df).write.mode("overwrite").parquet(f"{root}/passed/{name}")
    return _union_all([_violation_counts(n, df) for n, df in stored.items()])


def quarantine_rows(raw: RawTables) -> DataFrame:
    """Every offending row once per rule it breaks: table, rule and the row as JSON."""
    return _union_all([_quarantine(name, _flag_rows(raw, name)) for name in TABLE_RULES])


def passing_rows(raw: RawTables, name: str) -> DataFrame:
    """Rows of one raw table that break no rule, unchanged."""
    return _passing(name, _flag_rows(raw, name))


def orphan_reference_report(raw: RawTables) -> DataFrame:
    """Reviews and tips pointing to missing or uncategorised businesses and unknown members.

    One row per source table and kind, zero counts included.
    """
    business_state = raw.business.groupBy("business_id").agg(
        F.max(F.col("categories").isNotNull()).alias("_categorised")
    )
    members = raw.users.select("user_id").distinct().withColumn("_member", F.lit(True))
    parts = []
    for source, df in (("review", raw.review), ("tip", raw.tip)):
        by_business = (
            df.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .join(business_state, "business_id", "left")
        )
        by_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows")).join(members, "user_id", "left")
        b = by_business.agg(
            F.coalesce(F.sum(F.when(F.col("_categorised").isNull(), F.col("_rows"))), F.lit(0)).alias("ub_rows"),
            F.count_if(F.col("_categorised").isNull()).alias("ub_ids"),
            F.coalesce(F.sum(F.when(~F.col("_categorised"), F.col("_rows"))), F.lit(0)).alias("uc_rows"),
            F.count_if(~F.col("_categorised")).alias("uc_ids"),
        )
        u = by_user.agg(
            F.coalesce(F.sum(F.when(F.col("_member").isNull(), F.col("_rows"))), F.lit(0)).alias("uu_rows"),
            F.count_if(F.col("_member").isNull()).alias("uu_ids"),
        )
        business_rows = F.array(
            F.struct(F.lit("unknown_business").alias("kind"), F.col("ub_rows").alias("rows"), F.col("ub_ids").alias("distinct_ids")),
            F.struct(F.lit("uncategorised_business").alias("kind"), F.col("uc_rows").alias("rows"), F.col("uc_ids").alias("distinct_ids")),
        )
        user_rows = F.array(
            F.struct(F.lit("unknown_user").alias("kind"), F.col("uu_rows").alias("rows"), F.col("uu_ids").alias("distinct_ids"))
        )
        for counts, rows in ((b, business_rows), (u, user_rows)):
            parts.append(
                counts.select(F.lit(source).alias("source_table"), F.inline(rows)).select(
                    "source_table",
                    "kind",
                    F.col("rows").cast("long").alias("rows"),
                    F.col("distinct_ids").cast("long").alias("distinct_ids"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_vs_observed_counts(raw: RawTables) -> DataFrame:
    """Declared review counts of businesses and members against distinct reviews present."""
    observed_business = raw.review.groupBy("business_id").agg(F.count_distinct("review_id").alias("observed"))
    observed_user = raw.review.groupBy("user_id").agg(F.count_distinct("review_id").alias("observed"))
    parts = []
    for kind, dim, key, observed in (
        ("business", raw.business, "business_id", observed_business),
        ("user", raw.users, "user_id", observed_user),
    ):
        declared = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("review_count").alias("declared"))
        joined = declared.join(observed, key, "left").select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("entity_id"),
            "declared",
            F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
        )
        parts.append(joined.withColumn("gap", (F.col("declared") - F.col("observed")).cast("long")))
    return parts[0].unionByName(parts[1])


# The same answer in DuckDB SQL over the raw tables, used by the tests to check the
# jobs independently.

ORPHAN_REFERENCE_REPORT_SQL = """
WITH bs AS (SELECT business_id, bool_or(categories IS NOT NULL) AS categorised FROM business GROUP BY business_id),
m AS (SELECT DISTINCT user_id FROM users),
src AS (SELECT 'review' AS source_table, business_id, user_id FROM review
        UNION ALL SELECT 'tip', business_id, user_id FROM tip),
kinds AS (SELECT * FROM (VALUES ('review'), ('tip')) s(source_table),
          (VALUES ('unknown_business'), ('uncategorised_business'), ('unknown_user')) k(kind)),
flags AS (
  SELECT s.source_table, 'unknown_business' AS kind, s.business_id AS id FROM src s
    LEFT JOIN bs ON bs.business_id = s.business_id WHERE bs.business_id IS NULL
  UNION ALL
  SELECT s.source_table, 'uncategorised_business', s.business_id FROM src s
    JOIN bs ON bs.business_id = s.business_id WHERE NOT bs.categorised
  UNION ALL
  SELECT s.source_table, 'unknown_user', s.user_id FROM src s
    LEFT JOIN m ON m.user_id = s.user_id WHERE m.user_id IS NULL),
agg AS (SELECT source_table, kind, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM flags GROUP BY 1, 2)
SELECT kinds.source_table, kinds.kind, coalesce(agg.rows, 0)::BIGINT AS rows,
       coalesce(agg.distinct_ids, 0)::BIGINT AS distinct_ids
FROM kinds LEFT JOIN agg ON agg.source_table = kinds.source_table AND agg.kind = kinds.kind
"""

DECLARED_VS_OBSERVED_COUNTS_SQL = """
WITH ob AS (SELECT business_id, count(DISTINCT review_id) AS n FROM review GROUP BY business_id),
ou AS (SELECT user_id, count(DISTINCT review_id) AS n FROM review GROUP BY user_id),
db AS (SELECT business_id, max(review_count) AS declared FROM business WHERE business_id IS NOT NULL GROUP BY 1),
du AS (SELECT user_id, max(review_count) AS declared FROM users WHERE user_id IS NOT NULL GROUP BY 1)
SELECT 'business' AS kind, db.business_id AS entity_id, declared, coalesce(ob.n, 0)::BIGINT AS observed,
       (declared - coalesce(ob.n, 0))::BIGINT AS gap
FROM db LEFT JOIN ob ON ob.business_id = db.business_id
UNION ALL
SELECT 'user', du.user_id, declared, coalesce(ou.n, 0)::BIGINT, (declared - coalesce(ou.n, 0))::BIGINT
FROM du LEFT JOIN ou ON ou.user_id = du.user_id
"""

_SQL_BAD_DATE = "({c} IS NOT NULL AND ({rule}) IS NULL)"


def _rule_sql(table: str, date_col: str | None) -> str:
    key = {"business": "business_id", "review": "review_id", "users": "user_id", "checkin": "business_id", "tip": "user_id"}[table]
    parts = [f"SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {table}"]
    if "duplicate_key" in TABLE_RULES[table]:
        parts.append(
            f"SELECT '{table}', 'duplicate_key', coalesce(sum(c - 1), 0) "
            f"FROM (SELECT count(*) AS c FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"
        )
    if date_col:
        rule = SQL_DATE_RULE.format(c=date_col)
        parts.append(f"SELECT '{table}', 'bad_date', count(*) FILTER (WHERE {_SQL_BAD_DATE.format(c=date_col, rule=rule)}) FROM {table}")
        parts.append(f"SELECT '{table}', 'missing_date', count(*) FILTER (WHERE {date_col} IS NULL) FROM {table}")
    if "stars_out_of_range" in TABLE_RULES[table]:
        parts.append(
            f"SELECT '{table}', 'stars_out_of_range', count(*) FILTER "
            f"(WHERE stars IS NULL OR stars < 1.0 OR stars > 5.0 OR isnan(stars)) FROM {table}"
        )
    if "negative_votes" in TABLE_RULES[table]:
        parts.append(
            f"SELECT '{table}', 'negative_votes', count(*) FILTER "
            f"(WHERE coalesce(useful < 0, false) OR coalesce(funny < 0, false) OR coalesce(cool < 0, false)) FROM {table}"
        )
    if "unknown_business" in TABLE_RULES[table]:
        parts.append(
            f"SELECT '{table}', 'unknown_business', count(*) FROM {table} t "
            f"LEFT JOIN (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL) k "
            f"ON k.business_id = t.business_id WHERE k.business_id IS NULL"
        )
        parts.append(
            f"SELECT '{table}', 'unknown_user', count(*) FROM {table} t "
            f"LEFT JOIN (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL) k "
            f"ON k.user_id = t.user_id WHERE k.user_id IS NULL"
        )
    return "\nUNION ALL ".join(parts)


VALIDATE_RAW_TABLES_SQL = "\nUNION ALL ".join(
    _rule_sql(t, DATE_COLUMN.get(t)) for t in ("business", "review", "users", "checkin", "tip")
)
