"""Batch jobs that store results: clean tables, CSV reports and the full run.

Every writer replaces its own output folder, so a job stopped half-way is
repaired by running it again. ``full_batch_run`` records a small marker table
after each completed step and skips marked steps on a rerun, so a restart
resumes where the previous run stopped without duplicating output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans import audience, businesses, profiling, reviewers, trends
from revlens.plans.cleaning import CleanTables, clean_all
from revlens.schemas import CLEAN_SCHEMAS, CLEAN_TABLES
from revlens.sources.raw import RawTables, load_report, read_raw_tables
from revlens.sources.sinks import read_csv_report, write_csv, write_table

# The 24 standard analyses, in report order, each a function of the clean tables.
STANDARD_ANALYSES: dict[str, Callable[[CleanTables], DataFrame]] = {
    "top3_restaurants_per_state": businesses.top3_restaurants_per_state,
    "highest_rated_per_state": businesses.highest_rated_per_state,
    "weekend_vs_weekday_rating": businesses.weekend_vs_weekday_rating,
    "wifi_vs_no_wifi_rating": businesses.wifi_vs_no_wifi_rating,
    "checkins_vs_rating": businesses.checkins_vs_rating,
    "rating_discrepancy_top20": businesses.rating_discrepancy_top20,
    "active_vs_all_reviewer_rating": reviewers.active_vs_all_reviewer_rating,
    "elite_vs_non_elite_rating": reviewers.elite_vs_non_elite_rating,
    "median_friends_split_rating": reviewers.median_friends_split_rating,
    "business_moving_avg_last10": trends.business_moving_avg_last10,
    "active_users_no_useful_votes": reviewers.active_users_no_useful_votes,
    "friends_vs_avg_useful_votes": reviewers.friends_vs_avg_useful_votes,
    "monthly_review_growth_top_cities": trends.monthly_review_growth_top_cities,
    "review_seasonality_rank": trends.review_seasonality_rank,
    "useful_votes_by_extreme_stars": audience.useful_votes_by_extreme_stars,
    "star_distribution_by_state": businesses.star_distribution_by_state,
    "city_size_vs_stars": businesses.city_size_vs_stars,
    "popular_categories_of_fan_users": audience.popular_categories_of_fan_users,
    "top5_businesses_per_city": businesses.top5_businesses_per_city,
    "rating_trend_first_vs_last_year": trends.rating_trend_first_vs_last_year,
    "top_categories_by_tips": audience.top_categories_by_tips,
    "top10_categories_by_avg_rating": businesses.top10_categories_by_avg_rating,
    "top10_users_by_useful_votes": reviewers.top10_users_by_useful_votes,
    "elite_users_most_funny_reviews": reviewers.elite_users_most_funny_reviews,
}

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("analysis", T.StringType()), T.StructField("row_count", T.LongType())]
)


class AnalysisFailed(RuntimeError):
    """An analysis of an export run failed; the run stops there."""


def _manifest(spark: SparkSession, rows: list[tuple[str, int]], names=("analysis", "row_count")) -> DataFrame:
    schema = T.StructType([T.StructField(names[0], T.StringType()), T.StructField(names[1], T.LongType())])
    return spark.createDataFrame(rows, schema)


def write_csv_report(
    spark: SparkSession, clean: CleanTables, analysis: str, output_root: str, single_file: bool = False
) -> DataFrame:
    """Write one standard analysis to ``{output_root}/{analysis}`` and read it back.

    Returns the rows read back from the folder with the analysis's schema.
    """
    result = STANDARD_ANALYSES[analysis](clean)
    path = f"{output_root.rstrip('/')}/{analysis}"
    write_csv(result, path, single_file=single_file)
    return read_csv_report(spark, path, result.schema)


def store_clean_tables(clean: CleanTables, output_root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the four clean tables under ``output_root``, replacing earlier output."""
    paths = {}
    for name, df in clean.items():
        path = f"{output_root.rstrip('/')}/{name}"
        write_table(df, path, fmt)
        paths[name] = path
    return paths


def read_clean_tables(spark: SparkSession, output_root: str, fmt: str = "parquet") -> CleanTables:
    """Clean tables stored by ``store_clean_tables``, read with their schemas."""
    root = output_root.rstrip("/")
    return CleanTables(
        **{
            name: spark.read.schema(CLEAN_SCHEMAS[name]).format(fmt).load(f"{root}/{name}")
            for name in CLEAN_TABLES
        }
    )


def build_clean_tables(spark: SparkSession, raw: RawTables, output_root: str) -> DataFrame:
    """Clean all raw tables, store the four results and report their row counts.

    Counts come from the stored tables (Parquet footers), not a second pass
    over the input.
    """
    store_clean_tables(clean_all(raw), output_root)
    stored = read_clean_tables(spark, output_root)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_reports(
    spark: SparkSession,
    clean_root: str,
    output_root: str,
    analyses: list[str] | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Run the standard analyses over stored clean tables and write each to CSV.

    The clean tables are read once and shared by every analysis. Returns a
    manifest of (analysis, rows written); a failing analysis stops the run
    with an error that names it.
    """
    clean = read_clean_tables(spark, clean_root)
    # Six analyses start from each member's review figures. The first one to run works them out for all.
    figures = reviewers.review_figures_per_user(clean.review).persist()
    rows = []
    try:
        for name in analyses or list(STANDARD_ANALYSES):
            try:
                result = STANDARD_ANALYSES[name](clean)
                path = f"{output_root.rstrip('/')}/{name}"
                write_csv(result, path, single_file=single_file)
                written = read_csv_report(spark, path, result.schema).count()
            except Exception as exc:
                raise AnalysisFailed(f"analysis {name} failed: {exc}") from exc
            rows.append((name, written))
    finally:
        figures.unpersist()
    return _manifest(spark, rows)


# Steps of the full run, in order.
FULL_RUN_STEPS = (
    "load_raw_tables",
    "profile_shape_raw",
    "profile_nulls_raw",
    "profile_numeric_raw",
    "build_clean_tables",
    "profile_shape_clean",
    "profile_nulls_clean",
    "profile_numeric_clean",
    "export_reports",
)


def _input_state(raw: RawTables) -> str:
    """Changes whenever a file of a raw table is added, removed or rewritten."""
    states = []
    for name, df in raw.items():
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        states.append(f"{name}:{found[0]}:{found[1]}")
    return " ".join(states)


def _done_marker(spark: SparkSession, root: str, step: str, inputs: str) -> int | None:
    """Row count of a finished step, or None if it has not run on these inputs."""
    try:
        row = spark.read.schema("row_count BIGINT, inputs STRING").json(f"{root}/_steps/{step}").first()
    except AnalysisException:
        return None
    return int(row[0]) if row is not None and row[1] == inputs else None


def _mark_done(spark: SparkSession, root: str, step: str, row_count: int, inputs: str) -> None:
    spark.createDataFrame([(row_count, inputs)], "row_count BIGINT, inputs STRING").coalesce(1).write.mode("overwrite").json(
        f"{root}/_steps/{step}"
    )


def full_batch_run(spark: SparkSession, source: str, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Load, profile raw, clean, profile clean and export every standard analysis.

    Each step writes its output under ``output_root`` (replacing earlier
    output) and then a marker with its row count. A rerun skips steps
    marked for the same input files and redoes the rest, so it ends with the same outputs as one
    uninterrupted run. Returns (step, row_count) in run order.
    """
    root = output_root.rstrip("/")
    clean_root = f"{root}/clean"

    def raw() -> RawTables:
        return read_raw_tables(spark, source, fmt)

    def stored_clean() -> list[tuple[str, str, DataFrame]]:
        return profiling.stage_tables(clean=read_clean_tables(spark, clean_root))

    def write_profile(df: DataFrame, step: str) -> int:
        path = f"{root}/profiles/{step}"
        write_table(df, path)
        return spark.read.parquet(path).count()

    steps: dict[str, Callable[[], int]] = {
        "load_raw_tables": lambda: write_profile(load_report(raw()), "load_raw_tables"),
        "profile_shape_raw": lambda: write_profile(
            profiling.profile_shape(profiling.stage_tables(raw())), "profile_shape_raw"
        ),
        "profile_nulls_raw": lambda: write_profile(
            profiling.profile_nulls(profiling.stage_tables(raw())), "profile_nulls_raw"
        ),
        "profile_numeric_raw": lambda: write_profile(
            profiling.profile_numeric(profiling.stage_tables(raw())), "profile_numeric_raw"
        ),
        "build_clean_tables": lambda: build_clean_tables(spark, raw(), clean_root).count(),
        "profile_shape_clean": lambda: write_profile(profiling.profile_shape(stored_clean()), "profile_shape_clean"),
        "profile_nulls_clean": lambda: write_profile(profiling.profile_nulls(stored_clean()), "profile_nulls_clean"),
        "profile_numeric_clean": lambda: write_profile(
            profiling.profile_numeric(stored_clean()), "profile_numeric_clean"
        ),
        "export_reports": lambda: export_reports(spark, clean_root, f"{root}/reports").count(),
    }
    done, inputs = [], _input_state(raw())
    for step in FULL_RUN_STEPS:
        count = _done_marker(spark, root, step, inputs)
        if count is None:
            count = steps[step]()
            _mark_done(spark, root, step, count, inputs)
        done.append((step, count))
    return _manifest(spark, done, names=("step", "row_count"))


# The same answer in DuckDB SQL for the stored clean table sizes.

BUILD_CLEAN_TABLES_SQL = """
SELECT 'review' AS table_name, count(*) AS row_count FROM review
UNION ALL SELECT 'tip', count(*) FROM tip
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'business', count(*) FROM business b
  LEFT JOIN checkin c ON c.business_id = b.business_id WHERE b.categories IS NOT NULL
"""
