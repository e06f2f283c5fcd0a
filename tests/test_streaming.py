"""Streams fed file by file, stopped and restarted, end equal to the batch answer."""

import os
import tempfile

import pyarrow.parquet as pq

from revlens.plans.cleaning import clean_reviews
from revlens.streaming import reviews as streams
from tests.support import assert_same_rows, duck, rows_of


def _split(table_path: str, folder: str, name: str, parts: int) -> list[str]:
    """Write a table's rows as ``parts`` files, in row order, and return their paths."""
    t = pq.read_table(table_path)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def test_streams_resume_after_stop(spark, odd):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    review_files = _split(os.path.join(odd, "review.parquet"), staged, "review", 3)
    tip_files = _split(os.path.join(odd, "tip.parquet"), staged, "tip", 3)

    def run_all():
        out = {}
        for name, fn in (
            ("ingest", streams.review_stream_ingest),
            ("daily", streams.streaming_daily_business_reviews),
            ("state", streams.streaming_business_rating_state),
            ("tips", streams.streaming_tip_counts),
        ):
            out[name] = rows_of(
                fn(spark, landing, os.path.join(work, name, "table"), os.path.join(work, name, "ckpt"),
                   files_per_trigger=1)
            )
        return out

    # First run sees two files of each table; the restart sees the third too.
    for src in review_files[:2] + tip_files[:2]:
        os.link(src, os.path.join(landing, os.path.basename(src)))
    run_all()
    for src in review_files[2:] + tip_files[2:]:
        os.link(src, os.path.join(landing, os.path.basename(src)))
    final = run_all()

    con = duck(odd)
    assert_same_rows(final["ingest"], con.sql(streams.REVIEW_STREAM_INGEST_SQL).fetchall(), "ingest")
    assert_same_rows(final["daily"], con.sql(streams.STREAMING_DAILY_BUSINESS_REVIEWS_SQL).fetchall(), "daily")
    assert_same_rows(final["state"], con.sql(streams.STREAMING_BUSINESS_RATING_STATE_SQL).fetchall(), "state")
    assert_same_rows(final["tips"], con.sql(streams.STREAMING_TIP_COUNTS_SQL).fetchall(), "tips")


def test_tables_stored_as_folders_stream_too(spark, odd):
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    spark.read.parquet(os.path.join(odd, "review.parquet")).repartition(3).write.parquet(f"{source}/review.parquet")
    got = streams.streaming_daily_business_reviews(spark, source, os.path.join(work, "t"), os.path.join(work, "c"))
    assert_same_rows(rows_of(got), duck(odd).sql(streams.STREAMING_DAILY_BUSINESS_REVIEWS_SQL).fetchall(), "daily")


def test_moving_averages_take_late_and_repeated_reviews(spark, odd):
    work = tempfile.mkdtemp(prefix="run-")
    landing, staged = os.path.join(work, "landing"), os.path.join(work, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = _split(os.path.join(odd, "review.parquet"), staged, "review", 4)
    # The newest rows come first, and the last file comes a second time under another name.
    deliveries = [(files[3], "review-a.parquet"), (files[1], "review-b.parquet"), (files[0], "review-c.parquet"),
                  (files[3], "review-d.parquet"), (files[2], "review-e.parquet")]

    def run():
        return streams.streaming_business_moving_avg(
            spark, landing, os.path.join(work, "table"), os.path.join(work, "ckpt"), files_per_trigger=1, buckets=4
        )

    for n, (source, name) in enumerate(deliveries):
        os.link(source, os.path.join(landing, name))
        if n in (1, 4):  # a stop, and a restart with more files
            got = rows_of(run())
    assert_same_rows(got, duck(odd).sql(streams.STREAMING_BUSINESS_MOVING_AVG_SQL).fetchall(), "moving averages")


def test_repeated_batches_change_nothing(spark, odd):
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    reviews = clean_reviews(spark.read.parquet(os.path.join(odd, "review.parquet")))
    reviews = reviews.select("business_id", "review_id", "date", "stars")
    streams.merge_moving_avg(reviews, table)
    before = rows_of(spark.read.parquet(table))
    streams.merge_moving_avg(reviews, table)
    assert_same_rows(rows_of(spark.read.parquet(table)), before, "repeated batch")
