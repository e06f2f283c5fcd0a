"""JSON Lines deliveries with their own file and column names. The broken lines are made up."""

import os
import tempfile

import pytest

from revlens import jobs
from revlens.__main__ import main
from revlens.plans import export
from revlens.plans.cleaning import clean_all
from revlens.sources import Delivery
from tests.support import assert_same_rows, rows_of

FILES = {"users": "people"}
COLUMNS = {"users": {"member_since": "joined_at"}}
TEMPLATE = "{source}/export_{name}.json"


@pytest.fixture(scope="module")
def delivered(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, df in jobs.raw_tables(spark, odd).items():
        df = df.withColumnsRenamed(COLUMNS.get(name, {})).selectExpr("'new' AS unknown_extra", "*")
        df.write.json(f"{folder}/export_{FILES.get(name, name)}.json")
    return Delivery(folder, "json", TEMPLATE, FILES, COLUMNS)


def test_every_report_is_the_same(spark, odd, delivered):
    out = tempfile.mkdtemp(prefix="run-")
    actual = rows_of(jobs.delivery_run(spark, delivered, out))
    assert_same_rows(actual, rows_of(jobs.delivery_run(spark, odd)))
    filled = {(r[0], r[1]): r[3] for r in actual}
    assert filled["users", "member_since"] > 0
    assert len({name for name, *_ in actual}) == 28
    # A rerun replaces what is there.
    assert_same_rows(rows_of(jobs.delivery_run(spark, delivered, out)), actual)


def test_member_figures_are_worked_out_once(spark, odd, monkeypatch):
    plans, write = [], export.write_csv

    def noting(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, **options)

    monkeypatch.setattr(export, "write_csv", noting)
    root = tempfile.mkdtemp(prefix="run-")
    export.store_clean_tables(clean_all(jobs.raw_tables(spark, odd)), f"{root}/clean")
    names = ["active_vs_all_reviewer_rating", "elite_vs_non_elite_rating", "median_friends_split_rating"]
    names += ["active_users_no_useful_votes", "friends_vs_avg_useful_votes", "top10_users_by_useful_votes"]
    export.export_reports(spark, f"{root}/clean", f"{root}/reports", names)
    assert ["InMemoryTableScan" in p for p in plans] == [True] * 6


def test_jobs_take_deliveries(spark, odd, delivered):
    for job in (jobs.clean_users, jobs.highest_rated_per_state, jobs.category_business_counts):
        assert_same_rows(rows_of(job(spark, delivered)), rows_of(job(spark, odd)))


def test_broken_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "review.json"), "w") as f:
        f.write('{"stars": 4.0, "review_id": "r1", "extra": [1]}\n\n{"review_id": "r2", "sta\n{"review_id": "r3", "stars": "x"}\n')
    rows = jobs.clean_reviews(spark, Delivery(folder, "json")).collect()
    assert sorted((r.review_id or "", r.stars or 0) for r in rows) == [("", 0), ("r1", 4.0), ("r3", 0)]


def test_unknown_columns_are_refused(spark, odd):
    with pytest.raises(ValueError, match="no columns"):
        jobs.clean_users(spark, Delivery(odd, column_names={"users": {"joined": "joined_at"}}))


def test_command_line(spark, delivered, capsys):
    layout = ["--format", "json", "--template", TEMPLATE, "--file", "users=people", "--column", "users.member_since=joined_at"]
    main([*layout, "job", "clean_users", delivered.folder, "--show", "3"])
    assert "friends_count" in capsys.readouterr().out
    main([*layout, "deliver", delivered.folder, tempfile.mkdtemp(prefix="run-")])
    assert "top3_restaurants_per_state" in capsys.readouterr().out
