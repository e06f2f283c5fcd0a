"""Command line: run the full batch, export the standard reports, or one job.

    python -m revlens run INPUT OUTPUT        # load, profile, clean, export (restartable)
    python -m revlens export INPUT OUTPUT     # the 24 standard reports as CSV folders
    python -m revlens deliver INPUT OUTPUT    # load, clean, export; how full each column is
    python -m revlens job NAME INPUT [--csv OUTPUT] [--show N]

``--master`` picks the Spark master (default: the one configured for the
session, else local[*]). Tables in another layout are described in front of the
command, for example

    python -m revlens --format json --template '{source}/export_{name}.json' \\
        --file users=user --column users.member_since=joined_at deliver INPUT OUTPUT
"""

from __future__ import annotations

import argparse
import inspect

from revlens import jobs
from revlens.session import build_session
from revlens.sources.raw import DEFAULT_TEMPLATE, Delivery
from revlens.sources.sinks import write_csv


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("raw_tables", "clean_tables")
    )


def _names(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _source(args: argparse.Namespace) -> str | Delivery:
    """The input folder, or a delivery if its layout differs from ours."""
    columns: dict[str, dict[str, str]] = {}
    for ours, theirs in _names(args.column).items():
        table, _, column = ours.partition(".")
        columns.setdefault(table, {})[column] = theirs
    described = Delivery(args.input, args.format, args.template, _names(args.file), columns)
    return args.input if described == Delivery(args.input) else described


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--format", default="parquet", help="format of the raw tables, such as parquet or json")
    parser.add_argument("--template", default=DEFAULT_TEMPLATE, help="where a table lies: {source}, {name}, {suffix}")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", help="a table's name in the template")
    parser.add_argument("--column", action="append", default=[], metavar="TABLE.OURS=THEIRS", help="a renamed column")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="full batch run into OUTPUT; rerun to resume")
    run.add_argument("input")
    run.add_argument("output")
    exp = sub.add_parser("export", help="write every standard report as CSV under OUTPUT")
    exp.add_argument("input")
    exp.add_argument("output")
    deliver = sub.add_parser("deliver", help="clean a delivery, export every report, show how full each column is")
    deliver.add_argument("input")
    deliver.add_argument("output")
    one = sub.add_parser("job", help="run one job and show or write its rows")
    one.add_argument("name", choices=_job_names())
    one.add_argument("input")
    one.add_argument("--csv", help="write the rows as a CSV folder here")
    one.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark, source = build_session(args.master, "revlens"), _source(args)
    if args.command == "run":
        jobs.full_batch_run(spark, source, output_root=args.output).show(truncate=False)
    elif args.command == "export":
        jobs.export_reports(spark, source, output_root=args.output).show(30, truncate=False)
    elif args.command == "deliver":
        jobs.delivery_run(spark, source, output_root=args.output).show(1000, truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, source)
        if args.csv:
            write_csv(result, args.csv)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
