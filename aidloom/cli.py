"""Command-line interface to list and run jobs, build the study, run streams and ingest new files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis.profiles import column_profile
from aidloom.jobs import discover_jobs
from aidloom.plans.build import STAGES, Build
from aidloom.plans.deliveries import load_csv_delivery, load_csv_stack
from aidloom.plans.study import Study
from aidloom.session import get_session
from aidloom.sources.csv_dialect import NULL_VALUES, Dialect
from aidloom.sources.csv_files import STATUS, select_valid_records
from aidloom.sources.downloads import build_download_history, ingest_downloads
from aidloom.sources.schemas import SCHEMAS
from aidloom.sources.tables import source_path
from aidloom.storage.results import Result, store_result
from aidloom.streaming import aid, disasters, ratings
from aidloom.streaming.feeds import StreamJob, read_source_stream

# Stream name -> (job factory, input names). Sources are read as streams; study tables are static.
STREAMS = {
    "fact_table": (aid.fact_table, ["aid_activities"]),
    "running_totals": (aid.running_totals, ["aid_activities", "places"]),
    "revised_totals": (aid.revised_totals, ["aid_activities"]),
    "weekly_reporting": (aid.weekly_reporting, ["aid_activities"]),
    "frequency_alerts": (disasters.frequency_alerts, ["disasters"]),
    "relief_matches": (disasters.relief_matches, ["disasters", "aid_activities"]),
    "latest_ratings": (ratings.latest_ratings, ["stored_files", "places"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    jobs = discover_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aidloom").setLevel(logging.INFO)
    spark = get_session(args.master)
    if args.command == "build":
        _print_build_summary(
            Build(spark, args.data, args.out, downloads=args.downloads).run(
                args.stage or STAGES
            )
        )
    elif args.command == "land":
        build_download_history(
            ingest_downloads(spark, args.folder, source_path(args.data, "stored_files"))
        ).show()
    elif args.command == "load":
        load_csv_delivery(
            spark, args.path, args.source, args.out, _build_dialect(args)
        ).groupBy(STATUS).count().show()
    elif args.command == "stack":
        null_values = ["", *args.missing] if args.missing else NULL_VALUES
        options = {
            "missing": null_values,
            "dialect": _build_dialect(args),
            "as_text": args.as_text,
        }
        valid_df = select_valid_records(
            load_csv_stack(spark, args.paths, args.name, args.out, **options)
        )
        column_profile(valid_df).show(len(valid_df.columns), truncate=False)
    elif args.command == "run":
        _run_and_store(jobs[args.job], spark, args.data, args.out).show()
    elif args.every:
        _create_stream_job(args.stream, spark, args.data, args.out).start(
            args.every
        ).awaitTermination()
    else:
        _create_stream_job(args.stream, spark, args.data, args.out).catch_up().show()


def _print_build_summary(build: Build) -> None:
    build.summary().show(len(STAGES), truncate=False)
    for report, row_count in build.report_sizes().items():
        print(f"{row_count:12,} rows in {report}")


def _build_dialect(args: argparse.Namespace) -> Dialect:
    separator = "\t" if args.separator == "tab" else args.separator
    return Dialect(separator, args.encoding, not args.single_lines, args.bare_quotes)


def _run_and_store(job, spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir)
    return store_result(Result(job(spark, data_dir)), job.__name__, out_dir)


def _create_stream_job(
    name: str, spark: SparkSession, data_dir: str, out_dir: str
) -> StreamJob:
    job_factory, input_names = STREAMS[name]
    study = Study(spark, data_dir)
    inputs = (
        (
            read_source_stream(spark, study.paths[table], table)
            if table in SCHEMAS
            else study[table]
        )
        for table in input_names
    )
    return job_factory(*inputs, f"{out_dir}/{name}")


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    master, data, out, dialect = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    master.add_argument(
        "--master", help="Spark master; by default what spark-submit was given"
    )
    data.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per raw source"
    )
    out.add_argument("--out", required=True, help="folder for the results")
    dialect.add_argument(
        "--separator", default=",", help="the character between fields, or 'tab'"
    )
    dialect.add_argument(
        "--encoding",
        default="utf-8",
        help="utf-8, or one of single bytes such as cp1252",
    )
    dialect.add_argument(
        "--single-lines",
        action="store_true",
        help="no field spans lines, even after a stray quote",
    )
    dialect.add_argument(
        "--bare-quotes",
        action="store_true",
        help="a quote inside an unquoted field is plain text",
    )
    common_parents = [data, out, master]
    csv_parents = [out, master, dialect]

    parser = argparse.ArgumentParser(prog="aidloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs")
    run = commands.add_parser(
        "run", parents=common_parents, help="run one job and store its result"
    )
    run.add_argument("job", choices=job_names, metavar="JOB")
    build = commands.add_parser(
        "build", parents=common_parents, help="build what is missing or out of date"
    )
    build.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="only this stage and what it needs",
    )
    build.add_argument(
        "--downloads",
        help="folder of downloaded files to read in place of the tables it covers",
    )
    land = commands.add_parser(
        "land", parents=[data, master], help="add new downloads to stored_files"
    )
    land.add_argument(
        "folder",
        help="folder with one subfolder per moment of download, such as 20250131T120000",
    )
    load = commands.add_parser(
        "load",
        parents=csv_parents,
        help="store a CSV delivery of a source as a typed table",
    )
    load.add_argument("source", choices=SCHEMAS)
    load.add_argument("path", help="a CSV file, or a folder of them")
    stack = commands.add_parser(
        "stack",
        parents=csv_parents,
        help="store any CSV files as one table, guessing types",
    )
    stack.add_argument("name", help="the name of the table")
    stack.add_argument("paths", nargs="+", help="CSV files, or folders of them")
    stack.add_argument(
        "--missing",
        action="append",
        metavar="TEXT",
        help="a text that means null, in place of NA",
    )
    stack.add_argument(
        "--as-text",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a column to leave as text",
    )
    follow = commands.add_parser(
        "follow", parents=common_parents, help="update a table from newly landed files"
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
