"""Command-line interface: ``lookup`` and ``export`` process files, and ``run`` runs a job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmark import __version__
from shelfmark.jobs.registry import JOBS
from shelfmark.lookup import InputFormats, export_files, lookup_files
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.filesystem import require_new_output


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("shelfmark").getOrCreate()
    try:
        arguments.command(spark, arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"shelfmark: {error}") from error


def _run_lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lookup_files(
        spark, single_file=arguments.single_file, **_build_file_options(arguments)
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    export_files(spark, **_build_file_options(arguments))


def _build_file_options(arguments: argparse.Namespace) -> dict:
    columns = tuple(arguments.request_columns.split(","))
    return {
        "request_path": arguments.requests,
        "catalog_path": arguments.catalog,
        "output": arguments.output,
        "rules": MatchRules(
            arguments.min_title_sim, arguments.fuzzy_authors, arguments.min_author_sim
        ),
        "formats": InputFormats(
            arguments.request_header,
            arguments.catalog_header,
            arguments.catalog_quoting,
            columns,
        ),
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.save:
        require_new_output(spark, arguments.save)
    options = {"output": arguments.output} if "output" in arguments else {}
    result = arguments.job(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Find wanted works in a library catalog."
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True)
    bool_flag = argparse.BooleanOptionalAction

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "requests", help="comma-separated file or folder; author first, title second"
    )
    common.add_argument(
        "catalog", help="tab-separated catalog dump, a file or a folder"
    )
    common.add_argument("output", help="a new folder for the result")
    common.add_argument(
        "--fuzzy-authors",
        action=bool_flag,
        default=False,
        help="accept misspelled names",
    )
    common.add_argument(
        "--min-author-sim",
        type=float,
        default=DEFAULT_RULES.min_author_sim,
        metavar="SHARE",
    )
    common.add_argument(
        "--min-title-sim",
        type=float,
        default=DEFAULT_RULES.min_title_sim,
        metavar="SHARE",
    )
    common.add_argument(
        "--request-header",
        action=bool_flag,
        default=True,
        help="request files start with a header",
    )
    common.add_argument(
        "--request-columns",
        default="author,title",
        metavar="NAMES",
        help="used without a header",
    )
    common.add_argument(
        "--catalog-header",
        action=bool_flag,
        default=True,
        help="dump files start with a header",
    )
    common.add_argument(
        "--catalog-quoting",
        action=bool_flag,
        default=True,
        help="dump fields may be quoted",
    )

    lookup = commands.add_parser(
        "lookup", parents=[common], help="look up request files in a catalog dump"
    )
    lookup.add_argument(
        "--single-file",
        action=bool_flag,
        default=True,
        help="write the report as one file",
    )
    lookup.set_defaults(command=_run_lookup)
    export = commands.add_parser(
        "export", parents=[common], help="the same, with one line per matching volume"
    )
    export.set_defaults(command=_run_export)

    run = commands.add_parser("run", help="run a job over a folder of Parquet tables")
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = jobs.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        if "output" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output",
                metavar="PATH",
                help="a folder for the files that the job writes",
            )
        job_parser.set_defaults(command=_run_job, job=job)
    return parser
