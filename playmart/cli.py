"""Command-line interface; see `python -m playmart --help`. Any path may be a storage URI."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from playmart.definitions import all_queries
from playmart.maintenance.compaction import compact
from playmart.maintenance.erasure import IncompleteErasure
from playmart.maintenance.jobs import run_erasure, run_merge, run_withdrawal
from playmart.plans import all_fields, jobs, views, wide
from playmart.plans.warehouse import IncompleteOutputError, Warehouse
from playmart.quality.audits import audit_dimension_keys
from playmart.schemas import STAR_TABLES
from playmart.session import build_session
from playmart.sources import exports, feeds, files
from playmart.sources.layouts import STAR_LAYOUTS
from playmart.sources.scratch import scratch_scope
from playmart.streaming.counts import HourlyPlays, TrendingSongs
from playmart.streaming.ingest import LiveSongplays, LogIngest
from playmart.streaming.listeners import ListeningSessions, PlayFeedback, UserStates

_PUBLISHING_JOBS = {
    "refresh": jobs.run_full_refresh,
    "catalog": jobs.run_catalog_job,
    "activity": jobs.run_activity_job,
}
_MAINTENANCE_JOBS = {"merge": run_merge, "erase": run_erasure}
_STREAMS = {
    "ingest": LogIngest,
    "songplays": LiveSongplays,
    "hourly": HourlyPlays,
    "trending": TrendingSongs,
    "sessions": ListeningSessions,
    "users": UserStates,
    "feedback": PlayFeedback,
}
# Errors the user can fix, reported without a traceback.
_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    IncompleteOutputError,
    IncompleteErasure,
    feeds.HiddenFeedFiles,
    PySparkException,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except _USER_ERRORS as error:
        parser.exit(1, f"playmart: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("playmart", description="A star schema of music listening.")
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in _PUBLISHING_JOBS.items():
        subparser = add_command(
            name, _docstring_summary(job), _publish, _build_feed_parser()
        )
        subparser.add_argument("--layout", choices=STAR_LAYOUTS, default="keyed")
        subparser.add_argument(
            "--if-exists", choices=jobs.IF_EXISTS_CHOICES, default="replace"
        )
        subparser.add_argument(
            "--keep-duplicates", action="store_true", help="in the dimensions"
        )
    for name, job in _MAINTENANCE_JOBS.items():
        add_command(
            name, _docstring_summary(job), _handle_maintenance, _build_feed_parser()
        )
    withdraw_parser = add_command(
        "withdraw",
        _docstring_summary(run_withdrawal),
        _handle_withdraw,
        _build_feed_parser(),
    )
    withdraw_parser.add_argument(
        "files", nargs="+", help="paths or patterns below the input root"
    )
    add_command(
        "wide",
        "Publish the flat table `wide_songplays`.",
        _handle_wide,
        _build_feed_parser(),
    )
    add_command(
        "export",
        "Export the plays with every field of the log.",
        _handle_export,
        _build_feed_parser(),
    )

    stream_parser = add_command(
        "stream",
        "Update a table as log files arrive.",
        _handle_stream,
        _build_feed_parser(),
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    sql_parser = add_command(
        "sql",
        "Answer SQL over the tables of a stored star.",
        _handle_sql,
        _build_result_parser(),
    )
    audit_parser = add_command(
        "audit",
        "Report on the keys of a stored star.",
        _handle_audit,
        _build_result_parser(),
    )
    compact_parser = add_command(
        "compact", "Merge the small files of a stored star.", _handle_compact
    )
    for subparser in (sql_parser, audit_parser, compact_parser):
        subparser.add_argument("root", help="an output root of the jobs")
    parent_parsers = _build_feed_parser(with_output=False), _build_result_parser()
    feed_sql_parser = add_command(
        "feed-sql",
        _docstring_summary(views.query_feeds),
        _handle_feed_sql,
        *parent_parsers,
    )
    for subparser in (sql_parser, feed_sql_parser):
        subparser.add_argument("statement")
    sql_parser.add_argument(
        "--feeds", help="an input root, to bind song_data and log_data as well"
    )

    query_parser = add_command(
        "query",
        "Run a named query on a delivery folder.",
        _handle_query,
        _build_result_parser(),
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `playmart list`"
    )
    query_parser.add_argument(
        "data_dir", help="holds the catalog and the log as Parquet tables"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _build_feed_parser(with_output: bool = True) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("input_root", help="holds the JSON feeds")
    if with_output:
        parser.add_argument("output_root", help="holds the tables")
    parser.add_argument("--catalog-pattern", default=feeds.CATALOG_FEED.pattern)
    parser.add_argument("--log-pattern", default=feeds.LOG_FEED.pattern)
    parser.add_argument("--bad-lines", choices=feeds.BAD_LINE_CHOICES, default="keep")
    return parser


def _build_result_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="a new folder for the result; else it is shown"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def _build_job_options(args: Namespace, **write_options) -> jobs.JobOptions:
    catalog = replace(
        feeds.CATALOG_FEED, pattern=args.catalog_pattern, bad_lines=args.bad_lines
    )
    log = replace(feeds.LOG_FEED, pattern=args.log_pattern, bad_lines=args.bad_lines)
    return jobs.JobOptions(catalog_feed=catalog, log_feed=log, **write_options)


def _publish(spark: SparkSession, args: Namespace) -> None:
    options = _build_job_options(
        args,
        layout=args.layout,
        if_exists=args.if_exists,
        keep_duplicates=args.keep_duplicates,
    )
    _PUBLISHING_JOBS[args.command](spark, args.input_root, args.output_root, options)


def _handle_maintenance(spark: SparkSession, args: Namespace) -> None:
    _MAINTENANCE_JOBS[args.command](
        spark, args.input_root, args.output_root, _build_job_options(args)
    )


def _handle_withdraw(spark: SparkSession, args: Namespace) -> None:
    run_withdrawal(
        spark, args.input_root, args.output_root, args.files, _build_job_options(args)
    )


def _handle_wide(spark: SparkSession, args: Namespace) -> None:
    options = _build_job_options(args)
    inputs = jobs.parse_feeds(
        spark, args.input_root, options.log_feed, options.catalog_feed
    )
    wide.publish_wide(*inputs, files.join_path(args.output_root, "wide_songplays"))


def _handle_export(spark: SparkSession, args: Namespace) -> None:
    lines = feeds.read_lines(spark, args.input_root, args.log_pattern)
    path = files.join_path(args.output_root, "csv", "plays_all_fields")
    export = all_fields.export_plays(lines, path)
    export.profile().orderBy("field").show(len(export.fields))


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    options = _build_job_options(args)
    job_class = _STREAMS[args.job]
    if job_class is LogIngest:
        source = feeds.stream_lines(spark, args.input_root, args.log_pattern)
    else:
        source = feeds.stream_feed(spark, args.input_root, options.log_feed)
    if job_class in (LiveSongplays, TrendingSongs):
        (catalog,) = jobs.parse_feeds(spark, args.input_root, options.catalog_feed)
        job = job_class(spark, args.output_root, catalog)
    else:
        job = job_class(spark, args.output_root)
    job.start(source, args.every).awaitTermination()


def _handle_sql(spark: SparkSession, args: Namespace) -> None:
    views.register_views(Warehouse(spark, args.root).read_star().tables())
    if args.feeds:
        _output_result(views.query_feeds(spark, args.feeds, args.statement), args)
    else:
        _output_result(spark.sql(args.statement), args)


def _handle_feed_sql(spark: SparkSession, args: Namespace) -> None:
    _output_result(
        views.query_feeds(
            spark, args.input_root, args.statement, _build_job_options(args)
        ),
        args,
    )


def _handle_audit(spark: SparkSession, args: Namespace) -> None:
    _output_result(audit_dimension_keys(Warehouse(spark, args.root).read_star()), args)


def _handle_compact(spark: SparkSession, args: Namespace) -> None:
    for name in STAR_TABLES:
        rewritten_partitions = compact(Warehouse(spark, args.root).table(name))
        print(f"{name}: {len(rewritten_partitions)} partitions rewritten")


def _handle_query(spark: SparkSession, args: Namespace) -> None:
    _output_result(all_queries()[args.name](spark, args.data_dir), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if not args.output:
        result.show(truncate=60)
    elif args.format == "csv":
        exports.write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
