"""Incident-report analytics on Spark.

A TOPIC is kafka://host:port/name or a folder, with any Spark source options given as a query string. TABLES is a
JDBC URL or a folder; database credentials are read from BEATLEDGER_DB_USER and BEATLEDGER_DB_PASSWORD. RECORDS is
Parquet data with the schema of the incidents table.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beatledger.jobs.archive import IncidentArchive
from beatledger.jobs.backfill import backfill_serving_tables
from beatledger.jobs.current_incidents import CurrentIncidents
from beatledger.jobs.dead_letters import replay_dead_letters
from beatledger.jobs.incremental_rollup import IncrementalRollup
from beatledger.jobs.load import load_folder
from beatledger.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from beatledger.operators.codes import enrich
from beatledger.operators.records import filter_countable
from beatledger.operators.serving import build_monitor_report, get_latest_inserted_rows
from beatledger.plans.catalog import get_all_queries
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT, ResultFormat
from beatledger.session import build_session
from beatledger.sinks.append_table import AppendTable
from beatledger.sinks.destinations import open_serving_table
from beatledger.sinks.keyed_table import read_keyed_table
from beatledger.sinks.serving_table import ServingTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.tables import read_records
from beatledger.sources.topics import open_topic
from beatledger.streaming.analytics import start_analytics
from beatledger.streaming.handover import start_handover
from beatledger.streaming.ingest import start_folder_watch
from beatledger.streaming.launch import JOBS, Launch
from beatledger.streaming.run import Emit, Service, StreamRun
from beatledger.streaming.table_writer import TableWriterService, start_table_writer

RESULTS = {result.name: result for result in (ROLLUP_FORMAT, ALERT_FORMAT)}
MAX_DISPLAY_ROWS = 100


def load(options: Namespace) -> DataFrame:
    """Validate a folder of CSV exports and publish its records to the incident topic."""
    spark = build_session()
    folder = ExportFolder(options.folder, options.skip_unreadable)
    return load_folder(
        spark, folder, open_topic(spark, options.topic), options.quarantine
    ).orderBy("file_name")


def analyse(options: Namespace) -> StreamingQuery:
    """Publish rollups and alerts from the incident topic."""
    spark = build_session()
    source, rollup_topic, alert_topic = (
        open_topic(spark, address)
        for address in (
            options.incident_topic,
            options.rollup_topic,
            options.alert_topic,
        )
    )
    return start_analytics(
        source,
        _build_code_file(options),
        rollup_topic,
        alert_topic,
        options.emit,
        _build_stream_run(options),
        options.rule,
        options.fallback_times,
    )


def serve(options: Namespace) -> StreamingQuery:
    """Upsert a result topic into its serving table."""
    table = _serving_table(options, RESULTS[options.result])
    return start_table_writer(
        open_topic(build_session(), options.topic), table, _build_stream_run(options)
    )


def write(options: Namespace) -> Service:
    """Upsert both result topics as one service, with a quarantine and a daily ledger in the BOOKS folder."""
    spark = build_session()
    routes = {
        options.rollup_table: (open_topic(spark, options.rollup_topic), ROLLUP_FORMAT),
        options.alert_table: (open_topic(spark, options.alert_topic), ALERT_FORMAT),
    }
    return TableWriterService(spark, options.tables, routes, options.books).start(
        _build_stream_run(options)
    )


def monitor(options: Namespace) -> DataFrame:
    """Show the row count and the five latest rows of each serving table."""
    tables = {
        result: _serving_table(options, result).read() for result in RESULTS.values()
    }
    if options.in_full:
        result = RESULTS[options.in_full]
        return get_latest_inserted_rows(tables[result], result)
    return build_monitor_report(tables).orderBy("table_name", "place")


def backfill(options: Namespace) -> DataFrame:
    """Backfill both serving tables directly from a folder of CSV exports."""
    tables = [
        _serving_table(options, result) for result in (ROLLUP_FORMAT, ALERT_FORMAT)
    ]
    audit_df = backfill_serving_tables(
        build_session(),
        ExportFolder(options.folder),
        _build_code_file(options),
        *tables,
        options.rule,
        options.quarantine,
    )
    return audit_df.orderBy("file_name")


def watch(options: Namespace) -> StreamingQuery:
    """Watch a folder and append the records of each new export to a table."""
    spark = build_session()
    table = AppendTable(spark, options.destination)
    return start_folder_watch(
        spark, ExportFolder(options.folder), table, _build_stream_run(options)
    )


def stream(options: Namespace) -> StreamingQuery:
    """Run a single streaming job on the incident topic."""
    spark = build_session()
    source = open_topic(spark, options.incident_topic)
    launcher = Launch(
        spark,
        source,
        options.destination,
        _build_stream_run(options),
        _build_code_file(options),
        options.rule,
    )
    return JOBS[options.job](launcher)


def handover(options: Namespace) -> StreamingQuery:
    """Bootstrap a table of 30-day counts from stored records, then stream the remaining incidents from the topic."""
    spark = build_session()
    records_df = read_records(spark, options.records)
    source = open_topic(spark, options.incident_topic)
    return start_handover(
        records_df,
        source,
        _build_code_file(options),
        options.destination,
        _build_stream_run(options),
    )


def resend(options: Namespace) -> DataFrame:
    """Repair dead letters with non-standard date formats or field names, and replay each to the incident topic once."""
    spark = build_session()
    outcomes_df = replay_dead_letters(
        spark,
        options.letters,
        options.journal,
        open_topic(spark, options.incident_topic),
    )
    return outcomes_df.groupBy("outcome").count()


def archive(options: Namespace) -> DataFrame:
    """Write records to the monthly archive, overwriting the affected month partitions."""
    spark = build_session()
    target = IncidentArchive(spark, options.destination)
    target.write(
        read_records(spark, options.records), _build_code_file(options).load(spark)
    )
    return target.summary().orderBy("year_month")


def merge(options: Namespace) -> DataFrame:
    """Merge a folder of CSV exports into the table of current incidents."""
    spark = build_session()
    table = CurrentIncidents(spark, options.destination, options.buckets)
    if options.seed:
        table.seed(read_records(spark, options.seed))
    table.merge_exports(ExportFolder(options.folder).read(spark))
    return table.read().groupBy("outcome").count()


def refresh(options: Namespace) -> None:
    """Add the counts from one load of records to a stored rollup, unless that load has already been applied."""
    spark = build_session()
    incidents_df = enrich(
        filter_countable(read_records(spark, options.records)),
        _build_code_file(options).load(spark),
    )
    IncrementalRollup(spark, options.destination).add_load(incidents_df, options.load)


def show(options: Namespace) -> DataFrame:
    """Read the current rows of a table that a job merges into."""
    spark = build_session()
    incidents_table = CurrentIncidents(spark, options.folder)
    return (
        incidents_table.read()
        if incidents_table.exists()
        else read_keyed_table(spark, options.folder)
    )


def query(options: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    return get_all_queries()[options.name](build_session(), options.data_dir)


def queries(options: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def build_parser() -> ArgumentParser:
    output_args, stream_args, code_args, alert_args, table_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument(
        "--output",
        help=f"write all rows to this new Parquet folder; by default, show {MAX_DISPLAY_ROWS}",
    )
    stream_args.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for this job's positions and state",
    )
    stream_args.add_argument(
        "--interval",
        help="keep running at a pace like '10 seconds'; by default, catch up and stop",
    )
    code_args.add_argument(
        "--codes", default="offence-codes.csv", help="the offence-code CSV file"
    )
    code_args.add_argument(
        "--ignore-quotes",
        action="store_true",
        help="split the code file at every comma",
    )
    alert_args.add_argument(
        "--days",
        type=int,
        default=DEFAULT_ALERT_RULE.days,
        help="length of an alert window",
    )
    alert_args.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_ALERT_RULE.threshold,
        help="percent of index crimes",
    )
    for name in RESULTS:
        table_args.add_argument(
            f"--{name}-table",
            default=f"{name}s",
            help=f"name of the serving table for {name}s",
        )

    parser = ArgumentParser(prog="beatledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {"result": RESULTS, "job": JOBS, "name": get_all_queries()}

    def add_command(
        handler: Callable, positionals: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
        )
        for name in positionals.split():
            help_text = "one of %(choices)s" if name in choices else None
            subparser.add_argument(
                name, choices=choices.get(name), metavar=name.upper(), help=help_text
            )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(load, "folder topic", output_args)
    command.add_argument("--quarantine", help="folder for the skipped lines")
    command.add_argument(
        "--skip-unreadable", action="store_true", help="skip a file that cannot be read"
    )
    command = add_command(
        analyse,
        "incident_topic rollup_topic alert_topic",
        code_args,
        alert_args,
        stream_args,
    )
    command.add_argument(
        "--emit",
        choices=list(Emit),
        required=True,
        help="after every change, or once per window",
    )
    command.add_argument(
        "--fallback-times",
        action="store_true",
        help="also count messages without a valid date",
    )
    add_command(serve, "result topic tables", table_args, stream_args)
    add_command(write, "rollup_topic alert_topic tables books", table_args, stream_args)
    command = add_command(monitor, "tables", table_args, output_args)
    command.add_argument(
        "--in-full",
        choices=RESULTS,
        help="show all columns of this table's newest rows",
    )
    command = add_command(
        backfill, "folder tables", code_args, alert_args, table_args, output_args
    )
    command.add_argument(
        "--quarantine", help="folder for results that are too large for their table"
    )
    add_command(watch, "folder destination", stream_args)
    add_command(
        stream, "job incident_topic destination", code_args, alert_args, stream_args
    )
    add_command(handover, "records incident_topic destination", code_args, stream_args)
    add_command(resend, "letters journal incident_topic", output_args)
    add_command(archive, "records destination", code_args, output_args)
    command = add_command(merge, "folder destination", output_args)
    command.add_argument(
        "--seed",
        metavar="RECORDS",
        help="first store the last of these records for each ID",
    )
    command.add_argument(
        "--buckets",
        type=int,
        help="how many buckets a new table gets; by default, one per task",
    )
    command = add_command(refresh, "records destination", code_args)
    command.add_argument(
        "--load",
        type=int,
        required=True,
        help="a number for this load, such as its date",
    )
    add_command(show, "folder", output_args)
    add_command(query, "name data_dir", output_args)
    add_command(queries, "")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if "threshold" in options:
        try:
            options.rule = AlertRule(options.days, options.threshold)
        except ValueError as error:
            parser.error(str(error))
    if "alert_table" in options and options.alert_table == options.rollup_table:
        parser.error("The two serving tables need different names")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    match options.run(options):
        case StreamingQuery() | Service() as active_query:
            try:
                active_query.awaitTermination()
            finally:
                active_query.stop()
        case DataFrame() as report_df if options.output:
            report_df.write.parquet(options.output)
        case DataFrame() as report_df:
            report_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_code_file(options: Namespace) -> CodeFile:
    return CodeFile(options.codes, honour_quotes=not options.ignore_quotes)


def _serving_table(options: Namespace, result: ResultFormat) -> ServingTable:
    return open_serving_table(
        build_session(),
        options.tables,
        result,
        getattr(options, f"{result.name}_table"),
    )


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.interval)
