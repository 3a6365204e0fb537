"""The command line: ingestion, upkeep of the table, and queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventquay.catalog import jobs
from eventquay.plans.intake.repair import replay_rejects
from eventquay.plans.table import loading, lookups, retention
from eventquay.schema import EVENT_TYPES
from eventquay.session import build_session
from eventquay.sources.archive import Replay, archive_lines, read_lines
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.event_table import COMPACT_AFTER_UPSERTS, EventTable
from eventquay.sources.jdbc import JdbcEventTable
from eventquay.sources.landing import (
    FILES_PER_BATCH,
    LINES_PER_FILE,
    TRIGGER_INTERVAL_S,
    write_events,
)
from eventquay.sources.quarantine import Quarantine
from eventquay.storage.commits import read_published
from eventquay.streaming import runner
from eventquay.streaming.feed import start_feed
from eventquay.streaming.ingest import EventTarget, Ingestion
from eventquay.streaming.monitor import ProgressMonitor

# A password on the command line would show in the process list.
PASSWORD_VARIABLE = "EVENTQUAY_JDBC_PASSWORD"

Arguments = argparse.Namespace


def create_table(spark: SparkSession, args: Arguments) -> None:
    """Create the event table if it is absent."""
    _build_target(spark, args).create()


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Watch a landing folder and upsert its events until interrupted."""
    job = Ingestion(
        spark,
        args.source,
        _build_target(spark, args, args.compact_after),
        args.checkpoint,
        args.audit,
        args.files_per_batch,
        args.event_types,
    )
    interval_s = None if args.once else args.trigger
    with job.upkeep:
        if args.monitor:
            with ProgressMonitor(job, interval_s) as monitor:
                runner.run_until_stopped(monitor.query, monitor.poll)
        else:
            runner.run_until_stopped(job.start(interval_s))


def feed(spark: SparkSession, args: Arguments) -> None:
    """Watch a landing folder and append its records, unchecked, to the dataset wire_events."""
    pace = (None if args.once else args.trigger, args.files_per_batch)
    runner.run_until_stopped(
        start_feed(spark, args.source, args.data, args.checkpoint, *pace)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the table from a whole landing folder in one run."""
    loading.backfill(spark, args.source, args.table, args.quarantine, args.event_types)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Repair quarantined records and upsert those that then pass."""
    rejects = Quarantine(spark, args.quarantine).read()
    outcomes = replay_rejects(rejects, EventTable(spark, args.table), args.verdicts)
    _print_result(outcomes.groupBy("outcome").count())


def compact(spark: SparkSession, args: Arguments) -> None:
    """Fold pending upserts into a snapshot, and list the folders that are no longer needed."""
    table = EventTable(spark, args.table)
    table.compact()
    for folder in table.obsolete_folders():
        print(folder)


def expire(spark: SparkSession, args: Arguments) -> None:
    """Move the events that were last written before a UTC time into an archive."""
    retention.archive_expired(EventTable(spark, args.table), args.archive, args.cutoff)


def erase(spark: SparkSession, args: Arguments) -> None:
    """Publish the table and the feed anew, without the users who are silent since a UTC time."""
    table = EventTable(spark, args.table)
    retained = WIRE_EVENTS.read(spark, args.data)
    homes = (args.new_table, args.new_feed)
    _output_result(
        retention.purge_dormant_user_data(table, retained, *homes, args.cutoff), args
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the table's events as JSON-lines files."""
    write_events(_build_target(spark, args).read(), args.folder, args.lines_per_file)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Pack a landing folder's lines into an archive, leaving the folder as it is."""
    archive_lines(read_lines(spark, args.source), args.archive)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Land an archive's lines again, in their order of arrival."""
    Replay(read_published(spark, args.archive), args.folder).land()


def count(spark: SparkSession, args: Arguments) -> None:
    """Print the number of stored events, once or until interrupted."""
    target = _build_target(spark, args)
    with suppress(KeyboardInterrupt):
        for number in (
            lookups.watch_count(target, args.watch) if args.watch else [target.count()]
        ):
            print(number, flush=True)


def latest(spark: SparkSession, args: Arguments) -> None:
    """Print the newest events."""
    _print_result(_build_target(spark, args).newest(args.rows), args.rows)


def between(spark: SparkSession, args: Arguments) -> None:
    """Fetch the events from one UTC time up to another, reading only those."""
    _output_result(_build_target(spark, args).between(args.start, args.end), args)


def lookup(spark: SparkSession, args: Arguments) -> None:
    """Fetch the events of one session or of one category."""
    target = _build_target(spark, args)
    fetch = target.of_session if args.by == "session" else target.of_category
    _output_result(fetch(args.value), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query in which the table is called `events`."""
    _build_target(spark, args).read().createOrReplaceTempView("events")
    _output_result(spark.sql(args.query), args)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run one of the library's jobs on the Parquet datasets of a folder."""
    _output_result(jobs()[args.job](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventquay", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *options: Callable, **paths: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(action=action)
        for name, meaning in paths.items():
            flag = f"--{name.replace('_', '-')}"
            sub.add_argument(flag, required=True, metavar="PATH", help=meaning)
        for add_options in options:
            add_options(sub)
        return sub

    source = "the landing folder"
    table = "the Parquet event table"
    data = "the folder of datasets"
    checkpoint = "where the job remembers the files it has read"
    command(create_table, _target_options)
    command(
        ingest,
        _target_options,
        _type_options,
        _trigger_options,
        _upkeep_options,
        source=source,
        checkpoint=checkpoint,
        audit="where the quarantine and the batch log go",
    )
    command(feed, _trigger_options, source=source, data=data, checkpoint=checkpoint)
    command(
        backfill,
        _type_options,
        source=source,
        table=table,
        quarantine="where rejects go",
    )
    command(
        repair,
        table=table,
        quarantine="the rejects",
        verdicts="where the new verdicts go",
    )
    command(compact, table=table)
    command(expire, _cutoff_option, table=table, archive="where expired events go")
    command(
        erase,
        _cutoff_option,
        _output_options,
        table=table,
        data=data,
        new_table="a new folder for the table",
        new_feed="a new folder for the feed",
    )
    exporting = command(export, _target_options, folder="where the files go")
    exporting.add_argument(
        "--lines-per-file", type=int, default=LINES_PER_FILE, metavar="N"
    )
    command(archive, source=source, archive="where the archive goes")
    command(replay, archive="the archive", folder=source)
    counting = command(count, _target_options)
    counting.add_argument(
        "--watch", type=float, nargs="?", const=1.0, metavar="SECONDS"
    )
    command(latest, _target_options).add_argument(
        "--rows", type=int, default=5, metavar="N"
    )
    fetching = command(between, _target_options, _output_options)
    fetching.add_argument("start", type=datetime.fromisoformat)
    fetching.add_argument("end", type=datetime.fromisoformat)
    finding = command(lookup, _target_options, _output_options)
    finding.add_argument("by", choices=["session", "category"])
    finding.add_argument("value")
    command(sql, _target_options, _output_options).add_argument("query")
    running = command(run, _output_options, data=data)
    running.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    running.epilog = "jobs:\n" + "\n".join(
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs().items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("eventquay").setLevel(logging.INFO)
    args.action(build_session(), args)


def _target_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--table", metavar="PATH", help="the Parquet event table")
    place.add_argument(
        "--jdbc-url", metavar="URL", help="a PostgreSQL or Derby database"
    )
    parser.add_argument("--jdbc-table", default="events", metavar="NAME")
    parser.add_argument(
        "--jdbc-user", metavar="NAME", help=f"the password is ${PASSWORD_VARIABLE}"
    )


def _type_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--event-types", nargs="+", default=EVENT_TYPES, metavar="TYPE")


def _trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trigger", type=float, default=TRIGGER_INTERVAL_S, metavar="SECONDS"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the backlog is worked off"
    )


def _upkeep_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--compact-after",
        type=int,
        default=COMPACT_AFTER_UPSERTS,
        metavar="N",
        help="compact a Parquet table beside the stream when N upserts are pending; 0 for never",
    )
    parser.add_argument(
        "--monitor", action="store_true", help="log rates and backlog per batch"
    )


def _cutoff_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("cutoff", type=datetime.fromisoformat)


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, metavar="N", help="rows to print otherwise"
    )


def _build_target(
    spark: SparkSession, args: Arguments, compact_after: int = 0
) -> EventTarget:
    if args.table:
        return EventTable(spark, args.table, compact_after)
    login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_VARIABLE)}
    given = {name: value for name, value in login.items() if value}
    return JdbcEventTable(spark, args.jdbc_url, args.jdbc_table, given)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_result(result, args.rows)


def _print_result(result: DataFrame, rows: int = 20) -> None:
    result.show(rows, truncate=False)
