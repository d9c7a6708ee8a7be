"""Command-line interface for running jobs from a scheduler. Exits non-zero on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from footfall.errors import FootfallError
from footfall.operators.reports import SCHEDULED_REPORTS, Report, get_report
from footfall.operators.state_changes import FAULTS
from footfall.periods import CALENDAR_GRAINS, GRAINS, Period, utc_now
from footfall.plans import (
    daily,
    erasure,
    exports,
    hourly,
    ingest,
    migration,
    preparation,
    reconciliation,
    reporting,
    state,
    state_audit,
)
from footfall.runtime.location import Location
from footfall.runtime.session import session_builder
from footfall.schema import STATES, StateKind
from footfall.sources.dashboard import DashboardTree
from footfall.sources.landing import event_stream
from footfall.sources.raw_logs import RawLogs
from footfall.sources.warehouse import Warehouse
from footfall.streaming.ingest import CleanLogStream, FirstSeenStream
from footfall.streaming.log_feed import FILES_PER_BATCH, LogFeed
from footfall.streaming.usage import (
    HourlyPageViewStream,
    SessionDurationStream,
    UsersSessionsStream,
)

log = logging.getLogger("footfall")

_LINE_STREAMS = {"clean_log": CleanLogStream, "first_seen": FirstSeenStream}
_EVENT_STREAMS = {
    "hourly_page_views": HourlyPageViewStream,
    "users_sessions": UsersSessionsStream,
    "session_durations": SessionDurationStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder(f"footfall {args.command}").getOrCreate()
    try:
        args.run(Warehouse(spark, args.warehouse), args)
    except FootfallError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Clean logs, merge state and publish reports for every pending day up to the target."""
    day = _resolve_period(args).start.date()
    raw_logs = _raw_logs(warehouse, args)
    daily.run_daily(
        warehouse,
        raw_logs,
        day,
        _states(args),
        dashboard=_get_dashboard(warehouse, args),
    )


def _run_hourly(warehouse: Warehouse, args: Namespace) -> None:
    """Publish one hour's reports directly from the raw logs."""
    raw_logs = _raw_logs(warehouse, args)
    hourly.run_hourly(
        warehouse,
        raw_logs,
        [_resolve_period(args)],
        dashboard=_get_dashboard(warehouse, args),
    )


def _run_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the warehouse with late-arriving files for the target day."""
    day = _resolve_period(args).start.date()
    raw_logs = _raw_logs(warehouse, args)
    daily.backfill(
        warehouse, raw_logs, day, _states(args), _get_dashboard(warehouse, args)
    )


def _run_backfill_hours(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill published hours with the target day's late files and list the hours that changed."""
    day = _resolve_period(args).start.date()
    raw_logs = _raw_logs(warehouse, args)
    for hour in hourly.backfill_hours(
        warehouse, raw_logs, day, _get_dashboard(warehouse, args)
    ):
        print(hour.label)


def _run_prepare(warehouse: Warehouse, args: Namespace) -> None:
    """Run a single step of the daily job: counting, cleaning, a state merge or the key lists."""
    raw_logs = _raw_logs(warehouse, args) if args.logs else None
    preparation.run_preparation(
        warehouse, args.job, args.target, raw_logs, args.now, _states(args)
    )


def _run_clean(warehouse: Warehouse, args: Namespace) -> None:
    """Only count and clean a period's log files, for example to load historical logs."""
    raw_logs = _raw_logs(warehouse, args)
    ingest.clean_logs(warehouse, raw_logs, raw_logs.days_of(_resolve_period(args)))


def _run_report(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute and publish reports for one period; used for the weekly and monthly runs."""
    periods = [_resolve_period(args)]
    dashboard = _get_dashboard(warehouse, args)
    reporting.run_periods(
        warehouse, periods, args.now.date(), _resolve_reports(args), dashboard=dashboard
    )


def _run_deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Export one period's published reports to the dashboard directory."""
    period = _resolve_period(args)
    dashboard = DashboardTree(warehouse.spark, args.to)
    if period.grain == "day" and not args.names:
        exports.export_daily_outputs(warehouse, dashboard, [period.start.date()])
    else:
        exports.export_reports(warehouse, dashboard, [period], _resolve_reports(args))


def _run_export_log(warehouse: Warehouse, args: Namespace) -> None:
    """Export one period of the clean log as text in the collector format."""
    period = _resolve_period(args)
    today = args.now.date()
    events = warehouse.clean_log.read_period(period, today)
    exports.export_log_lines(
        events, Location.of(warehouse.spark, args.to), period.log_days(today)
    )


def _export_state(warehouse: Warehouse, args: Namespace) -> None:
    """Export both first-seen tables for the target day as TSV."""
    day = _resolve_period(args).start.date()
    states = {kind: warehouse.snapshots(kind).read(day) for kind in STATES}
    state.export_states(states, Location.of(warehouse.spark, args.to), day)


def _run_import_state(warehouse: Warehouse, args: Namespace) -> None:
    """Merge first-seen TSV files into the target day's state tables, or initialize the tables."""
    paths = {kind: getattr(args, f"{kind.name}_state") for kind in STATES}
    state.merge_external_state_files(
        warehouse, paths, _resolve_period(args).start.date()
    )


def _run_migrate(warehouse: Warehouse, args: Namespace) -> None:
    """Import another installation's clean text logs and its state for the target day."""
    paths = {kind: getattr(args, f"{kind.name}_state") for kind in _states(args)}
    migration.migrate(
        warehouse, _raw_logs(warehouse, args), paths, _resolve_period(args).start.date()
    )


def _run_reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile delivered report files against the warehouse and fail on any mismatch."""
    dashboard = DashboardTree(warehouse.spark, args.tree)
    mismatch_count, malformed_count = (
        df.count() for df in reconciliation.reconcile_reports(warehouse, dashboard)
    )
    if mismatch_count or malformed_count:
        raise FootfallError(
            f"{mismatch_count} figures differ and {malformed_count} lines are unreadable"
        )


def _reconcile_state(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile external first-seen files against the warehouse and fail on any mismatch."""
    paths = {kind: getattr(args, f"{kind.name}_state") for kind in STATES}
    day = _resolve_period(args).start.date()
    errors = []
    for kind, lines in state.read_state_files(warehouse.spark, paths).items():
        results = state_audit.reconcile_state(warehouse, kind, lines, day)
        mismatch_count, malformed_count = (df.count() for df in results)
        if mismatch_count or malformed_count:
            errors.append(
                f"{mismatch_count} {kind.name} keys differ, {malformed_count} lines unreadable"
            )
    if errors:
        raise FootfallError("; ".join(errors))


def _run_audit_merge(warehouse: Warehouse, args: Namespace) -> None:
    """Count the state changes from the target day's merge and fail if a known user was lost."""
    fault_count = 0
    changes_by_kind = state_audit.audit_merge(
        warehouse, _states(args), _resolve_period(args).start.date()
    )
    for kind, changes in changes_by_kind.items():
        for change, key_count in sorted(changes.groupBy("change").count().collect()):
            print(kind.name, change, key_count, sep="\t")
            fault_count += key_count * (change in FAULTS)
    if fault_count:
        raise FootfallError(f"{fault_count} unexpired rows were {' or '.join(FAULTS)}")


def _run_erase(warehouse: Warehouse, args: Namespace) -> None:
    """Delete users from the log, quarantine and state tables, and exclude them from future runs."""
    erasure.erase_users(warehouse, warehouse.spark.read.parquet(args.requests))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream log files or a directory of clean events into a live table."""
    spark = warehouse.spark
    table_dir = warehouse.root / "live" / args.table
    if args.table in _EVENT_STREAMS:
        events = event_stream(spark, args.input, args.max_files)
        _EVENT_STREAMS[args.table](spark, table_dir).start(
            events, args.every
        ).awaitTermination()
        return
    job = _LINE_STREAMS[args.table](spark, table_dir, warehouse.erased)
    if isinstance(job, FirstSeenStream):
        job.seed(*(warehouse.snapshots(kind).latest() for kind in STATES))
    LogFeed(job, RawLogs(spark, args.input, args.keep_marks), args.max_files).run(
        args.every
    )


def _run_list_disposable(warehouse: Warehouse, args: Namespace) -> None:
    """List the directories that are safe to delete. The jobs never delete them."""
    for directory in warehouse.disposable():
        print(directory)


def _resolve_period(args: Namespace) -> Period:
    return Period.resolve(args.grain, args.target, args.now)


def _raw_logs(warehouse: Warehouse, args: Namespace) -> RawLogs:
    return RawLogs(warehouse.spark, args.logs, args.keep_marks)


def _get_dashboard(warehouse: Warehouse, args: Namespace) -> DashboardTree | None:
    return DashboardTree(warehouse.spark, args.deliver_to) if args.deliver_to else None


def _states(args: Namespace) -> list[StateKind]:
    return [
        replace(kind, keep_months=getattr(args, f"{kind.name}_keep_months"))
        for kind in STATES
    ]


def _resolve_reports(args: Namespace) -> Sequence[Report]:
    return [get_report(name) for name in args.names] or SCHEDULED_REPORTS


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="footfall", description="Usage analytics for mobile apps."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, grains: Sequence[str] = ("day",)
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, grain=grains[0] if len(grains) == 1 else "day"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds all tables"
        )
        if len(grains) > 1:
            subparser.add_argument("--grain", choices=grains, default="day")
        if grains:
            subparser.add_argument(
                "--target", help="period label; by default the latest period"
            )
            subparser.add_argument(
                "--now",
                type=datetime.fromisoformat,
                default=utc_now(),
                help="UTC time of the run",
            )
        return subparser

    daily_parsers = [
        add_command("daily", _daily),
        add_command("backfill", _run_backfill),
    ]
    hourly_parser = add_command("hourly", _run_hourly, ["hour"])
    prepare = add_command("prepare", _run_prepare)
    clean = add_command("clean", _run_clean, CALENDAR_GRAINS)
    report = add_command("report", _run_report, GRAINS)
    deliver = add_command("deliver", _run_deliver, GRAINS)
    export_log = add_command("export-log", _run_export_log, CALENDAR_GRAINS)
    export_state = add_command("export-state", _export_state)
    import_state = add_command("adopt", _run_import_state)
    backfill_hours = add_command("backfill-hours", _run_backfill_hours)
    migrate = add_command("migrate", _run_migrate)
    reconcile = add_command("reconcile", _run_reconcile, grains=())
    reconcile_state = add_command("reconcile-state", _reconcile_state)
    audit_merge = add_command("audit-merge", _run_audit_merge)
    stream = add_command("stream", _stream, grains=())
    erase = add_command("erase", _run_erase, grains=())
    add_command("disposable", _run_list_disposable, grains=())

    log_input_parsers = (
        *daily_parsers,
        hourly_parser,
        backfill_hours,
        clean,
        prepare,
        migrate,
    )
    for subparser in (*log_input_parsers, stream):
        subparser.add_argument(
            "--keep-marks",
            action=BooleanOptionalAction,
            default=True,
            help="whether a byte order mark stays in a file's first line",
        )
    for subparser in log_input_parsers:
        subparser.add_argument(
            "--logs",
            required=subparser is not prepare,
            help="path template with {yyyy}, {MM} and {dd}",
        )
    for subparser in (*daily_parsers, hourly_parser, backfill_hours, report):
        subparser.add_argument(
            "--deliver-to", help="the dashboard's folder, to end by delivering there"
        )
    for subparser in (report, deliver):
        subparser.add_argument(
            "names", nargs="*", help="reports; by default the twelve scheduled ones"
        )
    for subparser in (deliver, export_log, export_state):
        subparser.add_argument("--to", required=True, help="folder to write below")
    for kind in STATES:
        for subparser in (import_state, migrate, reconcile_state):
            subparser.add_argument(
                f"--{kind.name}-state", required=True, help="text file or folder"
            )
        for subparser in (*daily_parsers, prepare, migrate, audit_merge):
            subparser.add_argument(
                f"--{kind.name}-keep-months", type=int, default=kind.keep_months
            )
    prepare.add_argument("job", choices=preparation.JOB_NAMES)
    reconcile.add_argument(
        "--tree", required=True, help="root of the delivered report files"
    )
    erase.add_argument(
        "--requests", required=True, help="Parquet table of appkey and token"
    )
    stream.add_argument("table", choices=[*_LINE_STREAMS, *_EVENT_STREAMS])
    stream.add_argument(
        "--input", required=True, help="log template, or folder of clean events"
    )
    stream.add_argument(
        "--every", type=int, help="seconds between batches, to keep running"
    )
    stream.add_argument(
        "--max-files",
        type=int,
        default=FILES_PER_BATCH,
        help="most files per micro-batch",
    )
    return parser
