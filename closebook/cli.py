"""Run a budgeting or period-end job against a ledger store."""

import json
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime
from decimal import Decimal
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from closebook.errors import Refused
from closebook.jobs import (
    allocation,
    close,
    consolidation,
    forecasting,
    imports,
    migration,
    reconciliation,
    upkeep,
)
from closebook.jobs.journal_posting import post_approved_journals
from closebook.jobs.reversals import reverse_due_journals
from closebook.operators.allocation.amounts import build_rule_report
from closebook.operators.closing import CloseType
from closebook.operators.forecast.methods import ForecastSettings, Method
from closebook.operators.intercompany.balances import Tolerance
from closebook.operators.validation import (
    DuplicateStrategy,
    ImportPolicy,
    ValidationMode,
)
from closebook.run import Run
from closebook.schemas import (
    BUDGET_ID,
    CENTER_CHANGES,
    FILE_LINES,
    IMPORT_ROWS,
    JOURNAL_LINES,
    JOURNALS,
    LINES,
)
from closebook.session import build_session
from closebook.sources import files, submissions
from closebook.sources.store import LedgerStore
from closebook.sources.tables import stream_table
from closebook.sql_functions import register_functions
from closebook.streaming.history import maintain_center_history
from closebook.streaming.imports import upsert_import_rows, validate_file_stream
from closebook.streaming.totals import (
    maintain_intercompany_balances,
    maintain_summary,
    watch_pending_journals,
)
from closebook.views import register_views

_Settings = TypeVar("_Settings")
_Job = Callable[[LedgerStore, Namespace, Run], DataFrame | None]

_STREAMS = {
    "screen-files": (validate_file_stream, [FILE_LINES]),
    "merge-rows": (upsert_import_rows, [IMPORT_ROWS]),
    "summary": (maintain_summary, [LINES]),
    "intercompany-balances": (maintain_intercompany_balances, [LINES]),
    "center-history": (maintain_center_history, [CENTER_CHANGES]),
    "pending-journals": (watch_pending_journals, [JOURNALS, JOURNAL_LINES]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and preview or save its result. The exit code is 1 if the job was refused or failed."""
    args = _build_parser().parse_args(argv)
    store = LedgerStore(spark or build_session(), args.store, args.seed)
    run = _settings_from_args(Run, args)
    print(f"Run {run.run_id}", file=sys.stderr)
    try:
        result_df = args.job(store, args, run)
    except Refused as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and args.result:
        result_df.write.parquet(args.result)
    elif result_df is not None:
        result_df.show(truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="closebook", description=__doc__)
    parser.add_argument("--store", required=True, help="folder of the ledger store")
    parser.add_argument(
        "--seed", help="folder of Parquet tables that a new store starts from"
    )
    parser.add_argument(
        "--result",
        help="new folder to write the whole result to, instead of printing its start",
    )
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="time of the run in UTC (default: now)",
    )
    parser.add_argument(
        "--run-id", help="repeat the id of a stopped import or close to resume it"
    )
    parser.add_argument(
        "--user", dest="user_id", type=int, help="id of the user to record"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: _Job, per_budget: bool = False) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if per_budget:
            subparser.add_argument(
                "--budgets", type=int, nargs="+", help="budget ids (default: all)"
            )
        return subparser

    add_command("migrate", _migrate).add_argument(
        "source", help="folder of Parquet tables"
    )
    _add_import_options(add_command("import", _import))
    _add_consolidation_options(
        add_command("consolidate", _consolidate, per_budget=True)
    )
    _add_allocation_options(add_command("allocate", _allocate, per_budget=True))
    _add_forecast_options(add_command("forecast", _forecast, per_budget=True))
    _add_reconciliation_options(add_command("reconcile", _reconcile, per_budget=True))
    _add_close_options(add_command("close", _close_period))
    add_command("trial-close", _trial_close)
    add_command("merge-centers", _merge_cost_centers).add_argument(
        "changes", help="Parquet path of the change feed"
    )
    add_command("refresh-summary", _refresh_summary)
    add_command("tidy-journals", _clean_up_journals)
    add_command("post-journals", _post_journals).add_argument(
        "--period", type=int, help="period id (default: all)"
    )
    add_command("reverse-journals", _reverse_journals)
    add_command("audit", _audit)
    add_command("sql", _run_sql).add_argument("statement")
    _add_stream_options(add_command("stream", _run_stream))
    return parser


def _add_choice(parser: ArgumentParser, flag: str, choices: type[StrEnum]) -> None:
    parser.add_argument(flag, type=choices, choices=list(choices))


def _settings_from_args(settings_cls: type[_Settings], args: Namespace) -> _Settings:
    """Build a settings dataclass from the CLI options matching its field names. Unset options keep their defaults."""
    values = {field.name: getattr(args, field.name) for field in fields(settings_cls)}
    return settings_cls(
        **{name: value for name, value in values.items() if value is not None}
    )


def _migrate(store: LedgerStore, args: Namespace, _run: Run) -> DataFrame:
    """Copy a ledger into the store."""
    return migration.migrate(store, args.source)


def _add_import_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder of text files")
    source_group.add_argument("--parquet", help="path of submitted rows")
    source_group.add_argument("--table", help="name of a staging table")
    source_group.add_argument(
        "--jdbc", nargs=2, metavar=("URL", "QUERY"), help="a query on another database"
    )
    parser.add_argument(
        "--partition-column",
        help="numeric column by which the JDBC query is read in parallel",
    )
    parser.add_argument(
        "--budget", type=int, help="target budget (default: the one each row names)"
    )
    parser.add_argument("--layout", choices=list(files.LAYOUTS), default="CSV")
    parser.add_argument(
        "--installments",
        dest="count",
        type=int,
        help="publish in this many resumable steps",
    )
    parser.add_argument(
        "--cuts",
        type=int,
        nargs="+",
        help="row ids at which an installment ends in any case",
    )
    parser.add_argument(
        "--pause-after", type=int, help="stop after this many installments"
    )
    _add_choice(parser, "--validation", ValidationMode)
    _add_choice(parser, "--duplicates", DuplicateStrategy)


def _import(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Validate submitted rows and store them as budget lines."""
    spark = store.spark
    policy = _settings_from_args(ImportPolicy, args)
    installments = _settings_from_args(imports.Installments, args)
    if args.landing:
        lines_df = files.read_landing_folder(
            spark, args.landing, args.budget, args.layout
        )
        outcomes_df = imports.import_files(
            store, lines_df, policy=policy, installments=installments, run=run
        )
    else:
        if args.jdbc:
            source_df = submissions.from_database(
                spark, *args.jdbc, partition_column=args.partition_column
            )
        elif args.table:
            source_df = submissions.from_table(spark, args.table)
        else:
            source_df = submissions.from_frame(spark.read.parquet(args.parquet))
        outcomes_df = imports.import_rows(
            store, source_df, args.budget, policy, installments=installments, run=run
        )
    return (
        outcomes_df.groupBy(BUDGET_ID, "outcome").count().orderBy(BUDGET_ID, "outcome")
    )


def _add_consolidation_options(parser: ArgumentParser) -> None:
    _add_choice(parser, "--mode", consolidation.Mode)
    parser.add_argument("--eliminate", action=BooleanOptionalAction)
    parser.add_argument("--decimals", type=int, help="round the final amounts")
    parser.add_argument("--keep-zeros", action=BooleanOptionalAction)
    write_mode_group = parser.add_mutually_exclusive_group()
    write_mode_group.add_argument(
        "--replace", action="store_true", help="delete earlier consolidations first"
    )
    write_mode_group.add_argument(
        "--into",
        type=int,
        help="id of a CONSOLIDATED draft of the one budget given, to fill anew",
    )


def _consolidate(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Consolidate approved budgets into new budgets, or a single budget into its existing draft."""
    settings = _settings_from_args(consolidation.ConsolidationSettings, args)
    if args.into is None:
        job = consolidation.reconsolidate if args.replace else consolidation.consolidate
        consolidated = job(store, args.budgets, settings, run)
    elif len(args.budgets or ()) == 1:
        consolidated = consolidation.consolidate_into(
            store, args.budgets[0], args.into, settings, run
        )
    else:
        raise Refused("--into takes exactly one source in --budgets")
    return consolidated.headers.select(
        BUDGET_ID, "base_budget_header_id", "budget_code"
    )


def _add_allocation_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", type=int, nargs="+", help="rule ids (default: all that are live)"
    )
    parser.add_argument("--period", type=int, help="period id (default: all)")
    run_mode_group = parser.add_mutually_exclusive_group()
    run_mode_group.add_argument("--dry-run", action="store_true")
    run_mode_group.add_argument(
        "--in-waves", action="store_true", help="run a rule only after its prerequisite"
    )


def _allocate(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Allocate costs using the active allocation rules."""
    if args.in_waves:
        return allocation.allocate_in_waves(
            store, args.budgets, args.rules, args.period, run=run
        )
    return build_rule_report(
        allocation.allocate_costs(
            store, args.budgets, args.rules, args.period, args.dry_run, run
        )
    )


def _add_forecast_options(parser: ArgumentParser) -> None:
    _add_choice(parser, "--method", Method)
    _add_choice(parser, "--output", forecasting.OutputFormat)
    parser.add_argument("--horizon", type=int, help="number of periods ahead")
    parser.add_argument("--history-periods", type=int)
    parser.add_argument(
        "--seasonality", type=float, nargs="+", help="factors from month 1 onward"
    )
    parser.add_argument(
        "--growth",
        type=float,
        help="growth as a fraction, which the default method needs",
    )
    parser.add_argument(
        "--fitted-trend",
        action="store_true",
        help="use the least-squares slope as the trend",
    )


def _forecast(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Compute and store rolling budget forecasts."""
    output_format = args.output or forecasting.OutputFormat.SUMMARY
    forecast = forecasting.run_rolling_forecast(
        store,
        args.budgets,
        _settings_from_args(ForecastSettings, args),
        output_format,
        run,
    )
    return forecast.budgets.join(forecast.rows, BUDGET_ID)


def _add_reconciliation_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--entities", help="comma-separated entity codes (default: all)"
    )
    parser.add_argument("--tolerance-amount", dest="amount", type=Decimal)
    parser.add_argument("--tolerance-share", dest="share", type=Decimal)
    parser.add_argument(
        "--adjust", action="store_true", help="draft adjustment journals"
    )
    parser.add_argument(
        "--trust-line-matches",
        action="store_true",
        help="accept pairs whose lines match in part",
    )
    parser.add_argument("--posting-date", type=date.fromisoformat)
    parser.add_argument(
        "--report",
        action="store_true",
        help="also write the XML report of line matches",
    )


def _reconcile(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Reconcile intercompany balances."""
    tolerance = _settings_from_args(Tolerance, args)
    if args.report:
        reconciliation.write_report(
            store, args.budgets, args.entities, tolerance, run, args.posting_date
        )
    flags = {"adjust": args.adjust, "trust_line_matches": args.trust_line_matches}
    scope = (args.budgets, args.posting_date, args.entities)
    return reconciliation.reconcile(store, *scope, tolerance, **flags, run=run).summary


def _add_close_options(parser: ArgumentParser) -> None:
    parser.add_argument("period", type=int, help="id of the period to close")
    _add_choice(parser, "--close-type", CloseType)
    _add_choice(parser, "--pause-after", close.Step)
    parser.add_argument(
        "--force", action="store_true", help="close a closed period again"
    )
    for step in ("consolidate", "allocate", "reconcile"):
        parser.add_argument(f"--{step}", action=BooleanOptionalAction)


def _close_period(store: LedgerStore, args: Namespace, run: Run) -> None:
    """Close a period."""
    report = close.close_period(
        store,
        args.period,
        _settings_from_args(close.CloseSettings, args),
        run,
        args.pause_after,
    )
    print(json.dumps(asdict(report), indent=2))
    if report.outcome not in ("COMPLETED", "PAUSED"):
        raise Refused(f"Period {args.period} was not closed: {report.outcome}")


def _trial_close(store: LedgerStore, _args: Namespace, run: Run) -> DataFrame:
    """Report which periods would pass a final close."""
    return close.dry_run_final_closes(store, run)


def _merge_cost_centers(store: LedgerStore, args: Namespace, _run: Run) -> DataFrame:
    """Apply the change feed to the cost centers and rebuild their history."""
    changes_df = store.spark.read.schema(CENTER_CHANGES.schema).parquet(args.changes)
    upkeep.rebuild_center_history(store, changes_df)
    return (
        upkeep.merge_center_changes(store, changes_df).groupBy("merge_action").count()
    )


def _refresh_summary(store: LedgerStore, _args: Namespace, run: Run) -> None:
    """Refresh the stored budget summary."""
    upkeep.refresh_summary(store, run=run)


def _clean_up_journals(store: LedgerStore, _args: Namespace, _run: Run) -> DataFrame:
    """Delete rejected journals and recompute totals for the remaining journals."""
    upkeep.purge_journals(store)
    return upkeep.refresh_journal_totals(store)


def _post_journals(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Post approved journals, skipping those that cannot be posted."""
    return post_approved_journals(store, args.period, run)


def _reverse_journals(store: LedgerStore, _args: Namespace, run: Run) -> DataFrame:
    """Create draft reversals for posted auto-reversing journals."""
    return reverse_due_journals(store, run)


def _audit(store: LedgerStore, _args: Namespace, _run: Run) -> DataFrame:
    """Record rows that violate a unique key, foreign key or check constraint."""
    return upkeep.audit_ledger(store)


def _run_sql(store: LedgerStore, args: Namespace, run: Run) -> DataFrame:
    """Query the tables and views, or call compare_budgets, expand_branch, hierarchy_path, allocation_factor."""
    register_functions(store.ledger, run.day)
    register_views(store.ledger, run.day)
    return store.spark.sql(args.statement)


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("stream", choices=list(_STREAMS))
    parser.add_argument(
        "inbox", help="folder in which Parquet files arrive, in one subfolder per table"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived and stop"
    )
    parser.add_argument("--max-files-per-batch", type=int)


def _run_stream(store: LedgerStore, args: Namespace, _run: Run) -> None:
    """Run a streaming query that updates the store's tables as files arrive."""
    start_query, tables = _STREAMS[args.stream]
    input_streams = [
        stream_table(
            store.spark, f"{args.inbox}/{table.name}", table, args.max_files_per_batch
        )
        for table in tables
    ]
    start_query(
        *input_streams, store, trigger={"availableNow": True} if args.once else None
    ).awaitTermination()
