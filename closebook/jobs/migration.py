"""Migrate a ledger into a dedicated store."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from closebook.errors import ControlTotalMismatchError
from closebook.functions.money import total
from closebook.operators.allocation.targets import with_json_documents
from closebook.plans.staging import run_concurrently
from closebook.schemas import LEDGER_TABLES, RULES
from closebook.sources.store import LedgerStore, Overwrite
from closebook.sources.tables import read_checked_table

# The expression summed as each table's control total. Each depends on a default or a derived column.
_CONTROL_TOTAL_EXPRS = {
    "fiscal_period": "int(is_closed)",
    "gl_account": "account_level",
    "cost_center": "allocation_weight",
    "budget_header": "int(is_locked)",
    "budget_line_item": "final_amount",
    "allocation_rule": "rounding_precision",
    "journal_header": "int(is_balanced)",
    "journal_line": "net_amount",
}


def migrate(store: LedgerStore, source_folder: str) -> DataFrame:
    """Copy all eight tables, including dirty rows, adding defaults, derived columns and JSON target documents.

    The copy overwrites the store's tables and is committed only if every row count matches the
    source. Returns a row count and a control total per table, computed from the copy.
    """
    readers = [
        partial(read_checked_table, store.spark, source_folder, table)
        for table in LEDGER_TABLES.values()
    ]
    source_dfs = dict(
        zip(LEDGER_TABLES, run_concurrently(store.spark, *readers), strict=True)
    )
    target_dfs = {
        name: LEDGER_TABLES[name].with_defaults(df) for name, df in source_dfs.items()
    }
    target_dfs[RULES.name] = with_json_documents(target_dfs[RULES.name])

    def check_row_count(name: str, df: DataFrame) -> None:
        if (actual := df.count()) != (expected := source_dfs[name].count()):
            raise ControlTotalMismatchError(
                f"{name} has {expected} rows, but its copy has {actual}"
            )

    def verify_tables(written_dfs: dict[str, DataFrame]) -> None:
        run_concurrently(
            store.spark,
            *(partial(check_row_count, name, df) for name, df in written_dfs.items()),
        )

    store.commit(
        *(Overwrite(name, df) for name, df in target_dfs.items()), verify=verify_tables
    )
    control_totals = (
        store.table(name).select(
            lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            total(expr).alias("control_total"),
        )
        for name, expr in _CONTROL_TOTAL_EXPRS.items()
    )
    return reduce(DataFrame.union, control_totals)
