"""The eight tables of a planning ledger, as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook import schemas
from closebook.errors import Refused
from closebook.plans.partitions import prune_partitions
from closebook.schemas import BUDGET_ID, TableSpec
from closebook.sources.tables import read_table


class Ledger:
    """An immutable view of the ledger. Each table is loaded lazily by ``loader`` on first access."""

    def __init__(self, loader: Callable[[TableSpec], DataFrame]) -> None:
        self._load = cache(loader)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Ledger:
        """Create a ledger that reads each table from ``<table>.parquet`` in ``folder``."""
        return cls(lambda table: read_table(spark, folder, table))

    def table(self, table: TableSpec) -> DataFrame:
        """Return the DataFrame for a table spec."""
        return self._load(table)

    def with_table(self, target_table: TableSpec, df: DataFrame) -> Ledger:
        """Return a copy of this ledger with ``target_table`` replaced by ``df``."""
        return Ledger(lambda table: df if table is target_table else self.table(table))

    def with_lines(self, lines: DataFrame) -> Ledger:
        """Return a copy of this ledger with the budget lines replaced."""
        return self.with_table(schemas.LINES, lines)

    def lines_of(self, df: DataFrame) -> DataFrame:
        """Return the lines of every budget referenced in ``df``."""
        return prune_partitions(self.lines, df, BUDGET_ID)

    def for_budgets(self, budget_ids: Collection[int] | None) -> Ledger:
        """Return a ledger with budget headers and lines filtered to ``budget_ids``, which must all exist.

        ``None`` selects all budgets.
        """
        if budget_ids is None:
            return self
        budget_filter = col(BUDGET_ID).isin(list(budget_ids))
        budgets = self.budgets.filter(budget_filter)
        unknown_ids = set(budget_ids) - {
            row[BUDGET_ID] for row in budgets.select(BUDGET_ID).take(len(budget_ids))
        }
        if unknown_ids:
            raise Refused(f"Unknown budget: {', '.join(map(str, sorted(unknown_ids)))}")
        return self.with_table(schemas.BUDGETS, budgets).with_lines(
            self.lines.filter(budget_filter)
        )

    @property
    def periods(self) -> DataFrame:
        """The fiscal calendar."""
        return self.table(schemas.PERIODS)

    @property
    def accounts(self) -> DataFrame:
        """The chart of accounts."""
        return self.table(schemas.ACCOUNTS)

    @property
    def centers(self) -> DataFrame:
        """The cost centers, each with a reference to its parent."""
        return self.table(schemas.CENTERS)

    @property
    def budgets(self) -> DataFrame:
        """The budget headers, one per budget version."""
        return self.table(schemas.BUDGETS)

    @property
    def lines(self) -> DataFrame:
        """The line items of all budgets."""
        return self.table(schemas.LINES)

    @property
    def rules(self) -> DataFrame:
        """The cost allocation rules."""
        return self.table(schemas.RULES)

    @property
    def journals(self) -> DataFrame:
        """The consolidation journal headers."""
        return self.table(schemas.JOURNALS)

    @property
    def journal_lines(self) -> DataFrame:
        """The debit and credit lines of the journals."""
        return self.table(schemas.JOURNAL_LINES)
