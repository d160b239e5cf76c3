"""Validate submitted rows before importing them as budget lines."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from closebook.ledger import Ledger
from closebook.plans.joins import lookup_master_row, skew_join
from closebook.plans.ordering import top_n_per_group
from closebook.plans.staging import stage
from closebook.schemas import (
    ACCOUNT_ID,
    ACCOUNTS,
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    CENTERS,
    LINES,
    PERIOD_ID,
    PERIODS,
)

REJECTED_SAMPLE_SIZE = 100

# Master tables used for key resolution and validation.
MASTER_TABLES = (ACCOUNTS, CENTERS, PERIODS)


class ValidationMode(StrEnum):
    """How strictly rows are validated. Rows that cannot be stored are rejected in every mode."""

    STRICT = "STRICT"
    LENIENT = "LENIENT"
    NONE = "NONE"


class DuplicateStrategy(StrEnum):
    """How to handle a row whose cell already exists in the budget."""

    REJECT = "REJECT"
    SKIP = "SKIP"
    UPDATE = "UPDATE"


# Import rules in reporting order, as code -> (message, violation condition).
VALIDATION_RULES = {
    "MISSING_ACCOUNT": (
        "GL Account not found or not specified",
        "gl_account_id IS NULL",
    ),
    "MISSING_COSTCENTER": (
        "Cost Center not found or not specified",
        "cost_center_id IS NULL",
    ),
    "MISSING_PERIOD": (
        "Fiscal Period not found or not specified",
        "fiscal_period_id IS NULL",
    ),
    "INVALID_AMOUNT": ("Amount is NULL", "original_amount IS NULL"),
    "NON_BUDGETABLE": ("Account is not marked as budgetable", "is_budgetable IS FALSE"),
    "INACTIVE_CC": ("Cost Center is inactive", "is_active IS FALSE"),
    "CLOSED_PERIOD": ("Fiscal period is closed", "is_closed IS TRUE"),
    "DUPLICATE_IN_BATCH": (
        "Duplicate entry within import batch",
        "(row_id > first_row_id) IS TRUE",
    ),
    "ALREADY_EXISTS": ("Record already exists in target budget", "was_stored IS TRUE"),
}
_FATAL_RULE_CODES = [
    "MISSING_ACCOUNT",
    "MISSING_COSTCENTER",
    "MISSING_PERIOD",
    "INVALID_AMOUNT",
]
_CROSS_ROW_RULE_CODES = ["DUPLICATE_IN_BATCH", "ALREADY_EXISTS"]
_MESSAGE_MAP_EXPR = "map({})".format(
    ", ".join(
        f"'{code}', '{message}'" for code, (message, _) in VALIDATION_RULES.items()
    )
)
_FINDING_CODES_EXPR = "split(finding_codes, '; ')"
_MASTER_FLAGS = ["is_budgetable", "is_active", "is_closed"]


@dataclass(frozen=True)
class ImportPolicy:
    """The validation mode and duplicate strategy that determine how rule violations are handled."""

    validation: ValidationMode = ValidationMode.STRICT
    duplicates: DuplicateStrategy = DuplicateStrategy.REJECT

    def __post_init__(self) -> None:
        ValidationMode(self.validation)
        DuplicateStrategy(self.duplicates)

    @property
    def checked(self) -> list[str]:
        """Codes of the rules whose violations are reported."""
        return (
            _FATAL_RULE_CODES
            if self.validation == ValidationMode.NONE
            else list(VALIDATION_RULES)
        )

    @property
    def errors(self) -> list[str]:
        """Codes of the rules with severity ERROR. The others are warnings."""
        if self.validation == ValidationMode.NONE:
            return _FATAL_RULE_CODES
        error_codes = {"INVALID_AMOUNT", "CLOSED_PERIOD"}
        if self.validation == ValidationMode.STRICT:
            error_codes |= {*_FATAL_RULE_CODES, "INACTIVE_CC"}
        if self.duplicates == DuplicateStrategy.REJECT:
            error_codes.add("ALREADY_EXISTS")
        return [code for code in VALIDATION_RULES if code in error_codes]

    @property
    def rejecting(self) -> list[str]:
        """Codes of the rules whose violations cause a row to be rejected."""
        return [
            code
            for code in VALIDATION_RULES
            if code in self.errors or code in _FATAL_RULE_CODES
        ]


def resolve_keys(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Resolve the account, cost center and period ids against the master tables and add their status flags.

    A supplied id takes precedence over a code and becomes null if it is unknown. ``df`` may be a streaming DataFrame.
    """
    lookups = {
        "account": (ledger.accounts, ACCOUNT_ID, ["account_number"], "is_budgetable"),
        "center": (ledger.centers, CENTER_ID, ["cost_center_code"], "is_active"),
        "period": (
            ledger.periods,
            PERIOD_ID,
            ["fiscal_year", "fiscal_month"],
            "is_closed",
        ),
    }
    columns = {name: name for name in df.columns}
    for name, (master, id_column, code_columns, flag) in lookups.items():
        df = lookup_master_row(
            df,
            master.select(id_column, *code_columns, flag),
            id_column,
            code_columns,
            name,
        )
        columns |= {id_column: f"{name}.{id_column}", flag: f"{name}.{flag}"}
    return df.selectExpr(*columns.values())


def apply_row_rules(df: DataFrame, ledger: Ledger, policy: ImportPolicy) -> DataFrame:
    """Resolve keys and apply the row-level validation rules. ``df`` may be a streaming DataFrame.

    Adds ``finding_codes``, which lists the violated rules in order, and ``is_rejected``.
    """
    row_rule_codes = [
        code for code in policy.checked if code not in _CROSS_ROW_RULE_CODES
    ]
    is_rejected = " OR ".join(
        VALIDATION_RULES[code][1] for code in row_rule_codes if code in policy.rejecting
    )
    return (
        resolve_keys(df, ledger)
        .selectExpr(
            "*",
            f"{_concat_codes_expr(_build_violation_exprs(row_rule_codes))} AS finding_codes",
            f"{is_rejected} AS is_rejected",
        )
        .drop(*_MASTER_FLAGS)
    )


def validate_import_rows(
    df: DataFrame,
    ledger: Ledger,
    policy: ImportPolicy,
    prior_results: DataFrame | None = None,
) -> DataFrame:
    """Validate rows, adding ``finding_codes`` and an ``outcome`` of REJECTED, SKIPPED or IMPORTED.

    At most one row per cell is imported: the last valid row under UPDATE, otherwise the first valid row,
    and only if the cell is still empty. ``is_stored`` indicates whether the cell exists in the budget.
    Duplicates are detected with a per-cell aggregation, so a heavily duplicated cell does not cause skew.

    ``prior_results`` holds the validation results for earlier, already published rows of the same import. Duplicates
    of those rows count as in-batch duplicates, and the cells they inserted are not treated as pre-existing.
    """
    checked_rows = stage(apply_row_rules(df, ledger, policy))
    dedup_agg = "max" if policy.duplicates == DuplicateStrategy.UPDATE else "min"
    submitted_cells = (
        checked_rows.dropna(subset=CELL_KEY)
        .groupBy(*CELL_KEY)
        .agg(
            expr("min(row_id) AS first_row_id"),
            expr(f"{dedup_agg}(IF(is_rejected, NULL, row_id)) AS winner_id"),
        )
    )
    existing_cells = find_existing_cells(
        ledger.lines_of(checked_rows), submitted_cells
    ).selectExpr("*", "true AS is_stored")
    cells = submitted_cells.join(existing_cells, CELL_KEY, "left").withColumn(
        "was_stored", col("is_stored")
    )
    if prior_results is not None:
        cells = _apply_earlier_outcomes(cells, prior_results)

    code_exprs = [
        "finding_codes",
        *_build_violation_exprs(
            [code for code in policy.checked if code in _CROSS_ROW_RULE_CODES]
        ),
    ]
    is_rejected = (
        "is_rejected OR was_stored"
        if "ALREADY_EXISTS" in policy.rejecting
        else "is_rejected"
    )
    is_writable = (
        "true" if policy.duplicates == DuplicateStrategy.UPDATE else "is_stored IS NULL"
    )
    return skew_join(checked_rows, cells, CELL_KEY, "left", by_hash=True).selectExpr(
        *df.columns,
        f"{_concat_codes_expr(code_exprs)} AS finding_codes",
        "is_stored IS TRUE AS is_stored",
        f"CASE WHEN {is_rejected} THEN 'REJECTED' WHEN row_id = winner_id AND {is_writable} THEN 'IMPORTED'"
        " ELSE 'SKIPPED' END AS outcome",
    )


def find_existing_cells(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter the distinct ``cells`` to those that already have a planned line, ignoring allocation results."""
    planned_cells = lines.filter(LINES.business_key_scope).select(*CELL_KEY)
    return skew_join(
        planned_cells, cells.select(*CELL_KEY), CELL_KEY, "left_semi", by_hash=True
    ).distinct()


def explode_findings(results: DataFrame, policy: ImportPolicy) -> DataFrame:
    """Explode validation results into one row per input row and violated rule."""
    error_codes = ", ".join(f"'{code}'" for code in policy.errors)
    return results.selectExpr(
        "row_id", f"explode({_FINDING_CODES_EXPR}) AS error_code", BUDGET_ID
    ).selectExpr(
        "*",
        f"IF(error_code IN ({error_codes}), 'ERROR', 'WARNING') AS severity",
        f"{_MESSAGE_MAP_EXPR}[error_code] AS error_message",
    )


def count_findings(results: DataFrame, policy: ImportPolicy) -> DataFrame:
    """Count the violations of each rule per budget."""
    return (
        explode_findings(results, policy)
        .groupBy(BUDGET_ID, "error_code", "severity")
        .count()
        .selectExpr(
            BUDGET_ID,
            "error_code",
            "count AS finding_count",
            "severity AS max_severity",
        )
    )


def count_outcomes(results: DataFrame) -> DataFrame:
    """Count the submitted, valid, imported, skipped and rejected rows per budget."""
    return results.groupBy(BUDGET_ID).agg(
        expr("count(*) AS total_rows"),
        expr("count_if(outcome != 'REJECTED') AS valid_rows"),
        expr("count_if(outcome = 'IMPORTED') AS imported_rows"),
        expr("count_if(outcome = 'SKIPPED') AS skipped_rows"),
        expr("count_if(outcome = 'REJECTED') AS rejected_rows"),
    )


def with_validation_messages(df: DataFrame) -> DataFrame:
    """Add ``validation_errors``, which lists all of a row's findings as user-facing messages."""
    messages = f"transform({_FINDING_CODES_EXPR}, code -> concat(code, ': ', {_MESSAGE_MAP_EXPR}[code]))"
    return df.selectExpr("*", f"array_join({messages}, '; ') AS validation_errors")


def with_error_codes(df: DataFrame, policy: ImportPolicy) -> DataFrame:
    """Add ``error_codes``, which lists a row's findings with severity ERROR."""
    error_codes = ", ".join(f"'{code}'" for code in policy.errors)
    return df.selectExpr(
        "*",
        f"{_concat_codes_expr([f'filter({_FINDING_CODES_EXPR}, code -> code IN ({error_codes}))'])} AS error_codes",
    )


def sample_rejected_rows(
    results: DataFrame, sample_size: int = REJECTED_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``sample_size`` rejected rows per budget, with submitted values and validation messages."""
    sample = top_n_per_group(
        results.filter("outcome = 'REJECTED'"),
        "rank",
        [BUDGET_ID],
        ["row_id"],
        sample_size,
    )
    return with_validation_messages(sample).select(
        "row_id",
        BUDGET_ID,
        "account_number",
        "cost_center_code",
        "fiscal_year",
        "fiscal_month",
        "original_amount",
        "validation_errors",
    )


def build_import_report(results: DataFrame, policy: ImportPolicy) -> DataFrame:
    """Build one nested row per budget with outcome counts, findings by code and a sample of rejected rows."""

    def collect_per_budget(df: DataFrame, output_column: str) -> DataFrame:
        fields = ", ".join(column for column in df.columns if column != BUDGET_ID)
        return df.groupBy(BUDGET_ID).agg(
            expr(f"sort_array(collect_list(struct({fields}))) AS {output_column}")
        )

    return (
        count_outcomes(results)
        .join(
            collect_per_budget(count_findings(results, policy), "findings"),
            BUDGET_ID,
            "left",
        )
        .join(
            collect_per_budget(sample_rejected_rows(results), "rejected_sample"),
            BUDGET_ID,
            "left",
        )
    )


def _apply_earlier_outcomes(cells: DataFrame, prior_results: DataFrame) -> DataFrame:
    """Update each cell's ``first_row_id`` and ``was_stored`` to account for earlier rows of the same import."""
    prior_cells = prior_results.groupBy(*CELL_KEY).agg(
        expr("min(row_id) AS earlier_row_id"),
        expr("bool_or(outcome = 'IMPORTED' AND NOT is_stored) AS is_own"),
    )
    return (
        cells.join(prior_cells, CELL_KEY, "left")
        .withColumn("first_row_id", least("first_row_id", "earlier_row_id"))
        .withColumn("was_stored", expr("is_stored AND is_own IS NOT TRUE"))
    )


def _build_violation_exprs(codes: list[str]) -> list[str]:
    return [f"IF({VALIDATION_RULES[code][1]}, '{code}', NULL)" for code in codes]


def _concat_codes_expr(code_exprs: list[str]) -> str:
    return f"nullif(concat_ws('; ', {', '.join(code_exprs)}), '')"
