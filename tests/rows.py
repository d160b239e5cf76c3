"""Row factories for small test ledgers. Each factory fills required columns with neutral defaults."""

from calendar import monthrange
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from closebook import Run, schemas
from closebook.sources.tables import table_path

NOW = datetime(2026, 6, 30, 12)
TODAY = NOW.date()
PAST_TIMESTAMP = datetime(2020, 1, 1)

TABLE_SCHEMAS = {
    "periods": schemas.PERIODS,
    "accounts": schemas.ACCOUNTS,
    "centers": schemas.CENTERS,
    "budgets": schemas.BUDGETS,
    "lines": schemas.LINES,
    "rules": schemas.RULES,
    "journals": schemas.JOURNALS,
    "journal_lines": schemas.JOURNAL_LINES,
    "changes": schemas.CENTER_CHANGES,
    "import_rows": schemas.IMPORT_ROWS,
    "file_lines": schemas.FILE_LINES,
    "reciprocal_rules": schemas.RECIPROCAL_RULES,
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. A missing ID defaults to the row's 1-based position in its list."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    folder.mkdir(exist_ok=True)
    for name, table in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(table.schema.toNullable())
        rows = [
            {table.id_column: row_number, **row}
            for row_number, row in enumerate(tables.get(name, []), start=1)
        ]
        assert all(row.keys() <= set(schema.names) for row in rows)
        columns = {
            field.name: [
                _coerce_to_field_type(row.get(field.name), field) for row in rows
            ]
            for field in schema
        }
        pq.write_table(pa.table(columns, schema), table_path(folder, table))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars when a single column is requested."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [() if value is None else (value,) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def new_run() -> Run:
    return Run(at=NOW, user_id=42)


def period(
    period_id: int, year: int = 2026, month: int | None = None, **more: object
) -> dict:
    month = period_id if month is None else month
    calendar_month = min(max(month, 1), 12)
    return {
        "fiscal_period_id": period_id,
        "fiscal_year": year,
        "fiscal_quarter": (calendar_month + 2) // 3,
        "fiscal_month": month,
        "period_name": f"{year}-{month:02d}",
        "period_start_date": date(year, calendar_month, 1),
        "period_end_date": date(
            year, calendar_month, monthrange(year, calendar_month)[1]
        ),
        "is_closed": False,
        "is_adjustment_period": month == 13,
    } | more


def account(
    account_id: int, account_type: str = "X", partner: int | None = None, **more: object
) -> dict:
    return {
        "gl_account_id": account_id,
        "account_number": str(account_id),
        "account_name": f"Account {account_id}",
        "account_type": account_type,
        "normal_balance": "D",
        "is_budgetable": True,
        "intercompany_flag": partner is not None,
        "consolidation_account_id": partner,
    } | more


def cost_center(
    center_id: int, parent: int | None = None, name: str | None = None, **more: object
) -> dict:
    return {
        "cost_center_id": center_id,
        "cost_center_code": more.pop("code", f"CC{center_id}"),
        "cost_center_name": name or f"C{center_id}",
        "parent_cost_center_id": parent,
        "allocation_weight": more.pop("weight", 1),
        "is_active": True,
    } | more


def budget(
    budget_id: int,
    status: str | None = "APPROVED",
    base: int | None = None,
    **more: object,
) -> dict:
    return {
        "budget_header_id": budget_id,
        "budget_code": f"B{budget_id}",
        "budget_name": f"Budget {budget_id}",
        "budget_type": "ANNUAL",
        "scenario_type": "BASE",
        "fiscal_year": 2026,
        "start_period_id": 1,
        "end_period_id": 12,
        "base_budget_header_id": base,
        "status_code": status,
        "version_number": 1,
    } | more


def cell_key(
    budget_id: int | None,
    account_id: int | None,
    center_id: int | None,
    period_id: int | None,
) -> dict:
    return dict(
        zip(
            schemas.CELL_KEY, (budget_id, account_id, center_id, period_id), strict=True
        )
    )


def budget_line(
    budget_id: int,
    account_id: int,
    center_id: int,
    period_id: int,
    amount: object,
    **more: object,
) -> dict:
    return {
        **cell_key(budget_id, account_id, center_id, period_id),
        "original_amount": amount or 0,
        "adjusted_amount": 0,
        "final_amount": amount,
        "is_allocated": False,
        "last_modified_date_time": PAST_TIMESTAMP,
    } | more


def allocation_rule(
    rule_id: int, source: int | None, targets: str, **more: object
) -> dict:
    return {
        "allocation_rule_id": rule_id,
        "rule_code": f"R{rule_id}",
        "rule_name": f"Rule {rule_id}",
        "rule_type": "DIRECT",
        "allocation_method": "PERCENTAGE",
        "source_cost_center_id": source,
        "target_specification": targets,
        "rounding_method": "NEAREST",
        "effective_from_date": PAST_TIMESTAMP.date(),
        "is_active": True,
        "created_date_time": PAST_TIMESTAMP,
        "modified_date_time": PAST_TIMESTAMP,
    } | more


def journal(
    journal_id: int, status: str = "POSTED", period_id: int = 1, **more: object
) -> dict:
    return {
        "journal_id": journal_id,
        "journal_number": f"J{journal_id}",
        "journal_type": "ADJUSTMENT",
        "budget_header_id": 1,
        "fiscal_period_id": period_id,
        "posting_date": date(2026, 1, 15),
        "status_code": status,
        "is_auto_reverse": False,
        "is_reversed": False,
        "total_debits": 0,
        "total_credits": 0,
    } | more


def journal_line(
    journal_id: int, debit: object, credit: object, **more: object
) -> dict:
    return {
        "journal_id": journal_id,
        "line_number": 1,
        "gl_account_id": 1,
        "cost_center_id": 1,
        "debit_amount": debit,
        "credit_amount": credit,
        "local_currency_code": "USD",
        "created_date_time": PAST_TIMESTAMP,
    } | more


def change(
    change_id: int,
    center_id: int,
    change_type: str,
    changed_at: datetime,
    **more: object,
) -> dict:
    after_image = {
        "cost_center_code": f"CC{center_id}",
        "cost_center_name": f"v{change_id}",
        "is_active": True,
    }
    return {
        "change_id": change_id,
        "cost_center_id": center_id,
        "change_type": change_type,
        "changed_date_time": changed_at,
        "received_date_time": changed_at,
        **({} if change_type == "D" else after_image),
    } | more


def import_row(
    account_id: int | None,
    center_id: int | None,
    period_id: int | None,
    amount: object,
    **more,
) -> dict:
    import_fields = {
        "import_source": "TVP",
        "original_amount": amount,
        "received_date_time": NOW,
    }
    return cell_key(1, account_id, center_id, period_id) | import_fields | more


def file_line(
    line_number: int,
    text: str,
    file_name: str = "plan.csv",
    layout: str = "CSV",
    **more: object,
) -> dict:
    return {
        "file_name": file_name,
        "file_layout": layout,
        "budget_header_id": 1,
        "line_number": line_number,
        "line_text": text,
        "received_date_time": NOW,
    } | more


def make_company_tables(**more: list[dict]) -> dict[str, list[dict]]:
    """Build tables for a head office and three departments with one month of revenue (4000) and expense (5000) in budget 1."""
    amounts = {4000: (100, 200, 300, 400), 5000: (50, 150, 250, 550)}
    return {
        "periods": [period(1)],
        "budgets": [budget(1)],
        "accounts": [account(4000, "R"), account(5000, "X")],
        "centers": [
            cost_center(100, None, "Corporate"),
            cost_center(110, 100, "Finance", weight=10),
            cost_center(120, 100, "HR", weight=30),
            cost_center(130, 100, "IT", weight=60),
        ],
        "lines": [
            budget_line(1, account_id, center_id, 1, amount)
            for account_id, center_amounts in amounts.items()
            for center_id, amount in zip(
                (100, 110, 120, 130), center_amounts, strict=True
            )
        ],
    } | more


def _coerce_to_field_type(value: object, field: pa.Field) -> object:
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(field.type)
        else value
    )
