"""Table definitions: schemas, keys, foreign keys, check constraints, defaults and derived columns.

Parquet enforces none of these. The audit operators report violations. All other operators
assume only that the ID column is unique and that required columns are non-null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from closebook.errors import SchemaMismatchError

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
SHARE = DecimalType(8, 6)
WEIGHT = DecimalType(9, 4)
RATE = DecimalType(18, 10)
QUANTITY = DecimalType(18, 6)

BUDGET_ID = "budget_header_id"
ACCOUNT_ID = "gl_account_id"
CENTER_ID = "cost_center_id"
PERIOD_ID = "fiscal_period_id"

SERIES_KEY = [BUDGET_ID, ACCOUNT_ID, CENTER_ID]
CELL_KEY = [*SERIES_KEY, PERIOD_ID]

# Stored budget lines are partitioned by these columns.
LINE_PARTITION_COLUMNS = (BUDGET_ID, PERIOD_ID)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. Check constraints, defaults and derived columns are Spark SQL expressions.

    Tables that are updated by key are ``clustered_by`` that key, so each file covers a narrow key range.
    """

    name: str
    schema: StructType
    business_key: tuple[str, ...] = ()
    business_key_scope: str = "true"
    references: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    clustered_by: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The surrogate key, which is always the first column."""
        return self.schema[0].name

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to the table schema, adding missing columns as null and dropping extra columns not in ``keep``."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_columns else 'NULL'} AS {column.dataType.simpleString()})"
                f" AS {column.name}"
                for column in self.schema
            ),
            *keep,
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the column defaults. A value stays null if its default overflows the column type."""
        return df.selectExpr(
            *(
                (
                    f"coalesce({name}, try_cast({self.defaults[name]} AS {self.schema[name].dataType.simpleString()}))"
                    f" AS {name}"
                    if name in self.defaults
                    else name
                )
                for name in df.columns
            )
        )

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add the table's derived columns."""
        return df.selectExpr(
            "*",
            *(f"{expression} AS {name}" for name, expression in self.derived.items()),
        )

    def require_schema(self, actual: StructType) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing from ``actual`` or has a different type."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in actual
        }
        mismatches = [
            f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
            for column in self.schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class _Required:
    data_type: DataType


def _build_schema(**column_types: DataType | _Required) -> StructType:
    return StructType(
        [
            (
                StructField(name, column_type.data_type, nullable=False)
                if isinstance(column_type, _Required)
                else StructField(name, column_type)
            )
            for name, column_type in column_types.items()
        ]
    )


PERIODS = TableSpec(
    "fiscal_period",
    _build_schema(
        fiscal_period_id=_Required(ID),
        fiscal_year=_Required(INT),
        fiscal_quarter=_Required(INT),
        fiscal_month=_Required(INT),
        period_name=_Required(TEXT),
        period_start_date=_Required(DATE),
        period_end_date=_Required(DATE),
        is_closed=FLAG,
        closed_by_user_id=ID,
        closed_date_time=TIMESTAMP,
        is_adjustment_period=FLAG,
        working_days=INT,
        created_date_time=TIMESTAMP,
        modified_date_time=TIMESTAMP,
    ),
    business_key=("fiscal_year", "fiscal_month"),
    checks={
        "QUARTER": "fiscal_quarter BETWEEN 1 AND 4",
        "MONTH": "fiscal_month BETWEEN 1 AND 13",
        "DATE_RANGE": "period_end_date >= period_start_date",
    },
    defaults={"is_closed": "false"},
)

ACCOUNTS = TableSpec(
    "gl_account",
    _build_schema(
        gl_account_id=_Required(ID),
        account_number=_Required(TEXT),
        account_name=_Required(TEXT),
        account_type=_Required(TEXT),
        account_sub_type=TEXT,
        parent_account_id=ID,
        account_level=INT,
        is_postable=FLAG,
        is_budgetable=FLAG,
        is_statistical=FLAG,
        normal_balance=TEXT,
        currency_code=TEXT,
        consolidation_account_id=ID,
        intercompany_flag=FLAG,
        is_active=FLAG,
        tax_code=TEXT,
        statutory_account_code=TEXT,
        ifrs_account_code=TEXT,
        created_date_time=TIMESTAMP,
        modified_date_time=TIMESTAMP,
    ),
    business_key=("account_number",),
    references={"parent_account_id": "gl_account"},
    checks={
        "ACCOUNT_TYPE": "account_type IN ('A', 'L', 'E', 'R', 'X')",
        "NORMAL_BALANCE": "normal_balance IN ('D', 'C')",
    },
    defaults={"account_level": "1"},
)

CENTERS = TableSpec(
    "cost_center",
    _build_schema(
        cost_center_id=_Required(ID),
        cost_center_code=_Required(TEXT),
        cost_center_name=_Required(TEXT),
        parent_cost_center_id=ID,
        manager_employee_id=ID,
        department_code=TEXT,
        cost_center_type=TEXT,
        allocation_weight=WEIGHT,
        is_active=FLAG,
        effective_from_date=DATE,
        effective_to_date=DATE,
        created_date_time=TIMESTAMP,
        modified_date_time=TIMESTAMP,
    ),
    business_key=("cost_center_code",),
    references={"parent_cost_center_id": "cost_center"},
    checks={
        "WEIGHT": "allocation_weight BETWEEN 0 AND 1",
        "START_DATE": "effective_from_date IS NOT NULL",
    },
    defaults={"allocation_weight": "1"},
)

BUDGETS = TableSpec(
    "budget_header",
    _build_schema(
        budget_header_id=_Required(ID),
        budget_code=_Required(TEXT),
        budget_name=_Required(TEXT),
        budget_type=_Required(TEXT),
        scenario_type=_Required(TEXT),
        fiscal_year=_Required(INT),
        start_period_id=_Required(ID),
        end_period_id=_Required(ID),
        base_budget_header_id=ID,
        status_code=TEXT,
        submitted_by_user_id=ID,
        submitted_date_time=TIMESTAMP,
        approved_by_user_id=ID,
        approved_date_time=TIMESTAMP,
        locked_date_time=TIMESTAMP,
        version_number=INT,
        notes=TEXT,
        extended_properties=TEXT,
        created_date_time=TIMESTAMP,
        modified_date_time=TIMESTAMP,
    ),
    business_key=("budget_code", "fiscal_year", "version_number"),
    references={
        "start_period_id": "fiscal_period",
        "end_period_id": "fiscal_period",
        "base_budget_header_id": "budget_header",
    },
    checks={
        "STATUS": "status_code IN ('DRAFT', 'SUBMITTED', 'APPROVED', 'REJECTED', 'LOCKED', 'ARCHIVED')"
    },
    derived={"is_locked": "locked_date_time IS NOT NULL"},
)

LINES = TableSpec(
    "budget_line_item",
    _build_schema(
        budget_line_item_id=_Required(ID),
        budget_header_id=_Required(ID),
        gl_account_id=_Required(ID),
        cost_center_id=_Required(ID),
        fiscal_period_id=_Required(ID),
        original_amount=_Required(MONEY),
        adjusted_amount=_Required(MONEY),
        final_amount=MONEY,
        local_currency_amount=MONEY,
        reporting_currency_amount=MONEY,
        statistical_quantity=QUANTITY,
        unit_of_measure=TEXT,
        spread_method_code=TEXT,
        seasonality_factor=SHARE,
        source_system=TEXT,
        source_reference=TEXT,
        import_batch_id=TEXT,
        is_allocated=_Required(FLAG),
        allocation_source_line_id=ID,
        allocation_percentage=SHARE,
        last_modified_by_user_id=ID,
        last_modified_date_time=_Required(TIMESTAMP),
    ),
    business_key=tuple(CELL_KEY),
    business_key_scope="allocation_source_line_id IS NULL",
    references={
        "budget_header_id": "budget_header",
        "gl_account_id": "gl_account",
        "cost_center_id": "cost_center",
        "fiscal_period_id": "fiscal_period",
        "allocation_source_line_id": "budget_line_item",
    },
    defaults={"final_amount": "original_amount + adjusted_amount"},
)

RULES = TableSpec(
    "allocation_rule",
    _build_schema(
        allocation_rule_id=_Required(ID),
        rule_code=_Required(TEXT),
        rule_name=_Required(TEXT),
        rule_description=TEXT,
        rule_type=_Required(TEXT),
        allocation_method=_Required(TEXT),
        source_cost_center_id=ID,
        source_cost_center_pattern=TEXT,
        source_account_pattern=TEXT,
        target_specification=_Required(TEXT),
        allocation_basis=TEXT,
        allocation_percentage=SHARE,
        rounding_method=TEXT,
        rounding_precision=INT,
        minimum_amount=MONEY,
        execution_sequence=INT,
        depends_on_rule_id=ID,
        effective_from_date=_Required(DATE),
        effective_to_date=DATE,
        is_active=_Required(FLAG),
        created_by_user_id=ID,
        created_date_time=_Required(TIMESTAMP),
        modified_by_user_id=ID,
        modified_date_time=_Required(TIMESTAMP),
    ),
    business_key=("rule_code",),
    references={
        "source_cost_center_id": "cost_center",
        "depends_on_rule_id": "allocation_rule",
    },
    checks={
        "RULE_TYPE": "rule_type IN ('DIRECT', 'STEP_DOWN', 'RECIPROCAL', 'ACTIVITY_BASED')",
        "ROUNDING": "rounding_method IN ('NEAREST', 'UP', 'DOWN', 'NONE')",
    },
    defaults={"rounding_precision": "2"},
)

JOURNALS = TableSpec(
    "journal_header",
    _build_schema(
        journal_id=_Required(ID),
        journal_number=_Required(TEXT),
        journal_type=_Required(TEXT),
        budget_header_id=_Required(ID),
        fiscal_period_id=_Required(ID),
        posting_date=_Required(DATE),
        description=TEXT,
        status_code=_Required(TEXT),
        source_entity_code=TEXT,
        target_entity_code=TEXT,
        is_auto_reverse=_Required(FLAG),
        reversal_period_id=ID,
        reversed_from_journal_id=ID,
        is_reversed=_Required(FLAG),
        total_debits=_Required(MONEY),
        total_credits=_Required(MONEY),
        prepared_by_user_id=ID,
        prepared_date_time=TIMESTAMP,
        reviewed_by_user_id=ID,
        reviewed_date_time=TIMESTAMP,
        approved_by_user_id=ID,
        approved_date_time=TIMESTAMP,
        posted_by_user_id=ID,
        posted_date_time=TIMESTAMP,
        attachment_data=BinaryType(),
        attachment_row_guid=TEXT,
    ),
    business_key=("journal_number",),
    references={
        "budget_header_id": "budget_header",
        "fiscal_period_id": "fiscal_period",
        "reversal_period_id": "fiscal_period",
        "reversed_from_journal_id": "journal_header",
    },
    derived={"is_balanced": "total_debits = total_credits"},
    clustered_by=("journal_id",),
)

JOURNAL_LINES = TableSpec(
    "journal_line",
    _build_schema(
        journal_line_id=_Required(ID),
        journal_id=_Required(ID),
        line_number=_Required(INT),
        gl_account_id=_Required(ID),
        cost_center_id=_Required(ID),
        debit_amount=_Required(MONEY),
        credit_amount=_Required(MONEY),
        local_currency_code=_Required(TEXT),
        local_currency_amount=MONEY,
        exchange_rate=RATE,
        description=TEXT,
        reference_number=TEXT,
        partner_entity_code=TEXT,
        partner_account_id=ID,
        statistical_quantity=QUANTITY,
        statistical_uom=TEXT,
        allocation_rule_id=ID,
        created_date_time=_Required(TIMESTAMP),
    ),
    business_key=("journal_id", "line_number"),
    references={
        "journal_id": "journal_header",
        "gl_account_id": "gl_account",
        "cost_center_id": "cost_center",
        "allocation_rule_id": "allocation_rule",
    },
    checks={"DEBIT_CREDIT": "least(debit_amount, credit_amount) = 0"},
    derived={"net_amount": "CAST(debit_amount - credit_amount AS DECIMAL(19, 4))"},
    clustered_by=("journal_id", "journal_line_id"),
)

CENTER_CHANGES = TableSpec(
    "cost_center_change",
    _build_schema(
        change_id=_Required(ID),
        cost_center_id=_Required(ID),
        change_type=_Required(TEXT),
        changed_date_time=_Required(TIMESTAMP),
        received_date_time=_Required(TIMESTAMP),
        cost_center_code=TEXT,
        cost_center_name=TEXT,
        parent_cost_center_id=ID,
        allocation_weight=WEIGHT,
        is_active=FLAG,
    ),
)

IMPORT_ROWS = TableSpec(
    "import_row",
    _build_schema(
        row_id=_Required(ID),
        budget_header_id=_Required(ID),
        import_source=TEXT,
        gl_account_id=ID,
        account_number=TEXT,
        cost_center_id=ID,
        cost_center_code=TEXT,
        fiscal_period_id=ID,
        fiscal_year=INT,
        fiscal_month=INT,
        original_amount=MONEY,
        adjusted_amount=MONEY,
        spread_method_code=TEXT,
        notes=TEXT,
        received_date_time=TIMESTAMP,
    ),
)

FILE_LINES = TableSpec(
    "import_file_line",
    _build_schema(
        line_id=_Required(ID),
        file_name=_Required(TEXT),
        file_layout=_Required(TEXT),
        budget_header_id=_Required(ID),
        line_number=_Required(INT),
        line_text=_Required(TEXT),
        received_date_time=TIMESTAMP,
    ),
)

LEDGER_TABLES = {
    table.name: table
    for table in (
        PERIODS,
        ACCOUNTS,
        CENTERS,
        BUDGETS,
        LINES,
        RULES,
        JOURNALS,
        JOURNAL_LINES,
    )
}

# Rules for reciprocal allocations between service centers, stored separately from the rules that jobs post.
RECIPROCAL_RULES = replace(RULES, name="reciprocal_rule")
