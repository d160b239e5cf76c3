import re
import uuid

import pytest
from closebook.operators import validation
from closebook.operators.validation import (
    DuplicateStrategy,
    ImportPolicy,
    ValidationMode,
)
from closebook.schemas import (
    BUDGET_ID,
    CELL_KEY,
    CENTER_ID,
    FILE_LINES,
    IMPORT_ROWS,
    LINES,
)
from closebook.sources import files
from closebook.sources.tables import read_table
from tests.comparing import get_formatted_plan
from tests.rows import (
    PAST_TIMESTAMP,
    account,
    cost_center,
    file_line,
    import_row,
    budget_line,
    period,
    values,
)

MASTER_DATA = {
    "accounts": [account(1), account(2, is_budgetable=False)],
    "centers": [cost_center(1), cost_center(2, is_active=False)],
    "periods": [period(month, is_closed=month == 12) for month in range(1, 13)],
    "lines": [
        budget_line(1, 1, 1, 11, 5, source_system="MANUAL"),
        budget_line(2, 1, 1, 11, 6),
    ],
}
ONE_ROW_PER_RULE = [
    import_row(1, 1, 1, 10),
    import_row(9, 1, 1, 10),
    import_row(1, None, 1, 10),
    import_row(1, 1, None, 10),
    import_row(1, 1, 2, None),
    import_row(2, 1, 1, 10),
    import_row(1, 2, 1, 10),
    import_row(1, 1, 12, 10),
    import_row(1, 1, 1, 20),
    import_row(1, 1, 11, 30, adjusted_amount=3),
]


@pytest.fixture
def submit(spark, make_folder):
    return lambda rows: read_table(spark, make_folder(import_rows=rows), IMPORT_ROWS)


@pytest.mark.parametrize(
    ("mode", "duplicates", "initials"),
    [
        (ValidationMode.STRICT, DuplicateStrategy.REJECT, "IRRRRIRRSR"),
        (ValidationMode.STRICT, DuplicateStrategy.SKIP, "IRRRRIRRSS"),
        (ValidationMode.STRICT, DuplicateStrategy.UPDATE, "SRRRRIRRII"),
        (ValidationMode.LENIENT, DuplicateStrategy.REJECT, "IRRRRIIRSR"),
        (ValidationMode.LENIENT, DuplicateStrategy.SKIP, "IRRRRIIRSS"),
        (ValidationMode.LENIENT, DuplicateStrategy.UPDATE, "SRRRRIIRII"),
        (ValidationMode.NONE, DuplicateStrategy.REJECT, "IRRRRIIISS"),
        (ValidationMode.NONE, DuplicateStrategy.SKIP, "IRRRRIIISS"),
        (ValidationMode.NONE, DuplicateStrategy.UPDATE, "SRRRRIIIII"),
    ],
)
def test_outcomes_under_each_policy(make_ledger, submit, mode, duplicates, initials):
    validated_rows = validation.validate_import_rows(
        submit(ONE_ROW_PER_RULE),
        make_ledger(**MASTER_DATA),
        ImportPolicy(mode, duplicates),
    )
    _, outcomes, codes = zip(
        *values(validated_rows, "row_id", "outcome", "finding_codes"), strict=True
    )
    assert "".join(outcome[0] for outcome in outcomes) == initials
    if mode != ValidationMode.NONE:
        assert list(codes) == [None, *validation.VALIDATION_RULES]


def test_resolve_keys_does_not_match_null_center_codes(make_ledger, submit):
    ledger = make_ledger(**MASTER_DATA | {"centers": [cost_center(1, code=None)]})
    resolved_rows = validation.resolve_keys(
        submit([import_row(1, None, 1, 5), import_row(1, 1, 1, 5)]), ledger
    )
    assert values(resolved_rows, "row_id", CENTER_ID) == [(1, None), (2, 1)]


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / "plan.csv").write_bytes(b"heading\r\none\rnote\nlast\r\n")
    lines = values(
        files.read_landing_folder(spark, str(tmp_path)), "line_number", "line_text"
    )
    assert lines == [(1, "heading"), (2, "one\rnote"), (3, "last")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 2001))))
    lines = files.read_landing_folder(spark, str(tmp_path), budget_id=1)
    assert values(lines, "line_number", "int(line_text)") == [
        (number, number) for number in range(1, 2001)
    ]


@pytest.mark.parametrize(
    ("malformed", "status"), [(1000, "LOADED"), (1001, "FILE_FAILED")]
)
def test_file_fails_only_above_malformed_line_limit(
    spark, make_folder, malformed, status
):
    lines = [file_line(2, ",,,,,,,"), *(file_line(3 + i, "") for i in range(malformed))]
    loaded_lines = files.load_lines(
        read_table(spark, make_folder(file_lines=lines), FILE_LINES)
    )
    assert values(loaded_lines.filter("line_number = 2"), "load_status") == [status]


def test_find_existing_cells_sorts_both_join_sides_by_key_hash(
    make_ledger, like_a_cluster
):
    lines = make_ledger(**MASTER_DATA).lines
    existing_cells = validation.find_existing_cells(
        lines, lines.filter(f"{BUDGET_ID} = 2")
    )
    first_sort_keys = re.findall(
        r"\) Sort\b.*\nInput.*\nArguments: \[(\w+)", get_formatted_plan(existing_cells)
    )
    assert first_sort_keys == ["xxhash64", "xxhash64"]
    assert values(existing_cells, *CELL_KEY) == [(2, 1, 1, 11)]
