"""An adversarial synthetic ledger that violates every assumption except unique IDs and non-null required columns.

Values are drawn from small pools, so ties, duplicates, cycles, offsetting amounts and dangling references are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import quoteattr

from tests import rows

_AMOUNTS = [
    0,
    50,
    -50,
    50,
    -50,
    "50.01",
    "-49.99",
    "0.0049",
    "-0.005",
    "100.1250",
    1250,
    "-1249.5",
    "98765432.1055",
]
_FLAGS = [True, True, True, True, True, False, None]
_ENTITIES = ["ARV", "BOK", "CYL", "ARV2", "arv", "Ünï", "𝒳", ""]
_CENTER_PATTERNS = [
    "ARV-%",
    "%-1",
    "%\\_%",
    "___-_",
    "%R%",
    "BOK\\-1",
    "ARV\\",
    "%",
    "",
    "𝒳-_",
]
_ACCOUNT_PATTERNS = ["6%", "%0", "_1%", "6\\_0", "6.0", "\\6%", "%\\\\%"]
_ACCOUNT_NUMBERS = ["610", "610", "6_0", "6.0", "0610", "410", "6\\0", "710"]

_CENTER_IDS = [-3, 0, *range(1, 40), 12_345_678_901]
_PERIOD_IDS = list(range(1, 34))
_UNKNOWN_ID = 999


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, in the format expected by ``rows.write_tables``."""
    generator = _RandomDataGenerator(seed)
    return {
        name: generator.shuffled(getattr(generator, name)())
        for name in rows.TABLE_SCHEMAS
    }


class _RandomDataGenerator(random.Random):
    def pick(self, *choices: object) -> object:
        return self.choice(choices)

    def maybe(self, value: object, probability: float = 0.5) -> object:
        return value if self.random() < probability else None

    def shuffled(self, items: list) -> list:
        return self.sample(items, len(items))

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.pick(-400, -1, 0, 0, 30, 515, 516), microseconds=self.pick(0, 1)
        )
        return datetime(2025, 1, 1) + offset

    def day(self) -> date:
        return self.pick(
            date(2020, 1, 1),
            date(2026, 6, 29),
            date(2026, 6, 30),
            date(2026, 7, 1),
            date(2025, 12, 31),
        )

    def center_id(self) -> int:
        return self.choice([*_CENTER_IDS, *[1, 2, 3, 4] * 8, _UNKNOWN_ID])

    def center_code(self) -> str:
        return f"{self.choice(_ENTITIES)}{self.pick('-', '-', '-', '_')}{self.randrange(3)}"

    def periods(self) -> list[dict]:
        return [
            rows.period(
                period_id,
                2025 + (period_id - 1) // 13 if period_id < 33 else 2025,
                (period_id - 1) % 13 + 1,
                period_name=self.pick(
                    f"P{period_id}", f"P{period_id}", "Shared", "shared", "a.b`c", "Ä"
                ),
                is_closed=(
                    self.pick(True, True, None)
                    if period_id < 5
                    else self.pick(*[False] * 6, True, None)
                ),
                closed_date_time=self.maybe(self.moment()),
            )
            for period_id in _PERIOD_IDS
        ]

    def accounts(self) -> list[dict]:
        partner_ids = [2, 1, 3, _UNKNOWN_ID, None, None, None, None]
        return [
            rows.account(
                account_id,
                self.pick("R", "X", "X", "x", "A"),
                partner_id,
                account_number=number,
                is_budgetable=self.choice(_FLAGS),
                intercompany_flag=True if account_id < 6 else self.pick(False, None),
            )
            for account_id, (number, partner_id) in enumerate(
                zip(_ACCOUNT_NUMBERS, partner_ids, strict=True), start=1
            )
        ]

    def centers(self) -> list[dict]:
        parents = {
            1: None,
            2: 1,
            3: 1,
            4: 2,
            5: 6,
            6: 7,
            7: 5,
            8: 8,
            9: _UNKNOWN_ID,
            10: 1,
        }
        deep_chain = {child: child - 1 for child in range(11, 34)}
        always_active_ids = {2, 3, 10, *deep_chain}
        return [
            rows.cost_center(
                center_id,
                (parents | deep_chain).get(center_id, self.pick(None, 1, 2, 5, 9, 0)),
                self.pick("Sales", " padded ", "A > B", "予算"),
                code=self.center_code(),
                weight=self.pick(None, 0, 1, 1, "0.3333", "2.5", "-0.5"),
                is_active=center_id in always_active_ids or self.choice(_FLAGS),
                effective_from_date=(
                    None if center_id in always_active_ids else self.maybe(self.day())
                ),
                effective_to_date=(
                    None if center_id in always_active_ids else self.maybe(self.day())
                ),
                modified_date_time=self.maybe(self.moment()),
            )
            for center_id in _CENTER_IDS
        ]

    def budgets(self) -> list[dict]:
        statuses = [
            "APPROVED",
            "APPROVED",
            "LOCKED",
            "APPROVED",
            "approved",
            None,
            "DRAFT",
        ]
        return [
            rows.budget(
                budget_id,
                status,
                self.pick(None, 2, 3, 4, budget_id, _UNKNOWN_ID),
                budget_type=(
                    "ANNUAL" if budget_id < 4 else self.pick("ANNUAL", "CONSOLIDATED")
                ),
                fiscal_year=self.pick(2026, 2026, 2027),
                start_period_id=self.pick(-(2**62), 1, 3, 20),
                end_period_id=self.pick(2**62, 13, 26),
                version_number=self.pick(None, 1, 1, 2),
                locked_date_time=self.maybe(self.moment()),
            )
            for budget_id, status in enumerate(statuses, start=1)
        ]

    def lines(self) -> list[dict]:
        random_cells = [
            (
                self.pick(1, 1, 2, 3, 4, 5, 8),
                self.pick(*range(1, 10), 1, 2),
                self.center_id(),
                self.pick(*range(9), 30),
            )
            for _ in range(1200)
        ]
        series_cells = [
            (budget_id, account_id, center_id, period_id)
            for budget_id, account_id, center_id in self.sample(
                sorted({cell[:3] for cell in random_cells}), 12
            )
            for period_id in range(1, self.pick(10, 14, 27))
        ]
        return [
            rows.budget_line(
                *cell,
                self.maybe(self.choice(_AMOUNTS), 0.95),
                budget_line_item_id=line_id,
                adjusted_amount=self.pick(0, 0, 0, "-0.5"),
                local_currency_amount=self.maybe(self.choice(_AMOUNTS)),
                source_system=self.pick(None, "MANUAL"),
                is_allocated=self.random() < 0.1,
                allocation_source_line_id=self.maybe(
                    self.randrange(-2, 60), 0.85 if line_id < 60 else 0.05
                ),
                last_modified_date_time=(
                    self.moment() if cell[0] > 2 else rows.PAST_TIMESTAMP
                ),
            )
            for line_id, cell in enumerate(random_cells + series_cells)
        ]

    def target_document(self) -> str:
        targets = [
            {
                "CostCenterID": self.maybe(self.center_id(), 0.7),
                "CostCenterCode": self.maybe(self.center_code()),
                "AllocationPercentage": self.maybe(
                    self.pick("0.5", "0.3333335", "n/a", "-0.25", "100", "")
                ),
                "Priority": self.maybe(self.pick(1, "2", "99999999999")),
            }
            for _ in range(self.randrange(4))
        ]
        targets = [
            {name: value for name, value in target.items() if value is not None}
            for target in targets
        ]
        if self.random() < 0.5:
            elements = [
                f"<Target {' '.join(f'{name}={quoteattr(str(value))}' for name, value in target.items())}>"
                f"<ExcludePattern>{self.maybe(self.choice(_ACCOUNT_PATTERNS)) or ''}</ExcludePattern></Target>"
                for target in targets
            ]
            document = f"<AllocationTargets>{''.join(elements)}</AllocationTargets>"
        else:
            json_targets = [
                {self.pick(name, f"@{name}"): value for name, value in target.items()}
                | {"ExcludePattern": self.maybe(self.choice(_ACCOUNT_PATTERNS))}
                for target in targets
            ]
            document = json.dumps(
                self.pick(json_targets, {"AllocationTargets": json_targets})
            )
        return self.pick(*[document] * 8, document[:-1], "")

    def rules(self) -> list[dict]:
        return [
            rows.allocation_rule(
                rule_id,
                self.maybe(self.center_id(), 0.6),
                self.target_document(),
                source_cost_center_pattern=self.maybe(
                    self.choice(_CENTER_PATTERNS), 0.4
                ),
                source_account_pattern=self.maybe(self.choice(_ACCOUNT_PATTERNS), 0.4),
                allocation_basis=self.pick(
                    "HEADCOUNT", "EQUAL", "REVENUE", "EXPENSE", "equal", None
                ),
                rounding_method=self.pick("UP", "DOWN", "NEAREST", "NONE", None),
                rounding_precision=self.pick(None, -1, 0, 1, 3, 4, 7),
                minimum_amount=self.maybe(self.pick(0, 25), 0.3),
                depends_on_rule_id=self.maybe(
                    self.pick(rule_id - 1, rule_id - 1, self.randrange(45)), 0.7
                ),
                effective_to_date=self.maybe(self.day(), 0.1),
                is_active=self.random() < 0.95,
            )
            for rule_id in range(40)
        ]

    def reciprocal_rules(self) -> list[dict]:
        return self.rules()

    def journals(self) -> list[dict]:
        return [
            rows.journal(
                journal_id,
                self.pick(
                    "DRAFT", "SUBMITTED", "POSTED", "POSTED", "REJECTED", "posted"
                ),
                self.pick(1, 2, 9, 14, _UNKNOWN_ID),
                journal_number=f"J{self.randrange(40)}",
                budget_header_id=self.pick(1, 2, 1000),
                posting_date=self.day(),
                total_debits=self.pick(0, 50),
                total_credits=self.pick(0, 50),
                reversed_from_journal_id=self.maybe(self.randrange(40)),
            )
            for journal_id in range(30)
        ]

    def journal_lines(self) -> list[dict]:
        return [
            rows.journal_line(
                self.randrange(33),
                self.pick(0, 50, -50),
                self.pick(0, 50),
                line_number=self.randrange(3),
                cost_center_id=self.center_id(),
                created_date_time=self.moment(),
            )
            for _ in range(70)
        ]

    def changes(self) -> list[dict]:
        unique_changes = [
            rows.change(
                change_id,
                self.center_id(),
                self.pick("I", "U", "U", "D", "d"),
                self.moment(),
                received_date_time=self.moment(),
                parent_cost_center_id=self.maybe(self.center_id(), 0.9),
                is_active=self.choice(_FLAGS),
            )
            for change_id in range(200)
        ]
        return unique_changes + self.sample(unique_changes, 30)

    def import_rows(self) -> list[dict]:
        return [
            rows.import_row(
                self.maybe(self.pick(1, 2, 6, _UNKNOWN_ID), 0.7),
                self.maybe(self.center_id(), 0.7),
                self.maybe(self.pick(1, 5, 6, 7, _UNKNOWN_ID), 0.7),
                self.maybe(self.choice(_AMOUNTS), 0.9),
                budget_header_id=self.pick(1, 1, 1, 2, 77),
                import_source=self.pick("TVP", "STAGING_TABLE", "LINKED_SERVER", "tvp"),
                account_number=self.pick(*_ACCOUNT_NUMBERS, "610 ", None),
                cost_center_code=self.maybe(self.center_code(), 0.9),
                fiscal_year=self.pick(2025, 2025, 2025, 25, None),
                fiscal_month=self.pick(5, 7, 7, 14),
                adjusted_amount=self.maybe("0.0001"),
                spread_method_code=self.maybe("EVEN"),
                notes=self.pick(None, "", " 予算 𝒳 ", "it's"),
                received_date_time=self.moment(),
            )
            for _ in range(700)
        ]

    def file_lines(self) -> list[dict]:
        def generate_line(layout: str) -> str:
            fields = [
                self.choice(_ACCOUNT_NUMBERS),
                self.center_code(),
                self.pick(*["2025"] * 8, "", "２０２５", "+202"),
                self.pick("5", "07", "1"),
                self.pick(
                    *map(str, _AMOUNTS),
                    "",
                    "1e3",
                    ".5",
                    "5.",
                    "1.00001",
                    "1" * 16,
                    " 5",
                ),
                self.pick("", "", "-0"),
                self.pick("", "EVEN"),
                self.pick("", "", ' "quoted" ', "a,b", "a|b", "𝒳"),
            ]
            if layout == "FIXED":
                line = "".join(map(str.ljust, fields, (20, 20, 4, 2, 21, 21, 10, 0)))
            else:
                line = (
                    ",".join(fields)
                    if layout == "CSV"
                    else "|".join(fields[i] for i in (2, 3, 1, 0, 6, 4, 5, 7))
                )
            return self.pick(*[line] * 12, line[:-9], "")

        layouts = {
            "a.csv": "CSV",
            "007": "CSV",
            "b c+%20/ü=.csv": "CSV",
            "_d.txt": "PIPE",
            "e.dat": "FIXED",
            "f": "XLS",
        }
        return [
            rows.file_line(
                line_number,
                generate_line(layout),
                file_name,
                layout,
                budget_header_id=self.pick(1, 2),
                received_date_time=self.moment(),
            )
            for file_name, layout in layouts.items()
            for line_number in [*range(1, 70), 1, 5, 200]
        ]
