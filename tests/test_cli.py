from closebook import LedgerStore
from closebook.cli import main
from closebook.schemas import CENTER_CHANGES
from closebook.sources.tables import table_path
from closebook.streaming.history import read_center_versions
from tests.rows import NOW, change, period, make_company_tables, values


def test_cli_runs_month_end_workflow(spark, make_folder, tmp_path, capsys):
    source_dir = make_folder(
        **make_company_tables(
            periods=[period(1), period(2), period(3)],
            changes=[change(1, 140, "I", NOW)],
        )
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "february.csv").write_text("heading\n4000,CC110,2026,2,210,,,\n")
    spark.read.parquet(table_path(source_dir, CENTER_CHANGES)).write.parquet(
        str(tmp_path / "inbox" / CENTER_CHANGES.name)
    )

    def run_cli(command: str, *extra_args: str) -> int:
        return main(
            [
                "--store",
                str(tmp_path / "store"),
                "--at",
                NOW.isoformat(),
                *command.split(),
                *extra_args,
            ],
            spark,
        )

    for command in [
        f"migrate {source_dir}",
        f"merge-centers {table_path(source_dir, CENTER_CHANGES)}",
        f"import --landing {landing_dir} --budget 1 --duplicates SKIP",
        "consolidate --budgets 1 --decimals 2 --no-keep-zeros",
        "consolidate --budgets 1 --into 2",
        "allocate --budgets 1 --dry-run",
        "forecast --budgets 1 --method EXPONENTIAL --horizon 1",
        "reconcile --budgets 1 --tolerance-amount 5",
        "tidy-journals",
        "reverse-journals",
        "refresh-summary",
        "audit",
        f"stream center-history {tmp_path / 'inbox'} --once",
        "close 1 --close-type HARD --no-consolidate --no-allocate --no-reconcile",
    ]:
        assert run_cli(command) == 0, command
    store = LedgerStore(spark, tmp_path / "store")
    assert values(read_center_versions(store), "cost_center_id") == [140]
    budget_statuses = values(store.ledger.budgets, "budget_code", "status_code")
    assert budget_statuses == [
        ("B1", "LOCKED"),
        ("B1_CONSOL", "DRAFT"),
        ("B1_FORECAST_20260630", "DRAFT"),
    ]

    assert (
        run_cli(
            "sql",
            "SELECT *, allocation_factor(100, cost_center_id, 'EQUAL', 1) FROM expand_branch(100)",
        )
        == 0
    )
    assert run_cli("close 1") == 1
    assert run_cli("consolidate --budgets 1 --into 3") == 1
    assert run_cli("consolidate --budgets 1") == 1
    assert "ALREADY_CONSOLIDATED" in capsys.readouterr().err

    query = (
        "SELECT hierarchy_path, total_final_amount FROM budget_summary JOIN cost_center_hierarchy"
        " USING (cost_center_id) WHERE budget_code = 'B1_CONSOL' AND fiscal_month = 2"
    )
    assert run_cli(f"--result {tmp_path / 'result'} sql", query) == 0
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Corporate", 210),
        ("Corporate > Finance", 210),
    ]
