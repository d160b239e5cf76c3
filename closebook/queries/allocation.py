"""Cost allocation queries using the rules active on the reporting date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from closebook.functions.money import total
from closebook.jobs import allocation as jobs
from closebook.ledger import Ledger
from closebook.operators import closing
from closebook.operators.allocation import amounts, factors, reciprocal, rules, targets
from closebook.operators.allocation.factors import SOURCE, TARGET
from closebook.operators.allocation.targets import RULE
from closebook.plans.joins import build_report_grid
from closebook.plans.ordering import number_rows
from closebook.plans.staging import stage
from closebook.queries.common import (
    REPORTING_DATE,
    unique_function_name,
    create_store,
    create_reporting_run,
)
from closebook.schemas import (
    BUDGET_ID,
    CELL_KEY,
    CENTERS,
    LINES,
    PERIOD_ID,
    RECIPROCAL_RULES,
    RULES,
)
from closebook.sources.tables import read_table
from closebook.sql_functions import register_allocation_factor


def allocate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post allocations for all budgets, then aggregate the stored lines per cell."""
    store = create_store(spark, data_dir, "allocation")
    run = create_reporting_run()
    jobs.allocate_costs(store, run=run)
    return store.ledger.lines.groupBy(*CELL_KEY).agg(
        expr("count(*) AS line_count"),
        count_if(col("source_reference") == run.run_id).alias("new_line_count"),
        total("IF(is_allocated, final_amount, NULL)").alias("flagged_amount"),
        total("IF(is_allocated, NULL, final_amount)").alias("unflagged_amount"),
    )


def allocate_costs_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount each rule would allocate from each line to each target, without posting it."""
    return _compute_allocation(spark, data_dir).results.select(*amounts.RESULT_COLUMNS)


def allocate_costs_step_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a step-down allocation and report when each rule ran and what it posted."""
    return jobs.allocate_in_waves(
        create_store(spark, data_dir, "allocation"), run=create_reporting_run()
    )


def allocate_costs_reciprocal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost center's balance after settling the allocation rules and reciprocal service charges."""
    ledger = Ledger.from_parquet(spark, data_dir)
    active_rules = _filter_active_rules(
        ledger.rules.unionByName(read_table(spark, data_dir, RECIPROCAL_RULES))
    )
    return reciprocal.allocate_reciprocally(
        ledger, number_rows(active_rules, RULE)
    )  # Ids may collide across the two tables.


def settle_service_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled balances for the cost centers that charge, are charged or belong to a closed cycle."""
    is_participant = "charged_amount != 0 OR received_amount != 0 OR settlement_status = 'CLOSED_CIRCLE'"
    return allocate_costs_reciprocal(spark, data_dir).filter(is_participant)


def allocation_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each rule selects and allocates, with a warning if it has no active target."""
    return amounts.build_rule_report(_compute_allocation(spark, data_dir))


def allocation_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a rule under- or over-allocates."""
    return amounts.find_remainders(_compute_allocation(spark, data_dir))


def allocation_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each budget's stored total, split into allocated and unallocated amounts."""
    return amounts.compute_control_totals(read_table(spark, data_dir, LINES))


def allocation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored allocation line back to its original source line."""
    return amounts.trace_lineage(read_table(spark, data_dir, LINES))


def allocation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active rule with the lines it applies to."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return rules.queue(ledger, _filter_active_rules(ledger.rules)).select(
        RULE, "source_line_id", "source_amount"
    )


def rule_targets_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the targets from the rules' XML documents."""
    return targets.parse_xml_targets(read_table(spark, data_dir, RULES))


def rule_targets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the targets from the rules' JSON documents."""
    return targets.parse_json_targets(read_table(spark, data_dir, RULES))


def rule_targets_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target with its matching cost center, if any."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return targets.resolve_targets(ledger.rules, ledger.centers).drop(
        *targets.DESCRIPTIVE_COLUMNS
    )


def rule_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive prerequisites of each active rule."""
    return rules.resolve_prerequisites(
        _filter_active_rules(read_table(spark, data_dir, RULES))
    )


def allocation_factors_structural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and equal-split factors from each cost center to its children."""
    return factors.compute_structural_factors(read_table(spark, data_dir, CENTERS))


def allocation_factors_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and expense factors from each cost center to its children, per budget and period."""
    return factors.compute_financial_factors(Ledger.from_parquet(spark, data_dir))


def allocation_factors_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and expense factors pooled across all budgets, for budgets that have no lines yet."""
    return factors.compute_financial_factors(
        Ledger.from_parquet(spark, data_dir), per_budget=False
    )


def sql_allocation_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four factors via the SQL function, per rule source, target and period with an active budget."""
    ledger = Ledger.from_parquet(spark, data_dir)
    function_name = unique_function_name("allocation_factor")
    register_allocation_factor(ledger, function_name)
    rule_targets = targets.resolve_targets(ledger.rules, ledger.centers).join(
        ledger.rules.select(RULE, SOURCE), RULE
    )
    active_budgets = closing.get_active_budgets(ledger.periods, ledger.budgets).select(
        PERIOD_ID, BUDGET_ID
    )
    factor_inputs = stage(
        build_report_grid(
            rule_targets.select(SOURCE, TARGET).dropna().distinct(),
            TARGET,
            active_budgets,
        )
    )
    factor_exprs = [
        f"{function_name}({SOURCE}, {TARGET}, '{basis}', {PERIOD_ID}, {BUDGET_ID}) AS {basis.lower()}_factor"
        for basis in ("HEADCOUNT", "EQUAL", "REVENUE", "EXPENSE")
    ]
    return factor_inputs.selectExpr("*", *factor_exprs)


def _filter_active_rules(all_rules: DataFrame) -> DataFrame:
    return rules.get_active_rules(all_rules, REPORTING_DATE)


def _compute_allocation(spark: SparkSession, data_dir: str) -> amounts.Allocation:
    ledger = Ledger.from_parquet(spark, data_dir)
    return amounts.allocate(ledger, _filter_active_rules(ledger.rules))
