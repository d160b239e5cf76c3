"""Parse and resolve allocation targets, which each rule stores as an XML or JSON document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    posexplode_outer,
    to_json,
    transform,
)

from closebook.functions.text import parse_number
from closebook.operators.allocation.target_xml import (
    ATTRIBUTES,
    CHILDREN,
    ROOT,
    parse_targets,
)
from closebook.plans.joins import lookup_master_row
from closebook.schemas import CENTER_ID

RULE = "allocation_rule_id"

# Target metadata that does not affect the allocation.
DESCRIPTIVE_COLUMNS = [
    "target_priority",
    "account_filter",
    "has_conditions",
    "conditions_xml",
]

_MAY_BE_XML = f"contains(target_specification, '<{ROOT}')"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_xml_targets(rules: DataFrame) -> DataFrame:
    """Return one row per target in the well-formed XML documents. Unparseable values become null."""
    elements = posexplode_outer(parse_targets(col("target_specification"))).alias(
        "index", "target"
    )
    targets = (
        rules.filter(_MAY_BE_XML).select(RULE, elements).filter("index IS NOT NULL")
    )
    return targets.select(
        *_typed_fields({name: f"target.{name}" for name in ATTRIBUTES + CHILDREN}),
        "target.has_conditions",
        expr("target.Conditions AS conditions_xml"),
    )


def parse_json_targets(rules: DataFrame) -> DataFrame:
    """Return one row per target in the valid JSON documents, from a top-level or ``AllocationTargets`` array.

    Documents converted from XML prefix attributes with ``@``, so keys are read with or without the prefix.
    """
    # Spark ignores content after the first JSON value. To detect it, wrap the document in an array followed by its own
    # hash, which it cannot forge: the hash is the second element only if the document is exactly one complete value.
    checksum = "sha2(target_specification, 256)"
    wrapped_json = f"""concat('[', target_specification, ',"', {checksum}, '"]')"""
    is_valid = f"get(from_json({wrapped_json}, 'array<string>', {_STRICT_JSON}), 1) = {checksum}"
    # Elements are first parsed as strings. Prefix string literals that look like objects so they are not parsed as such.
    escaped_json = (
        r"""regexp_replace(target_specification, r'([\[,]\s*")(?=\s*\{)', '$1_')"""
    )
    array_exprs = f"from_json(document, 'array<string>'), from_json(document, '{ROOT} array<string>').{ROOT}"
    target_schema = ", ".join(
        f"`{key}` string"
        for key in [*ATTRIBUTES, *(f"@{name}" for name in ATTRIBUTES), *CHILDREN]
    )
    targets = (
        rules.filter(is_valid)
        .selectExpr(RULE, f"{escaped_json} AS document")
        .selectExpr(RULE, f"posexplode(coalesce({array_exprs})) AS (index, element)")
        .selectExpr(RULE, "index", f"from_json(element, '{target_schema}') AS target")
    )
    attribute_exprs = {
        name: f"ifnull(target.{name}, target.`@{name}`)" for name in ATTRIBUTES
    }
    return targets.select(
        *_typed_fields(attribute_exprs | {name: f"target.{name}" for name in CHILDREN})
    )


def resolve_targets(rules: DataFrame, centers: DataFrame) -> DataFrame:
    """Resolve XML and JSON targets to cost centers by id, or else by code.

    Unmatched targets are retained with ``is_resolved`` set to false.
    """
    targets = parse_json_targets(rules).unionByName(
        parse_xml_targets(rules), allowMissingColumns=True
    )
    keyed_targets = targets.withColumnsRenamed(
        {
            "target_cost_center_id": CENTER_ID,
            "target_cost_center_code": "cost_center_code",
        }
    )
    master = centers.select(CENTER_ID, "cost_center_code", "is_active")
    return lookup_master_row(
        keyed_targets, master, CENTER_ID, ["cost_center_code"], "center"
    ).selectExpr(
        RULE,
        "target_position",
        "ifnull(cost_center_id, center.cost_center_id) AS target_cost_center_id",
        "ifnull(cost_center_code, center.cost_center_code) AS target_cost_center_code",
        "target_share",
        "exclude_pattern",
        "center IS NOT NULL AS is_resolved",
        "center.is_active AS target_is_active",
        *DESCRIPTIVE_COLUMNS,
    )


def with_json_documents(rules: DataFrame) -> DataFrame:
    """Convert valid XML target documents to equivalent JSON, leaving other documents unchanged."""
    as_json = to_json(
        transform("parsed", lambda target: target.dropFields("has_conditions"))
    )
    return (
        rules.withColumn("parsed", _parsed_xml())
        .withColumn("target_specification", coalesce(as_json, "target_specification"))
        .drop("parsed")
    )


def _parsed_xml() -> Column:
    return parse_targets(expr(f"IF({_MAY_BE_XML}, target_specification, NULL)"))


def _typed_fields(field_exprs: dict[str, str]) -> list[Column]:
    return [
        col(RULE),
        expr("index + 1 AS target_position"),
        parse_number(field_exprs["CostCenterID"], _INTEGER_PATTERN, "BIGINT").alias(
            "target_cost_center_id"
        ),
        expr(f"nullif({field_exprs['CostCenterCode']}, '') AS target_cost_center_code"),
        parse_number(
            field_exprs["AllocationPercentage"], _DECIMAL_PATTERN, "DECIMAL(8, 6)"
        ).alias("target_share"),
        parse_number(field_exprs["Priority"], _INTEGER_PATTERN, "INT").alias(
            "target_priority"
        ),
        expr(f"nullif({field_exprs['AccountFilter']}, '') AS account_filter"),
        expr(f"nullif({field_exprs['ExcludePattern']}, '') AS exclude_pattern"),
    ]
