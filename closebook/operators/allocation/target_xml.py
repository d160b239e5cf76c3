"""Parse XML target documents. This is the only place where ledger rows are processed in Python.

Spark's ``from_xml`` accepts any root element and trailing text, matches names case-insensitively and
returns nested markup unescaped. Its ``xpath`` functions fail the job on a malformed document.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

ROOT = "AllocationTargets"
ATTRIBUTES = ["CostCenterID", "CostCenterCode", "AllocationPercentage", "Priority"]
CHILDREN = ["AccountFilter", "ExcludePattern"]

_TEXT_FIELDS = dict.fromkeys([*ATTRIBUTES, *CHILDREN, "Conditions"], pa.string())
_TARGETS_TYPE = pa.list_(pa.struct(_TEXT_FIELDS | {"has_conditions": pa.bool_()}))

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_targets(document: Column) -> Column:
    """Parse a document into an array of targets with string values, or null if it is not a valid target document."""
    return arrow_udf(_parse_batch, from_arrow_type(_TARGETS_TYPE))(document)


def _parse_batch(documents: pa.Array) -> pa.Array:
    return pa.array(map(_parse_document, documents.to_pylist()), _TARGETS_TYPE)


def _parse_document(document: str | None) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None
    return (
        [_extract_fields(target) for target in root.findall("Target")]
        if root.tag == ROOT
        else None
    )


def _extract_fields(target: ElementTree.Element) -> dict:
    fields = {name: target.get(name) for name in ATTRIBUTES}
    for name in CHILDREN:
        child = target.find(name)
        fields[name] = None if child is None else "".join(child.itertext())
    conditions = target.find("Conditions")
    if conditions is not None:
        conditions.tail = None
        fields["Conditions"] = ElementTree.tostring(conditions, encoding="unicode")
    return fields | {"has_conditions": target.find("Conditions/Condition") is not None}
