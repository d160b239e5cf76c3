"""Read budget files from a landing folder and parse their lines according to a file layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    instr,
    length,
    lit,
    nullif,
    size,
    substr,
    substring,
    trim,
    when,
)

from closebook.functions.text import parse_number
from closebook.plans.joins import skew_join
from closebook.plans.ordering import number_rows, renumber_per_group
from closebook.plans.staging import stage
from closebook.schemas import BUDGET_ID
from closebook.sources.folders import Folder

DEFAULT_MAX_MALFORMED = 1000

FIELDS = (
    "account_number",
    "cost_center_code",
    "fiscal_year",
    "fiscal_month",
    "original_amount",
    "adjusted_amount",
    "spread_method_code",
    "notes",
)

_SMALL_INT_FORMAT = ("[0-9]{1,4}", "INT")
_AMOUNT_FORMAT = (r"-?[0-9]{1,15}(?:\.[0-9]{1,4})?", "DECIMAL(19, 4)")
_NUMERIC_FIELD_FORMATS = {
    "fiscal_year": _SMALL_INT_FORMAT,
    "fiscal_month": _SMALL_INT_FORMAT,
    "original_amount": _AMOUNT_FORMAT,
    "adjusted_amount": _AMOUNT_FORMAT,
}


@dataclass(frozen=True)
class DelimitedLayout:
    """Delimited file layout with exactly one field per column. Quoting is not supported and fields are not trimmed."""

    separator: str
    columns: Sequence[str] = FIELDS

    def split(self, line_col: str) -> Column:
        """Split a line into fields, returning null if the field count does not match the layout."""
        fields = F.split(line_col, rf"\Q{self.separator}\E")
        return when(size(fields) == len(self.columns), fields)


@dataclass(frozen=True)
class FixedWidthLayout:
    """Fixed-width file layout with space-padded fields. The last column takes the rest of the line."""

    widths: Sequence[int]
    columns: Sequence[str] = FIELDS

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.widths) + 1:
            raise ValueError("Every column but the last needs a width")

    def split(self, line_col: str) -> Column:
        """Split a line into trimmed fields, returning null if it is shorter than the sum of the fixed widths."""
        *starts, last_start = accumulate(self.widths, initial=1)
        fields = [
            substring(line_col, start, width)
            for start, width in zip(starts, self.widths, strict=True)
        ]
        return when(
            length(line_col) >= last_start - 1,
            array(*map(trim, [*fields, substr(line_col, lit(last_start))])),
        )


Layout = DelimitedLayout | FixedWidthLayout

LAYOUTS: Mapping[str, Layout] = {
    "CSV": DelimitedLayout(","),
    "PIPE": DelimitedLayout(
        "|",
        (
            "fiscal_year",
            "fiscal_month",
            "cost_center_code",
            "account_number",
            "spread_method_code",
            "original_amount",
            "adjusted_amount",
            "notes",
        ),
    ),
    "FIXED": FixedWidthLayout((20, 20, 4, 2, 21, 21, 10)),
}


def read_landing_folder(
    spark: SparkSession, folder: str, budget_id: int | None = None, layout: str = "CSV"
) -> DataFrame:
    """Recursively read the lines of all UTF-8 files under ``folder``, numbered by path and position in the file.

    Subfolders named ``budget_header_id=<id>`` and ``file_layout=<name>`` override ``budget_id`` and
    ``layout`` for their files. A ``file_name=<name>`` subfolder holds the parts of one logical file.
    Any other file is named by its path relative to ``folder``. Large files are read and numbered in
    parallel. Lines are terminated by LF or CRLF, so a lone CR is kept as part of the line.
    """

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    def partition_value_sql(name: str) -> str:
        return url_decode_sql(
            f"nullif(regexp_extract(path, '/{name}=([^/]+)/', 1), '')"
        )

    raw_df = spark.read.schema("line_text STRING").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    with_position_df = raw_df.selectExpr(
        f"{url_decode_sql('_metadata.file_path')} AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text",
    )
    prefix = f"{Folder(spark, folder).absolute_path.rstrip('/')}/"
    relative_path = substr("path", instr("path", prefix) + len(prefix))
    lines_df = number_rows(
        with_position_df, "line_id", ["path", "block", "read_order"]
    ).select(
        "line_id",
        coalesce(F.expr(partition_value_sql("file_name")), relative_path).alias(
            "file_name"
        ),
        coalesce(F.expr(partition_value_sql("file_layout")), lit(layout)).alias(
            "file_layout"
        ),
        coalesce(
            F.expr(f"bigint({partition_value_sql(BUDGET_ID)})"), lit(budget_id)
        ).alias(BUDGET_ID),
        F.expr("regexp_replace(path, '(/file_name=[^/]+)/.*', '$1') AS file_path"),
        "line_text",
    )
    return renumber_per_group(lines_df, "line_id", ["file_path"], "line_number").drop(
        "file_path"
    )


def parse_lines(
    lines_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Skip header lines and add the typed ``FIELDS`` and an ``is_malformed`` flag. Supports streaming input.

    A line is malformed if it does not match its ``file_layout`` or a numeric field fails to parse. Empty fields
    become null. Spark's CSV reader is not used because it drops blank lines and parses numbers leniently.
    """
    split_exprs = [
        when(col("file_layout") == name, layout.split("line_text"))
        for name, layout in layouts.items()
    ]
    raw_fields = {
        name: nullif(get("texts", _field_index(name, layouts)), lit(""))
        for name in FIELDS
    }
    numeric_fields = {
        f"parsed_{name}": parse_number(name, *fmt)
        for name, fmt in _NUMERIC_FIELD_FORMATS.items()
    }
    has_invalid_number = " OR ".join(
        f"({name} IS NOT NULL AND parsed_{name} IS NULL)"
        for name in _NUMERIC_FIELD_FORMATS
    )
    return (
        lines_df.filter("line_number != 1")
        .withColumn("texts", coalesce(*split_exprs))
        .withColumns(raw_fields)
        .withColumns(numeric_fields)
        .selectExpr(
            *lines_df.columns,
            *(
                f"parsed_{name} AS {name}" if name in _NUMERIC_FIELD_FORMATS else name
                for name in FIELDS
            ),
            f"texts IS NULL OR {has_invalid_number} AS is_malformed",
        )
    )


def load_lines(
    lines_df: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    max_malformed: int = DEFAULT_MAX_MALFORMED,
) -> DataFrame:
    """Parse complete files and assign each line a ``load_status``: LOADED, MALFORMED or FILE_FAILED.

    A file with more than ``max_malformed`` malformed lines probably uses a different layout, so its
    valid lines are rejected too. Parsed fields are null unless the status is LOADED.
    """
    parsed_df = parse_lines(lines_df, layouts)
    failed_files_df = stage(
        parsed_df.groupBy("file_name")
        .agg(F.expr("count_if(is_malformed) AS malformed_lines"))
        .filter(f"malformed_lines > {max_malformed:d}")
    )
    status_sql = "CASE WHEN is_malformed THEN 'MALFORMED' WHEN malformed_lines IS NULL THEN 'LOADED' ELSE 'FILE_FAILED' END"
    field_exprs = [
        f"IF(load_status = 'LOADED', {name}, NULL) AS {name}" for name in FIELDS
    ]
    return (
        skew_join(parsed_df, failed_files_df, ["file_name"], "left")
        .selectExpr("*", f"{status_sql} AS load_status")
        .selectExpr(*lines_df.columns, "load_status", *field_exprs)
    )


def _field_index(field: str, layouts: Mapping[str, Layout]) -> Column:
    """Return the index of ``field`` in each line's layout, or null if the layout does not include it."""
    index_expr = lit(None).cast("int")
    for name, layout in layouts.items():
        if field in layout.columns:
            index_expr = when(
                col("file_layout") == name, layout.columns.index(field)
            ).otherwise(index_expr)
    return index_expr
