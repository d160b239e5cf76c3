"""Skew-tolerant joins, all implemented as equi-joins.

None of them uses a broadcast hint. Spark broadcasts a side when its size is under the session's
threshold, and otherwise shuffles and splits the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from closebook.functions.text import normalize_like_pattern, extract_like_literals

_MAX_RANGE_BUCKETS = 1024


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join keys, to ``table``.

    Adaptive query execution only splits a skewed partition if no other operator relies on the join's two
    shuffles. It skips the optimization when a side is aggregated on the join keys, or when the next step
    reuses the join's partitioning. Joining on a derived key avoids both cases.

    A single id key is bitwise-complemented, which preserves Spark's fast hash table for numeric keys.
    Other keys are packed into a struct, so their types must match and comparisons are null-safe.

    Sorting by a struct fetches both rows for every comparison. When both sides can be large and most keys
    are distinct, set ``by_hash`` to prepend a hash of the keys, which resolves nearly all comparisons.
    """
    is_single_id = len(keys) == 1 and keys[0].endswith("_id")
    join_key = f"~{keys[0]}" if is_single_id else f"struct({', '.join(keys)})"
    value_cols = [f"`{name}`" for name in table.columns if name not in keys]
    lookup = table.selectExpr(f"{join_key} AS lookup_key", *value_cols)
    condition = f"{join_key} = lookup_key"
    if by_hash and rows.select(*keys).dtypes == table.select(*keys).dtypes:
        condition = f"xxhash64({join_key}) = xxhash64(lookup_key) AND {condition}"
    return rows.join(lookup, expr(condition), how).drop("lookup_key")


def lookup_master_row(
    rows: DataFrame,
    master: DataFrame,
    id_col: str,
    code_cols: list[str],
    output_col: str,
) -> DataFrame:
    """Add each row's matching master record as the struct ``output_col``, or null if there is no match.

    Rows with an id match on that id only. Other rows match on ``code_cols``, using the lowest id when
    master records share a code. Null codes never match. A single join handles both cases.
    """
    entries = master.selectExpr(
        id_col,
        f"struct({', '.join(code_cols)}) AS wanted_code",
        f"struct(*) AS {output_col}",
    )
    by_id = entries.selectExpr(f"{id_col} AS wanted_id", output_col)
    entries_with_code = entries.filter(
        " AND ".join(f"wanted_code.{code} IS NOT NULL" for code in code_cols)
    )
    by_code = entries_with_code.groupBy("wanted_code").agg(
        expr(f"min_by({output_col}, {id_col}) AS {output_col}")
    )
    keyed_rows = rows.selectExpr(
        "*",
        f"{id_col} AS wanted_id",
        f"IF({id_col} IS NULL, struct({', '.join(code_cols)}), NULL) AS wanted_code",
    )
    keys = ["wanted_id", "wanted_code"]
    return skew_join(
        keyed_rows, by_id.unionByName(by_code, allowMissingColumns=True), keys, "left"
    ).drop(*keys)


def join_ranges(
    points: DataFrame, point: Column, ranges: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Join each point to the ranges that contain it. ``point``, ``low`` and ``high`` must be integers.

    Bounds are inclusive, and null means unbounded. The points' value range is split into about one
    bucket per point, each range is exploded into the buckets it overlaps, and the bucket is the join key.
    """
    points = points.withColumn("point", point.cast("long")).filter("point IS NOT NULL")
    min_point, max_point, count = points.selectExpr(
        "ifnull(min(point), 0)", "ifnull(max(point), 0)", "count(*)"
    ).first()
    bucket_width = (max_point - min_point) // min(count + 2, _MAX_RANGE_BUCKETS) + 1
    bucketed_ranges = (
        ranges.withColumns(
            {"low": greatest(low, lit(min_point)), "high": least(high, lit(max_point))}
        )
        .filter("low <= high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {bucket_width}, high DIV {bucket_width})) AS bucket",
        )
    )
    return (
        skew_join(
            bucketed_ranges,
            points.selectExpr("*", f"point DIV {bucket_width} AS bucket"),
            ["bucket"],
        )
        .filter("point BETWEEN low AND high")
        .drop("point", "low", "high", "bucket")
    )


def match_patterns(
    patterns: DataFrame, pattern_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Join each row of ``texts`` to the distinct ``LIKE`` patterns that its text matches.

    A pattern's anchor is its literal prefix or, if it has none, its longest literal substring. Each
    text is exploded into substrings of the anchor lengths, and ``LIKE`` is evaluated only where a
    substring equals an anchor. This avoids a cross join of patterns and texts.
    """
    anchored_patterns = (
        patterns.select(pattern_col)
        .distinct()
        .withColumn("like_form", normalize_like_pattern(pattern_col))
        .filter("like_form IS NOT NULL")
        .withColumn("runs", extract_like_literals("like_form"))
        .selectExpr(
            pattern_col,
            "like_form",
            "runs[0] != '' AS at_start",
            "IF(runs[0] != '', runs[0], array_max(transform(runs, run -> struct(length(run), run))).run) AS anchor",
        )
    )
    # The set stays small: at most two entries (prefix and substring) per anchor length.
    anchor_specs = anchored_patterns.selectExpr(
        "collect_set(struct(at_start, length(anchor) AS width))"
    ).scalar()
    substrings = texts.withColumn("shapes", anchor_specs).selectExpr(
        *texts.columns,
        f"""inline(flatten(transform(
            filter(shapes, shape -> shape.width <= length({text_col})),
            shape -> transform(
                array_distinct(transform(
                    sequence(1, IF(shape.at_start, 1, length({text_col}) - shape.width + 1)),
                    start -> substring({text_col}, start, shape.width))),
                anchor -> struct(shape.at_start AS at_start, anchor AS anchor)))))""",
    )
    candidates = skew_join(substrings, anchored_patterns, ["at_start", "anchor"])
    return candidates.filter(f"{text_col} LIKE like_form").select(
        pattern_col, *texts.columns
    )


def salt_join_inputs(
    rows: DataFrame, salt_by: str, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt a join whose output is much larger than its inputs. Callers must add ``stripe`` to the join keys.

    ``rows`` are hashed on ``salt_by`` into one salt bucket per core and ``table`` is replicated to every
    bucket, so the output for a single key is spread across many tasks.
    """
    num_buckets = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.selectExpr(
            "*", f"int(pmod(xxhash64({salt_by}), {num_buckets})) AS stripe"
        ),
        table.selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) AS stripe"),
    )


def salted_join(
    rows: DataFrame, salt_by: str, table: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner join two potentially large inputs, replicating ``table`` rows only to the salt buckets that need them.

    The partition count is fixed because Spark would coalesce small partitions regardless of their output size.
    """
    salted, _ = salt_join_inputs(rows, salt_by, table)
    replicated = skew_join(table, salted.select(*keys, "stripe").distinct(), keys)
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = [
        side.repartition(num_partitions, *keys, "stripe")
        for side in (salted, replicated)
    ]
    return DataFrame.join(*repartitioned, [*keys, "stripe"]).drop("stripe")


def build_report_grid(rows: DataFrame, row_id: str, headings: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``headings`` so that a report includes its empty cells."""
    return skew_join(*salt_join_inputs(rows, row_id, headings), ["stripe"]).drop(
        "stripe"
    )
