"""Exact deduplication by merging sorted runs of digests in a binomial tree.

Each input partition is a run. In every round, runs whose ids differ only in the next base-``fan_in`` digit are merged
into the lowest-numbered one, leaving one entry per text: the canonical document and the group size. A merge therefore
sees at most ``fan_in`` entries per text, however many duplicates it has. Every run is partitioned across the cluster
by digest, so even the final merge is not limited to a single task.

At every level, entries are merged only if their digest, length and checksum all match. Finally, each duplicate is
compared byte for byte with the canonical text. A bitmap filter keeps unique texts out of that shuffle. Everything runs
in the JVM.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    unhex,
)

from closebook.llm.corpus import select_texts_with_identity, select_by_identity
from closebook.llm.sieve import BitmapFilter
from closebook.plans.joins import skew_join
from closebook.plans.staging import stage, stage_result

WHITE_SPACE = " \t\n\v\f\r"
FAN_IN = 8

Digest = Callable[[Column], Column]

_DEDUP_KEY = ["digest", "n_bytes", "checksum"]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as 32 raw bytes."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = FAN_IN, digest: Digest = sha256
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most characters, breaking ties by the smallest id. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` of the whitespace-free text for every row.

    Null, empty and blank texts form one group. Null ids rank last in ties. Repeated rows count as duplicates, and only
    one of them is ``kept``. An empty input returns no rows. Very long texts are compared in full, which requires one
    task to hold a few copies in memory.
    """
    return _stage_duplicate_groups(docs, fan_in, digest).selectExpr(
        "identity.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "identity = keeper AND row_number() OVER (PARTITION BY identity ORDER BY keeper) = 1 AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    return select_by_identity(
        docs, _stage_duplicate_groups(docs, fan_in, sha256).filter("identity = keeper")
    )


def merge_runs(entries: DataFrame, num_runs: int, fan_in: int) -> DataFrame:
    """Merge the zero-indexed runs in ``entries`` into a single run with ``keeper`` and ``group_size`` per key.

    Hash aggregation does not support ``min`` over a struct, so Spark executes each round as a sort and a merge.
    """
    runs = entries.selectExpr(
        "run",
        *_DEDUP_KEY,
        "struct(-n_chars AS brevity, identity) AS best",
        "1L AS group_size",
    )
    stride = 1
    while stride < max(num_runs, 2):
        stride *= fan_in
        target_run = expr(f"run - run % {stride} AS run")
        runs = runs.groupBy(target_run, *_DEDUP_KEY).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    return runs.selectExpr(*_DEDUP_KEY, "best.identity AS keeper", "group_size")


def _stage_duplicate_groups(docs: DataFrame, fan_in: int, digest: Digest) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs")
    return stage_result(
        docs.sparkSession,
        lambda: _build_verified_groups(
            select_texts_with_identity(docs), fan_in, digest
        ),
    )


def _build_verified_groups(texts: DataFrame, fan_in: int, digest: Digest) -> DataFrame:
    """Return ``identity``, ``keeper``, ``group_size`` and ``digest`` for every row, resolving hash collisions."""
    entries = stage(
        texts.withColumn("bare", _remove_whitespace("text")).select(
            spark_partition_id().alias("run"),
            digest(col("bare")).alias("digest"),
            octet_length("bare").alias("n_bytes"),
            crc32("bare").alias("checksum"),
            length("text").alias("n_chars"),
            "identity",
        )
    )
    merged = merge_runs(
        entries, entries.selectExpr("ifnull(max(run), 0) + 1").first()[0], fan_in
    )
    groups = stage(
        skew_join(entries, merged, _DEDUP_KEY).select(
            "identity", "keeper", "group_size", "digest"
        )
    )
    collisions = _find_hash_collisions(groups, texts)
    if collisions.isEmpty():
        return groups

    # Remove rows that match the canonical row's key but not its text, and regroup them recursively.
    collision_counts = (
        groups.join(collisions, "identity", "left_semi").groupBy("keeper").count()
    )
    verified = skew_join(
        groups.join(collisions, "identity", "left_anti"),
        collision_counts,
        ["keeper"],
        "left",
    )
    verified = verified.withColumn(
        "group_size", expr("group_size - ifnull(count, 0)")
    ).drop("count")
    return verified.unionByName(
        _build_verified_groups(
            texts.join(collisions, "identity", "left_semi"), fan_in, digest
        )
    )


def _find_hash_collisions(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the identities of rows whose text differs from their group's canonical text."""
    duplicate_groups = groups.filter("group_size > 1").select("identity", "keeper")
    candidates, _ = BitmapFilter.of(duplicate_groups, "identity").split(texts)
    members = skew_join(candidates, duplicate_groups.distinct(), ["identity"])
    members = stage(
        members.select("identity", "keeper", _remove_whitespace("text").alias("bare"))
    )
    canonical_texts = (
        members.filter("identity = keeper")
        .selectExpr("keeper", "bare AS kept_text")
        .distinct()
    )
    duplicates = skew_join(
        members.filter("identity != keeper"), canonical_texts, ["keeper"]
    )
    return stage(duplicates.filter("bare != kept_text").select("identity"))


def _remove_whitespace(column: str) -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char), lit("")), WHITE_SPACE, col(column)
    )
