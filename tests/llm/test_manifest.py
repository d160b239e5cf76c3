import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, when

from closebook.llm import manifest
from tests.llm.merkle import digest, reference_leaf_hash, build_reference_manifest
from tests.llm.samples import make_edge_case_documents, sorted_rows, table

# The last two labels sort differently by UTF-8 bytes than by UTF-16 code units.
LABELS = [None, "", "de", "en", "Z", "Ａ", "🙂"]

TREE_CASES = {
    "a lone leaf": ([(1, "en", "a")], 8),
    "lone leaves only": ([(n, label, "a") for n, label in enumerate(LABELS)], 2),
    "one group whose last run has one node": (
        [(n, "en", str(n)) for n in range(65)],
        8,
    ),
    "trees of unequal height": (
        [(-n, LABELS[min((n & -n).bit_length(), 6)], str(n)) for n in range(90)],
        2,
    ),
    "odd rows": (
        [
            *((doc_id, None, text) for doc_id, text in make_edge_case_documents()),
            (5, "en", "long " * 1_000_000),
        ],
        3,
    ),
}


def make_leaves_df(spark, rows):
    docs_df = table(
        spark, rows, doc_id=pa.int64(), lang=pa.string(), text=pa.string()
    ).repartition(3)
    return docs_df.select(
        "doc_id",
        "lang",
        manifest.leaf_digest("doc_id", "lang", col("text")).alias("leaf"),
    )


@pytest.mark.parametrize("name", TREE_CASES)
def test_proofs_match_reference_merkle_tree(spark, like_a_cluster, name):
    rows, fan_out = TREE_CASES[name]
    root, expected = build_reference_manifest(
        [(*row[:2], reference_leaf_hash(*row)) for row in rows], fan_out
    )
    built_manifest = manifest.build_manifest(
        make_leaves_df(spark, rows), "lang", ["doc_id"], fan_out
    )
    result_df = manifest.verify_manifest(built_manifest).withColumn(
        "siblings", manifest.proof_digest("proof")
    )
    assert built_manifest.root == root
    assert sorted_rows(result_df) == sorted_rows(
        (*row, root, root, True, digest(*map("".join, row[-1]))) for row in expected
    )


def test_verification_rejects_tampered_leaves_and_preserves_colliding_columns(spark):
    colliding_exprs = [
        f"'extra' AS {name}"
        for name in "row label low tree height digest up segment block proof".split()
    ]
    leaves_df = make_leaves_df(spark, [(n, "en", "text") for n in range(4)]).selectExpr(
        "*", *colliding_exprs
    )
    tampered_leaf = expr(
        "CASE doc_id WHEN 1 THEN sha2(leaf, 256) WHEN 2 THEN NULL ELSE leaf END"
    )
    result_df = manifest.verify_manifest(
        manifest.build_manifest(leaves_df, "lang", ["doc_id"]), tampered_leaf
    )
    expected = [(n, n in (0, 3), "extra", "extra") for n in range(4)]
    assert sorted_rows(result_df["doc_id", "verified", "row", "low"]) == expected


def test_join_count_is_logarithmic_in_tree_height(spark, monkeypatch):
    jump_calls, original_jump = [], manifest._jump
    monkeypatch.setattr(
        manifest, "_jump", lambda *args: jump_calls.append(1) or original_jump(*args)
    )
    leaves_df = spark.range(512).select(
        "id", lit("one").alias("lang"), manifest.leaf_digest("id").alias("leaf")
    )
    result_df = manifest.verify_manifest(
        manifest.build_manifest(leaves_df, "lang", ["id"], fan_out=2)
    )
    assert result_df.filter("verified AND size(proof) = 9").count() == 512
    assert len(jump_calls) == 4


def test_audit_reports_row_status_against_stored_manifest(spark, tmp_path):
    rows = [(None, "en", None), *((n, "en", "text") for n in (1, 2, 3, 4, 4, 5, 6))]
    built_manifest = manifest.build_manifest(
        make_leaves_df(spark, rows), "lang", ["doc_id"]
    )
    built_manifest.entries.write.parquet(str(tmp_path / "entries"))
    entries_df = spark.read.parquet(str(tmp_path / "entries"))

    # Simulate tampering that also edits the manifest entries to hide duplicated row 5 and modified row 6.
    tampered_rows = [
        rows[0],
        *((n, "en", "text") for n in (1, 4, 5, 5, 7)),
        (2, "en", "Text"),
        (6, "en", "Text"),
    ]
    forged_leaf = when(
        col("doc_id") == 6, reference_leaf_hash(*tampered_rows[-1])
    ).otherwise(col("leaf"))
    entries_df = entries_df.union(entries_df.filter("doc_id = 5")).withColumn(
        "leaf", forged_leaf
    )
    assert sorted_rows(
        manifest.audit(
            manifest.Manifest(built_manifest.root, entries_df),
            make_leaves_df(spark, tampered_rows),
            "doc_id",
        )
    ) == [
        (None, 1, 1, "INTACT"),
        (1, 1, 1, "INTACT"),
        (2, 1, 1, "CHANGED"),
        (3, 1, 0, "MISSING"),
        (4, 2, 1, "MISSING"),
        (5, 1, 2, "ADDED"),
        (6, 0, 1, "FORGED"),
        (7, 0, 1, "ADDED"),
    ]


def test_empty_table_has_no_root(spark):
    built_manifest = manifest.build_manifest(
        make_leaves_df(spark, []), "lang", ["doc_id"]
    )
    assert (
        built_manifest.root is None
        and manifest.verify_manifest(built_manifest).count() == 0
    )
    assert sorted_rows(
        manifest.audit(built_manifest, make_leaves_df(spark, [(1, "en", "")]), "doc_id")
    ) == [(1, 0, 1, "ADDED")]
