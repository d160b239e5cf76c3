import random

import pyarrow as pa

import corpus_pipeline
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    table,
)


def write_tables(spark, folder, rows, benchmark_texts):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(
        spark, enumerate(benchmark_texts), item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{folder}/benchmark.parquet")
    table(spark, [], doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 3000, 10**6) for _ in range(6)]
    benchmark_text = generate_text(rng, 30, 10**6)
    long_text, other_long_text = (generate_text(rng, 200_000, 10**6) for _ in range(2))
    rows = [
        *enumerate([*clean_texts, long_text]),
        (
            20,
            f"{long_text}. You stupid idiot, I will hurt you.",
        ),  # Synthetic toxic example.
        (21, long_text.replace(" ", "\t")),
        (22, f"{long_text} more"),
        (23, f"{other_long_text} {benchmark_text}"),
        (10, "You stupid idiot, I will hurt you."),  # Synthetic toxic example.
        (11, clean_texts[0].replace(" ", "\t")),
        (12, f"{clean_texts[1]} more"),
        (13, f"{generate_text(rng, 500)} {benchmark_text}"),
        *make_edge_case_documents(),
    ]
    folder = write_tables(spark, tmp_path, rows, [benchmark_text])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = []
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs_df, folder).write.parquet(f"{folder}/{stage_name}")
        output_df = spark.read.parquet(f"{folder}/{stage_name}")
        assert output_df.schema == docs_df.schema
        dropped_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.exceptAll(output_df).collect())
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [
        [10, 20],
        [11, 21, 9000, 9001, 9100],
        [12, 22],
        [13, 23],
    ]

    encoded_df = (
        corpus_pipeline.run(spark, folder)
        .filter("sample = 0 AND round_trips")
        .select("doc_id")
    )
    assert sorted(encoded_df.collect(), key=str) == sorted(
        docs_df.select("doc_id").collect(), key=str
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
