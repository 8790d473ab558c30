"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import random_words, stored, with_conflicting_columns

TABLES = ("documents", "labels", "benchmark")


def test_each_stage_affects_only_targeted_documents(spark, medium_dir, tmp_path):
    rng = random.Random(13)
    clean, duplicate, item_prefix, secret_prefix = (
        " ".join(random_words(rng, 200)) for _ in range(4)
    )
    benchmark_item = stored(medium_dir, "benchmark")[0]["text"]
    texts = {
        1: clean,
        2: "you stupid idiot, worthless pathetic loser",
        3: duplicate,
        4: duplicate,
        5: f"{duplicate} and more",
        6: f"{item_prefix} {benchmark_item}",
        7: benchmark_item,
        8: f"{secret_prefix} password: made-up-1234",
        9: None,
        10: "",
    }
    schema = pq.read_schema(f"{medium_dir}/documents.parquet")
    rows = [{"doc_id": n, "text": text} for n, text in [*texts.items(), (1, clean)]]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, medium_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    assert {
        name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()
    } == {
        "toxicity": [1, 1, 3, 4, 5, 6, 7, 8, 9, 10],
        "near_dedup": [1, 3, 6, 7, 8, 9, 10],
        "decontamination": [1, 3, 6, 8, 9, 10],
        "secret_scan": [1, 3, 6, 8, 9, 10],
        "packing": [1, 3, 6, 8, 9, 10],
    }
    final_texts = [row.text for row in stage_outputs["secret_scan"]]
    assert final_texts == [
        clean,
        duplicate,
        f"{item_prefix} .",
        f"{secret_prefix} [REDACTED]",
        None,
        "",
    ]
    n_tokens = sum(row.length for row in stage_outputs["packing"])
    assert {row.sequence_id for row in stage_outputs["packing"]} == set(
        range(math.ceil(n_tokens / 4096))
    )


def test_full_pipeline_packs_most_documents_with_token_ids(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert (
        0.6
        < len({row.doc_id for row in pieces}) / len(stored(small_dir, "documents"))
        < 1
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in pieces
    )


def test_handles_empty_tables(spark, small_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
