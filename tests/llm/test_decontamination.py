import math
import random
import re

import pyarrow as pa
import pytest

from meterline.llm.decontamination import decontaminate, remove_contamination
from meterline.llm.jobs import benchmark_overlap
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    lower,
    random_words,
    table,
    ngrams,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_decontaminate(text, items, min_words, coverage):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(
            min_words, math.ceil(coverage * len(split_words(item_text)))
        ):
            item_ngrams = set(ngrams(split_words(item_text), ngram_size))
            for start, ngram in enumerate(ngrams(words, ngram_size)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        clean_words,
    )


@pytest.mark.parametrize(("coverage", "shard_bytes"), [(1.0, 2**20), (0.6, 400)])
def test_matches_brute_force_with_edge_case_rows(spark, coverage, shard_bytes):
    rng = random.Random(1)
    items = [
        (n, " ".join(random_words(rng, rng.randrange(3, 16), 4))) for n in range(25)
    ]
    items += [
        items[0],
        (3, "Solo"),
        (None, "no id"),
        (40, None),
        (41, " .. "),
        (42, "É"),
    ]
    docs = [
        (n, ", ".join(random_words(rng, rng.randrange(40), 5)).upper())
        for n in range(150)
    ]
    docs += [docs[5], (None, "SOLO, no-id É é"), (200, None), (201, "")]
    docs += [(202, " ".join(random_words(rng, 30_000, 6)))]
    result_df = decontaminate(
        documents(spark, docs), benchmark(spark, items), 6, coverage, shard_bytes
    )
    rows = result_df.collect()
    assert sorted_tuples(
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, split_words(row.clean_text))
        for row in rows
    ) == sorted_tuples(
        (n, *brute_force_decontaminate(text, items, 6, coverage)) for n, text in docs
    )
    assert all(row.clean_text == row.text for row in rows if not row.n_hit)
    assert {(row.earlier, row.digest, row["a.b"]) for row in rows} == {("extra",) * 3}


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    item, filler = "a b c d e f g h i j", "x " * 10
    rows = [
        (1, f"{filler}{item}!", 40),
        (2, f"x {item}", 21),
        (3, item[:-2], -1),
        (4, None, None),
    ]
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
    )
    cleaned_df = remove_contamination(docs_df, benchmark(spark, [(0, item)]))
    assert cleaned_df.columns == docs_df.columns
    assert sorted_tuples(cleaned_df.collect()) == [(1, f"{filler}!", 21), *rows[2:]]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    [row] = decontaminate(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        benchmark_overlap(spark, small_dir), small_dir, "benchmark_overlap"
    )
