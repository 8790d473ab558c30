import random
from collections import Counter

import pytest

from meterline.llm import witnesses
from meterline.llm.jobs import repeated_passages
from meterline.llm.substrings import ShardingConfig, remove_repeated_spans
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    random_words,
    spaced_words,
    ngrams,
)


def brute_force_deduplicate(docs, width):
    window_counts = Counter(
        window for _, text in docs for window in ngrams(spaced_words(text), width)
    )
    for doc_id, text in docs:
        words = spaced_words(text)
        starts = [
            start
            for start, window in enumerate(ngrams(words, width))
            if window_counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(7, 5, 2, 3), ShardingConfig(4, 9, 0, 2)],
)
def test_matches_brute_force_across_sharding_configs(spark, monkeypatch, sharding):
    monkeypatch.setattr(witnesses, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(witnesses, "_FOLD_AFTER", 500)
    rng = random.Random(2)
    shared = random_words(rng, 30)
    repeated = random_words(rng, 6)
    texts = [random_words(rng, rng.randrange(60), 5) for _ in range(80)]
    texts += [
        random_words(rng, n) + shared[n % 7 : 30 - n % 5] + random_words(rng, 3)
        for n in range(60)
    ]
    texts += [
        ["a"] * 6,
        ["b"] * 7,
        repeated + random_words(rng, 40_000) + repeated,
        shared[:5],
        shared[:5],
    ]
    docs = [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in enumerate(texts)
    ]
    docs += [docs[3]] * 4 + [
        (4, "A A A A A A"),
        (None, " ".join(shared)),
        (900, None),
        (901, ""),
    ]
    rows = remove_repeated_spans(documents(spark, docs), 6, sharding).collect()
    assert sorted_tuples(
        (row.doc_id, row.n_words, row.n_removed, spaced_words(row.clean_text))
        for row in rows
    ) == sorted_tuples(brute_force_deduplicate(docs, 6))
    assert all(row.clean_text == row.text for row in rows if not row.n_removed)
    assert {(row.key, row.found) for row in rows} == {("extra", "extra")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_repeated_passages_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        repeated_passages(spark, medium_dir), medium_dir, "repeated_passages"
    )
