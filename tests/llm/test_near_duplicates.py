import random
from collections import Counter, defaultdict

import pytest

from meterline.llm.jobs import near_duplicate_groups
from meterline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    lower,
    random_words,
    spaced_words,
    stored,
    ngrams,
)


def brute_force_near_duplicates(docs, threshold_pct):
    shingles = {}
    inverted_index = defaultdict(list)
    groups = {}
    for doc_id, text in docs:
        words = spaced_words(lower(text))
        shingles[doc_id] = set(ngrams(words, min(5, len(words)))) if words else set()
        groups[doc_id] = {doc_id}
        overlaps = Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= threshold_pct * (
                len(shingles[doc_id]) + len(shingles[other_id]) - overlap
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged_group, merged_group))
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return words


@pytest.mark.parametrize("block_rows", [1024, 12])
def test_matches_brute_force_near_similarity_threshold(spark, block_rows):
    rng, texts = random.Random(9), []
    for size, n_edits in [(30, 1), (110, 1), (150, 2), (900, 8), (8000, 66)]:
        base_words = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base_words, n_edits)
            for _ in range(50 if size < 200 else 12)
        ]
    mutated_words, boilerplate = random_words(rng, 100), random_words(rng, 80)
    texts += [
        mutated_words := apply_random_edits(rng, mutated_words, 1) for _ in range(40)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(5, 14)) for _ in range(60)]
    texts += [texts[0]] * 30 + [
        ["a", "b"],
        ["A", "B"],
        ["a", "b", "b"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    rng.shuffle(texts)
    docs = [(n - 100, " ".join(words)) for n, words in enumerate(texts)] + [(999, None)]
    groups_df = group_near_duplicates(
        documents(spark, docs), 0.85, block_rows=block_rows
    )
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(docs, 85)


def test_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{n}" for n in range(24)]
    other_words = [word.replace("w", "v") for word in words]
    # The pairs share 16 and 15 of 20 shingles: exactly at and just below the threshold.
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:20], other_words, other_words[:19])
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[1]),
        (None, texts[0]),
        (None, texts[0]),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*docs, (8, None), (9, "b"), (9, "a")])
    )
    assert deduped_df.columns == documents(spark, []).columns
    assert sorted_tuples(row[:2] for row in deduped_df.collect()) == sorted_tuples(
        [docs[0], docs[2], docs[3], *docs[6:], (8, None), (9, "a")]
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(medium_dir, "documents")]
    assert sorted(
        near_duplicate_groups(spark, medium_dir).collect()
    ) == brute_force_near_duplicates(docs, 85)
