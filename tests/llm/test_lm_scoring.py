import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import lm_scoring
from meterline.llm.jobs import language_model_scores
from meterline.llm.lm_scoring import score_documents
from tests.llm.corpus import documents, lower, random_words, spaced_words, stored


def tokenize(text):
    return [*spaced_words(lower(text)), None]


def bit_contexts(text, depth):
    """Yield (tree key, context, bit) for each bit. The tree key is its byte's preceding bits."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in tokenize(text)[:-1]).encode()
        + b"\xff"
    )
    for byte_idx in range(depth, len(data)):
        bits = f"{data[byte_idx]:08b}"
        for bit_idx in range(8):
            yield bits[:bit_idx], data[byte_idx - depth : byte_idx][::-1], int(
                bits[bit_idx]
            )


class ReferenceContextTrees:
    """Sequential context tree weighting (CTW), as published.

    Each bit updates the estimated and weighted probabilities along its context path.
    """

    def __init__(self):
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def log_probability(self, tree_key, context, bit, learn):
        delta = None
        for depth in range(len(context), -1, -1):
            counts, log_kt, log_children, log_weighted = self.nodes[
                tree_key, context[:depth]
            ]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            updated = log_kt
            if delta is not None:
                log_children += delta
                updated = max(log_kt, log_children) + math.log(
                    (1 + math.exp(-abs(log_kt - log_children))) / 2
                )
            delta = updated - log_weighted
            if learn:
                counts = counts[0] + 1 - bit, counts[1] + bit
                self.nodes[tree_key, context[:depth]] = (
                    counts,
                    log_kt,
                    log_children,
                    updated,
                )
        return delta


def train_word_model(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(log_prob, rel=1e-10),
        )

    return score


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(4, 60), (3, 0), (2, 10**6)])
def test_matches_sequential_ctw_with_edge_case_rows(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(lm_scoring, "_TALLY_KEYS", 100)
    rng = random.Random(8)
    texts = {
        n: rng.choice([" ", "\n ", "É\t"]).join(random_words(rng, n, 150)).upper()
        for n in range(40)
    }
    texts |= {None: "no id", 100: None, 101: " ", 102: "unseen 😀 \x00 words"}
    docs = [*texts.items(), (7, texts[7]), (9, texts[9])]
    training_texts = [text for n, text in docs if n is not None and n % 3]
    trees = ReferenceContextTrees()
    score_unigrams = train_word_model(training_texts)
    for text in training_texts:
        for bit_context in bit_contexts(text, depth):
            trees.log_probability(*bit_context, learn=True)
    is_training = F.col("doc_id") % 3 != 0
    rows = score_documents(
        documents(spark, docs), is_training, depth, broadcast_keys
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(n for n, _ in docs)
    for row in rows:
        bits = list(bit_contexts(texts[row.doc_id], depth))
        expected = sum(
            trees.log_probability(*bit_context, learn=False) for bit_context in bits
        )
        assert row.held_out == (row.doc_id is None or row.doc_id % 3 == 0)
        assert row[2:6] == score_unigrams(texts[row.doc_id])
        assert row.score == pytest.approx(expected / math.log(10), rel=1e-8)
        assert row.bits_per_byte == pytest.approx(
            -8 * expected / math.log(2) / len(bits)
        )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    [row] = score_documents(
        documents(spark, [(1, "long " * 500_000)]), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.n_bytes) == (
        500_001,
        0,
        0,
        2_500_001,
    )
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_job_returns_exact_counts_and_compresses_held_out_text(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(medium_dir, "documents")}
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    score_unigrams = train_word_model(
        text for n, text in texts.items() if n not in held_out_ids
    )
    rows = language_model_scores(spark, medium_dir).collect()
    assert sorted(row[:6] for row in rows) == [
        (n, n in held_out_ids, *score_unigrams(texts[n])) for n in texts
    ]
    bits_per_byte = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 2.6
