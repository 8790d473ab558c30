"""Test the window Bloom filter against exact set membership. All texts are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.window_filter import WindowBloomFilter
from meterline.llm.words import NON_WHITESPACE, TokenizedTexts
from tests.llm.corpus import random_words, ngrams

TEXTS = st.lists(st.lists(st.sampled_from("abcd"), max_size=12), max_size=6)


def make_words(texts: list[list[str]]) -> TokenizedTexts:
    return TokenizedTexts(
        [" ".join(text).encode() for text in texts], NON_WHITESPACE, lower=False
    )


def filled(items: list[list[str]], width: int, size: int) -> WindowBloomFilter:
    bloom_filter = WindowBloomFilter(size)
    words = make_words(items)
    bloom_filter.add(words, np.minimum(words.counts, width))
    return bloom_filter


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, TEXTS, st.integers(1, 7))
def test_no_false_negatives_even_when_filter_is_saturated(items, texts, width):
    indexed_windows = {
        window
        for item in items
        if item
        for window in ngrams(item, min(width, len(item)))
    }
    has_overlap = np.array(
        [any(w in ngrams(text, len(w)) for w in indexed_windows) for text in texts],
        bool,
    )
    assert (
        filled(items, width, 2**16).may_share(make_words(texts)).tolist()
        == has_overlap.tolist()
    )
    assert filled(items, width, 0).may_share(make_words(texts))[has_overlap].all()


def test_false_positive_rate_is_low_when_filter_is_sized_to_input():
    rng = random.Random(3)
    items = [random_words(rng, 40, 1000) for _ in range(500)]
    clean_texts = [random_words(rng, 1000, 1000) for _ in range(200)]
    bloom_filter = filled(items, 10, sum(len(" ".join(item)) for item in items))
    assert bloom_filter.may_share(make_words(clean_texts)).mean() <= 0.01
    assert bloom_filter.may_share(
        make_words([text + item[7:17] for text, item in zip(clean_texts, items)])
    ).all()
