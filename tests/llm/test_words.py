"""Test tokenization, hashing and the suffix automaton against pure Python references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.automaton import SuffixAutomaton
from meterline.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    TokenizedTexts,
    merge_spans,
    compute_window_hashes,
)
from tests.llm.corpus import lower, spaced_words, ngrams

PIECES = st.sampled_from([*" \t\n\x0b\x1c\x00\xa0_.aAzÉé7😀", "a" * 8, "a" * 47])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), max_size=5)
SYMBOLS = st.lists(st.integers(0, 2), max_size=14)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_tokens_match_regexes_and_map_one_to_one_to_hashes(texts):
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts
    ]
    cases = (NON_WHITESPACE, False, list(map(spaced_words, texts))), (
        ALPHANUMERIC,
        True,
        alphanumeric,
    )
    for word_bytes, lowercase, expected in cases:
        words = TokenizedTexts([text.encode() for text in texts], word_bytes, lowercase)
        tokens = [
            words.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert tokens == sum(expected, []) and words.counts.tolist() == list(
            map(len, expected)
        )
        hashes = words.hashes().tolist()
        assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@no_deadline
@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 36))
def test_windows_map_one_to_one_to_hashes(words, width):
    word_hashes = TokenizedTexts(
        [" ".join(words).encode()], NON_WHITESPACE, False
    ).hashes()
    window_hashes = compute_window_hashes(word_hashes, width).tolist()
    windows = ngrams(words, width)
    assert len(window_hashes) == len(windows)
    assert (
        len(set(zip(window_hashes, windows)))
        == len(set(window_hashes))
        == len(set(windows))
    )


@no_deadline
@given(st.lists(SYMBOLS, max_size=4), SYMBOLS)
def test_automaton_reports_longest_matches_and_repeats(sequences, stream):
    def count_occurrences(pattern):
        return sum(
            ngrams(sequence, len(pattern)).count(tuple(pattern))
            for sequence in sequences
        )

    automaton = SuffixAutomaton(sequences)
    for end, match_length, state in automaton.matches(stream, 0):
        suffix_lengths = [
            size
            for size in range(1, end + 1)
            if count_occurrences(stream[end - size : end])
        ]
        assert match_length == max(suffix_lengths, default=0)
        if match_length:
            assert automaton.repeated[state] == (
                count_occurrences(stream[end - match_length : end]) > 1
            )


def test_adjacent_spans_merge_and_removal_preserves_surrounding_separators():
    assert merge_spans([(5, 6), (0, 2), (2, 3), (1, 2)]) == [(0, 3), (5, 6)]
    words = TokenizedTexts([b"x", b"One, two; three four."], ALPHANUMERIC, True)
    assert words.without(1, b"One, two; three four.", [(1, 3)]) == b"One,  four."
    assert np.array_equal(words.text_numbers(), [0, 1, 1, 1, 1])
