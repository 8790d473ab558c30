import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.inputs import vocabulary_path
from meterline.llm.jobs import PACKING_TOKENIZER_FILE, packing_layout
from meterline.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from meterline.llm.tokenizing import tokenize_and_split
from tests.llm.corpus import documents, sorted_tuples, stored, table


def reference_pieces(tokenizer_path, docs, capacity):
    texts = [text or "" for _, text in docs]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = sorted(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 20):
        for _ in range(repeats):
            subsets = (
                subset
                for n in range(len(remaining))
                for subset in combinations(remaining[:-1], n)
            )
            max_fill = max(
                total
                for subset in subsets
                if (total := remaining[-1] + sum(subset)) <= 20
            )
            assert sum(pattern.elements()) == max_fill and pattern[remaining[-1]]
            for length in pattern.elements():
                remaining.remove(length)
    assert not remaining


def test_plan_size_is_bounded_for_large_corpus():
    length_counts = {length: 10**9 // length + length for length in range(1, 513)}
    plan = list(plan_sequences(length_counts, 512))
    lower_bound = sum(length * count for length, count in length_counts.items()) / 512
    assert (
        len(plan) < 3000 and sum(repeats for _, repeats in plan) < 1.0001 * lower_bound
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_on_edge_case_texts(spark, name):
    rng = random.Random(6)
    path = vocabulary_path(name)
    fragments = [
        *" \n\t.,'sİΣé\u0301\u0338\xa0\u2028\x1c\x00<»中7😀",
        "J\u030c",
        "word",
        "<|endoftext|>",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(1500)
    ]
    docs += [docs[7], (None, "no id"), (2000, None), (2001, ""), (2002, "a " * 15)]
    docs += [(2003, "a " * 16), (2004, "Very long, truly. " * 5000)]
    pieces_df = tokenize_and_split(documents(spark, docs), path, capacity=16)
    assert sorted_tuples(pieces_df.collect()) == sorted_tuples(
        reference_pieces(path, docs, 16)
    )


def test_handles_blank_texts_and_empty_tables(spark):
    path = vocabulary_path(PACKING_TOKENIZER_FILE)
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, [(1, None), (2, " ")]), path)
    )
    assert assemble_sequences(packed_df).collect() == [
        (0, [1, 2], [0, 1], b"\1\0\0\0" * 2)
    ]
    assert pack_pieces(tokenize_and_split(documents(spark, []), path)).collect() == []


def test_packs_skewed_lengths_and_leaves_invalid_lengths_unassigned(spark):
    rng = random.Random(7)
    rows = [
        (n % 900, 0, rng.choice([3, rng.randint(1, 32)]), "extra", "extra")
        for n in range(999)
    ]
    invalid_rows = [(None, 0, length, "extra", "extra") for length in (None, 0, -1, 33)]
    types = dict.fromkeys(["doc_id", "piece", "length"], pa.int64())
    pieces_df = table(
        spark, rows + invalid_rows, **types, rank=pa.string(), offset=pa.string()
    )
    packed_rows = pack_pieces(pieces_df, capacity=32, lane_rows=20).collect()
    assert sorted_tuples(row[:4] for row in packed_rows) == sorted_tuples(
        r[:4] for r in rows + invalid_rows
    )
    assert all((row.sequence_id is None) == (row.doc_id is None) for row in packed_rows)
    assigned_rows = [row for row in packed_rows if row.doc_id is not None]
    plan = plan_sequences(Counter(row[2] for row in rows), 32)
    assert count_gapless_sequences(assigned_rows, 32) == sum(
        repeats for _, repeats in plan
    )


def test_job_uses_minimum_number_of_sequences(spark, medium_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(medium_dir, "documents")]
    pieces = list(reference_pieces(vocabulary_path(PACKING_TOKENIZER_FILE), docs, 4096))
    rows = packing_layout(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert count_gapless_sequences(rows, 4096) == math.ceil(
        sum(p[3] for p in pieces) / 4096
    )
