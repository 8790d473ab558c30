"""Pack document pieces into sequences using the minimum bin slack heuristic.

Planning needs only a histogram of piece lengths, which has at most `capacity` entries regardless of
corpus size. The whole corpus is therefore solved as a single bin-packing problem, and each piece is
joined to its slot by its rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.frames import quote_column_names, store, get_unused_column_name

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, lane_rows: int = 2048
) -> DataFrame:
    """Bin-pack pieces into sequences of size `capacity`, adding `sequence_id` and `offset`.

    `pieces` must have `doc_id`, `piece` (the piece number) and `length` columns. Input columns are
    preserved, except that existing `sequence_id` and `offset` columns are replaced. Sequences are
    numbered from 0 and have no gaps. Pieces of equal length are assigned in an order that depends
    only on `doc_id` and `piece`, and duplicate rows each get their own slot. Pieces whose length is
    null or outside [1, `capacity`] get nulls. Empty input produces an empty result. To avoid skew,
    frequent lengths are ranked in salted partitions of about `lane_rows` pieces.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    salt_col, rank_col, base_rank_col, slot_col = (
        get_unused_column_name(pieces, n) for n in ("lane", "rank", "before", "slot")
    )
    length = F.col("length")
    valid_pieces = pieces.where(length.between(1, capacity))
    length_counts = dict(valid_pieces.groupBy("length").count().collect())
    salt_counts = [
        length_counts.get(size, 0) // lane_rows + 1 for size in range(capacity + 1)
    ]
    num_salts = F.get(
        F.from_json(F.lit(str(salt_counts)), "array<bigint>"), length.try_cast("int")
    )
    salted = pieces.withColumn(
        salt_col, F.pmod(F.xxhash64("doc_id", "piece"), num_salts)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    base_ranks = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, preceding_count.alias(base_rank_col))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
    )
    ranked = salted.withColumn(rank_col, local_rank).join(
        base_ranks, ["length", salt_col], "left"
    )
    ranked = ranked.withColumn(rank_col, F.col(rank_col) - 1 + F.col(base_rank_col))

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )
    slot = F.col(slot_col)
    join_condition = (length == slot.length) & F.col(rank_col).between(
        slot.first_rank, slot.end_rank - 1
    )
    assigned = ranked.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition, "left"
    )
    index_in_slot = F.col(rank_col) - slot.first_rank
    output_columns = {
        "sequence_id": slot.first_sequence
        + F.call_function("div", index_in_slot, slot.per_sequence),
        "offset": slot["offset"] + index_in_slot % slot.per_sequence * length,
    }
    return assigned.withColumns(output_columns).select(
        *quote_column_names(pieces.columns), *output_columns
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and their repeat counts for a histogram.

    Each sequence takes the longest remaining piece plus the combination that best fills the
    remaining capacity, as in Fleszar and Hindi, "New heuristics for one-dimensional bin-packing"
    (2002). A pattern is repeated while enough pieces remain. This at least halves the count for one
    of its lengths and leaves that count below `capacity`, which bounds the plan size regardless of
    corpus size.
    """
    length_counts = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        pattern = _solve_subset_sum(length_counts, lengths, capacity)
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                lengths.remove(length)
        yield pattern, repeats


def _solve_subset_sum(
    length_counts: Counter, lengths: list[int], capacity: int
) -> Counter:
    """Solve subset sum with a bitset, trying short pieces last to save them for later sequences."""
    pattern = Counter({lengths[-1]: 1})
    free_capacity = capacity - lengths[-1]
    reachable = 1
    capacity_mask = (2 << free_capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_capacity)]):
        remaining = min(
            length_counts[length] - pattern[length], free_capacity // length
        )
        count = 1
        while remaining:
            count = min(count, remaining)
            steps.append((length, count, reachable))
            reachable |= (reachable << length * count) & capacity_mask
            remaining, count = remaining - count, 2 * count
        if reachable >> free_capacity:
            break
    total = reachable.bit_length() - 1
    for length, count, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            pattern[length] += count
            total -= length * count
    return pattern


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table mapping each length and rank range to its first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            values = (
                length,
                next_rank[length],
                next_rank[length] + repeats * count,
                count,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, values)))
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_FIELDS)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with `doc_ids`, `offsets` and concatenated `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
