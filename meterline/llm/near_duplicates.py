"""Group near-duplicate documents using bottom-k MinHash sketches with a single hash function.

1. Deduplicate documents with identical shingle sets.
2. Build an inverted index of sketch values and apply prefix filtering. Similar sketches differ in
   few values, so they share at least one of their rarest values. Using only those posting lists
   avoids generating candidates from documents that merely contain the same boilerplate.
3. Merge posting lists with the same minimum document id into a candidate bucket (`neighbourhood`).
   Compare each bucket in bounded blocks, filtering by sketch overlap, then by the union-sketch
   estimate, then by exact Jaccard similarity.
4. If a multi-block bucket still has several components, compare the blocks outside its largest
   component with all other blocks. Buckets are never truncated, and candidate pairs are never
   materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import (
    ColumnBatch,
    map_groups,
    per_text,
    store,
    encode_text,
    with_struct_fields,
)
from meterline.llm.sketches import (
    JaccardThreshold,
    find_spanning_edges,
    iter_shingle_sets,
)
from meterline.operators.graphs import connected_components
from meterline.sources.folders import scratch_scope

# When sizing blocks, this many shingles count as one additional row.
_SHINGLES_PER_ROW = 1024


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 128,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Every edge is verified on the full sets of 64-bit
    shingle hashes, and the false negative probability per edge is below 1e-9. `block_rows` does
    not affect the result.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in the
    connected component) and `kept` (whether `doc_id` equals `component_id`). Other input columns
    are ignored.

    Null or empty texts have no shingles and are never matched. Rows with a null id are never
    matched and are always kept. Duplicate rows get identical results. Rows with the same id but
    different texts are compared individually, and the shared id may merge their components. Empty
    input produces an empty result. Texts are never truncated.
    """
    jaccard = JaccardThreshold(threshold, sketch_size)
    texts = docs.select(F.col("doc_id").cast("bigint"), encode_text())
    with scratch_scope() as scratch:
        sketches = store(
            with_struct_fields(texts, _compute_sketch(shingle_words, sketch_size)).drop(
                "text"
            )
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        distinct_sketches = store(
            sketches.where(is_eligible)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
        )
        buckets = _build_candidate_buckets(distinct_sketches, jaccard, block_rows)
        candidate_texts = texts.join(
            buckets, F.col("doc_id") == F.col("node"), "left_semi"
        ).distinct()
        shingle_sets = store(
            candidate_texts.select(
                F.col("doc_id").alias("node"), _compute_shingle_set(shingle_words)
            )
        )
        components = connected_components(
            _find_similarity_edges(
                _assign_initial_blocks(buckets), shingle_sets, jaccard
            )
        )
        block_pairs = store(_pair_remaining_blocks(buckets, components, block_rows))
        if not block_pairs.isEmpty():
            edges = _find_similarity_edges(block_pairs, shingle_sets, jaccard)
            components = _relabel_components(components, connected_components(edges))
        labels = distinct_sketches.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        component_id = F.when(is_eligible, F.col("component")).otherwise(
            F.col("doc_id")
        )
        result = sketches.join(labels, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return scratch.keep(store(result))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the original rows kept by `group_near_duplicates`, deduplicated by non-null id."""
    groups = group_near_duplicates(docs, threshold, shingle_words)
    duplicate_ids = store(
        groups.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .where(~F.col("kept") | (F.col("copies") > 1))
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    deduplicated = keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.where("kept").isEmpty():
        duplicates_by_id = keyed_docs.join(
            duplicate_ids.where("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            duplicates_by_id.agg(F.min_by("doc", encode_text(F.col("doc.text"))))
        )
    return deduplicated.select("doc.*")


def _compute_sketch(shingle_words: int, sketch_size: int) -> Column:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            shingle_sets = list(
                iter_shingle_sets(batch["text"].to_pylist(), shingle_words)
            )
            yield {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "sketch": [shingles[:sketch_size] for shingles in shingle_sets],
            }

    schema = "n_shingles bigint, digest binary, sketch array<bigint>"
    return per_text(process_batches, schema, F.col("text"))


def _compute_shingle_set(shingle_words: int) -> Column:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["text"].to_pylist(), shingle_words)
            yield {"shingles": [shingles.tobytes() for shingles in shingle_sets]}

    return per_text(process_batches, "shingles binary", F.col("text"))[
        "shingles"
    ].alias("shingles")


def _build_candidate_buckets(
    sketches: DataFrame, jaccard: JaccardThreshold, block_rows: int
) -> DataFrame:
    """Return one row per `node` and `neighbourhood`, with the node weight and bucket block count."""
    postings = sketches.select("node", "n_shingles", F.explode("sketch").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("size"), F.min("node").alias("least")
    )
    buckets_by_frequency = F.sort_array(
        F.collect_list(F.struct("size", "value", "least"))
    )["least"]
    # The threshold limits how many shingles a set can have that a similar set lacks, which
    # bounds the slack.
    num_shingles = F.col("n_shingles")
    distance_numerator = jaccard.denominator - jaccard.numerator
    slack = F.least(
        F.lit(jaccard.slack),
        F.floor(num_shingles * distance_numerator / jaccard.numerator),
    )
    num_unshared = F.least(num_shingles, F.lit(jaccard.sketch_size)) - F.size("shared")
    prefix_buckets = F.slice(
        "shared", 1, F.greatest(slack + 1 - num_unshared, F.lit(0)).cast("int")
    )
    buckets = store(
        postings.join(store(posting_stats.where("size > 1")), "value")
        .groupBy("node", "n_shingles")
        .agg(buckets_by_frequency.alias("shared"))
        .select(
            "node",
            (num_shingles + _SHINGLES_PER_ROW).alias("weight"),
            F.explode(F.array_distinct(prefix_buckets)).alias("neighbourhood"),
        )
    )
    bucket_sizes = buckets.groupBy("neighbourhood").agg(
        F.count("*").alias("size"),
        _count_blocks(F.sum("weight"), block_rows).alias("blocks"),
    )
    return store(
        buckets.join(
            store(bucket_sizes.where("size > 1").drop("size")), "neighbourhood"
        )
    )


def _count_blocks(weight: Column, block_rows: int) -> Column:
    return F.ceil(weight / (block_rows * _SHINGLES_PER_ROW))


def _assign_initial_blocks(buckets: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks.

    Multi-block buckets are partitioned twice with different salts so that components can merge
    across blocks.
    """
    salts = F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int"))
    return buckets.withColumn("row", F.explode(salts)).select(
        "neighbourhood",
        "row",
        F.pmod(F.xxhash64("node", "row"), "blocks").alias("column"),
        "node",
        F.col("node").alias("group"),
    )


def _pair_remaining_blocks(
    buckets: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """In multi-block buckets, pair each block outside the largest component with all the others."""
    labelled_nodes = store(
        buckets.where("blocks > 1")
        .join(components, "node", "left")
        .select(
            "neighbourhood",
            "node",
            "weight",
            F.coalesce("component", "node").alias("group"),
        )
    )
    block_counts = store(
        labelled_nodes.groupBy("neighbourhood", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("neighbourhood")
        .agg(
            F.max_by("group", "weight").alias("largest"),
            _count_blocks(F.max("weight"), block_rows).alias("main"),
            _count_blocks(F.sum("weight") - F.max("weight"), block_rows).alias(
                "lesser"
            ),
        )
        .where("lesser > 0")
    )
    other_blocks = F.col("lesser")
    main_blocks = F.col("main")
    node_hash = F.xxhash64("node")
    in_largest = F.col("group") == F.col("largest")
    block_id = F.when(
        in_largest, other_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        labelled_nodes.join(block_counts, "neighbourhood")
        .withColumn("partner", F.explode(F.array_remove(paired_block_ids, block_id)))
        .select(
            "neighbourhood",
            F.least(block_id, "partner").alias("row"),
            F.greatest(block_id, "partner").alias("column"),
            "node",
            "group",
        )
    )


def _find_similarity_edges(
    blocks: DataFrame, shingle_sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    def find_block_edges(block: Iterator[dict]) -> Iterator[tuple[int, int]]:
        rows = [
            (row["group"], np.frombuffer(row["shingles"], np.int64)) for row in block
        ]
        return find_spanning_edges(*zip(*rows), jaccard)

    group_keys = ["neighbourhood", "row", "column"]
    return store(
        map_groups(
            blocks.join(shingle_sets, "node"),
            group_keys,
            find_block_edges,
            "a bigint, b bigint",
        )
    )


def _relabel_components(
    components: DataFrame, merged_components: DataFrame
) -> DataFrame:
    """Apply the labels in `merged_components` to `components` and append its rows."""
    label_mapping = merged_components.toDF("component", "merged")
    relabelled = components.join(label_mapping, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return store(relabelled.union(merged_components))
