"""Score documents for toxicity with a classifier chain over their words and word stems."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.chains import (
    FEATURE_BITS,
    SparseFeatures,
    CategoryClassifier,
    fit_chain,
    predict_chain,
)
from meterline.llm.frames import (
    ColumnBatch,
    map_batches,
    per_text,
    quote_column_names,
    store,
    encode_text,
    with_struct_fields,
)
from meterline.llm.words import ALPHANUMERIC, TokenizedTexts
from meterline.sources.folders import scratch_scope

# Stems let the model generalize across different forms of a word.
_STEM_LENGTHS = (4, 5, 6, 7)
# A term is recurring if it appears at least twice and makes up at least this fraction of the words.
_RECURRING_SHARE = 0.005
_TERM_BITS = FEATURE_BITS - 1


@dataclass(frozen=True)
class ToxicityModel:
    """One linear model per category, in chain order. Each has at most 2,048 weights."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_rows: int = 16_000,
    max_features: int = 12_000_000,
) -> ToxicityModel:
    """Fit a classifier chain on labeled `docs`. `labels` has `doc_id` and a 0 or 1 per category.

    Documents are sampled by a hash of the id. The sample has at most `max_rows` whole documents
    and at most `max_features` features in total. Training runs in a single task.

    A null label is unknown, and the row still trains the other categories. Duplicate labels for an
    id resolve to the maximum, and identical texts are deduplicated. Rows with a null id are
    ignored, and a null text counts as empty. A category with no labels always predicts 0.5.
    """
    label_vector = F.array(
        *(F.max(F.col(name).cast("double")) for name in quote_column_names(categories))
    )
    sample_df = (
        labels.groupBy("doc_id")
        .agg(label_vector.alias("labels"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    features_df = with_struct_fields(
        texts_df, per_text(_pack_features, "features binary", encode_text())
    )
    example = F.min(F.struct("lot", "labels", "features")).alias("example")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        features, targets, id_hashes = _unpack_training_data(batches, len(categories))
        classifiers = fit_chain(features, targets, id_hashes % num_folds)
        yield {
            "links": [pickle.dumps([vars(classifier) for classifier in classifiers])]
        }

    with scratch_scope():
        examples_df = store(
            features_df.groupBy(F.xxhash64("text")).agg(example).select("example.*")
        )
        feature_counts = examples_df.groupBy("lot").agg(
            F.sum(F.octet_length("features") / 4).alias("size")
        )
        feature_counts = feature_counts.toPandas().sort_values("lot")
        excluded_hashes = feature_counts.lot[
            feature_counts["size"].cumsum() > max_features
        ].tolist()
        train_df = (
            examples_df.where(F.col("lot") < excluded_hashes[0])
            if excluded_hashes
            else examples_df
        )
        model_rows = map_batches(train_df.coalesce(1), fit, "links binary").collect()
    # An empty sample may not launch any task, so fall back to fitting on the driver.
    [pickled_chain] = model_rows[0] if model_rows else next(fit(iter(())))["links"]
    return ToxicityModel(
        tuple(categories),
        tuple(CategoryClassifier(**params) for params in pickle.loads(pickled_chain)),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Score the full `text` of each row, without a shuffle.

    Returns every input row with `<category>_probability` for each category and `rejected`,
    overwriting any columns of those names. A row is rejected if its probability is strictly
    greater than `threshold` for any of the `reject_categories`.

    A null text counts as empty, and a text without words is never rejected. Duplicate rows are each
    scored, no other column is read, and empty input gives an empty result.
    """
    probability_cols = [f"{category}_probability" for category in model.categories]
    reject_indices = [
        model.categories.index(category) for category in reject_categories
    ]

    def score_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        dense_weights = [classifier.dense_weights() for classifier in model.links]
        term_mask = np.zeros(2**_TERM_BITS, bool)
        term_mask[
            np.concatenate([classifier.columns for classifier in model.links]) // 2
        ] = True
        for chunk in chunks:
            words = TokenizedTexts(chunk["text"].to_pylist(), ALPHANUMERIC, lower=True)
            probabilities = predict_chain(
                model.links, dense_weights, _extract_features(words, term_mask)
            )
            rejected = (probabilities[:, reject_indices] > threshold).any(axis=1) & (
                words.counts > 0
            )
            yield {**dict(zip(probability_cols, probabilities.T)), "rejected": rejected}

    schema = ", ".join(
        [
            *(f"{name} double" for name in quote_column_names(probability_cols)),
            "rejected boolean",
        ]
    )
    return with_struct_fields(docs, per_text(score_chunks, schema, encode_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_categories: Sequence[str]
) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, leaving the rest unchanged."""
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("doc"), "text"), model, reject_categories
    )
    return scored_df.where(~F.col("rejected")).select("doc.*")


def _extract_features(
    words: TokenizedTexts, term_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Extract hashed features for each text, optionally limited to the terms in `term_mask`.

    Terms are words, stems and a log-scale length bucket. Each term has an even feature index for
    presence and the next odd index for recurrence.
    """
    text_indices = words.text_numbers()
    bits = _TERM_BITS
    term_groups = [
        (np.arange(len(words.counts)), np.log2(words.counts + 1).astype(np.int64))
    ]
    for hashes in (words.hashes(), *map(words.stems, _STEM_LENGTHS)):
        term_groups.append(
            (text_indices, (hashes >> np.uint64(64 - bits)).view(np.int64))
        )
    flat_indices = []
    for rows, terms in term_groups:
        selected = (
            slice(None) if term_mask is None else np.flatnonzero(term_mask[terms])
        )
        flat_indices.append(rows[selected] << bits | terms[selected])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    recurring = flat_indices[
        counts >= np.maximum(2, _RECURRING_SHARE * words.counts)[flat_indices >> bits]
    ]
    flat_indices = np.sort(np.concatenate([2 * flat_indices, 2 * recurring + 1]))
    columns = (flat_indices & 2**FEATURE_BITS - 1).astype(np.int32)
    return SparseFeatures(len(words.counts), flat_indices >> FEATURE_BITS, columns)


def _pack_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in chunks:
        features = _extract_features(
            TokenizedTexts(chunk["text"].to_pylist(), ALPHANUMERIC, lower=True)
        )
        row_offsets = np.searchsorted(features.rows, np.arange(1, features.count))
        yield {
            "features": [
                indices.tobytes() for indices in np.split(features.columns, row_offsets)
            ]
        }


def _unpack_training_data(
    batches: Iterator[pa.RecordBatch], num_categories: int
) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    examples = [row for batch in batches for row in batch.to_pylist()]
    examples.sort(key=itemgetter("lot", "features"))
    packed, labels, id_hashes = (
        [row[name] for row in examples] for name in ("features", "labels", "lot")
    )
    rows = np.repeat(
        np.arange(len(packed), dtype=np.int32), [len(buffer) // 4 for buffer in packed]
    )
    features = SparseFeatures(
        len(packed), rows, np.frombuffer(b"".join(packed), np.int32)
    )
    targets = np.array(labels, float).reshape(-1, num_categories)
    return features, np.clip(targets, 0, 1).round(), np.array(id_hashes, np.int64)
