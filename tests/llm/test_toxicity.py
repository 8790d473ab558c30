"""Tests for toxicity classification. The toxic words in the small corpora are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterline.llm.chains import (
    SparseFeatures,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from meterline.llm.inputs import read_corpus_table
from meterline.llm.jobs import CATEGORIES, REJECT_CATEGORIES, toxicity_scores
from meterline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, sorted_tuples, random_words, stored, table


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), insult=pa.int32(), threat=pa.int32())


def test_held_out_accuracy(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_toxicity_model(docs_df, labels_df.where(~is_held_out), CATEGORIES)
    scored_df = score_toxicity(
        docs_df.join(labels_df.where(is_held_out), "doc_id"), model, REJECT_CATEGORIES
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.01


def test_out_of_fold_predictions_have_no_label_leakage():
    row_ids = np.arange(200)
    features = SparseFeatures(200, row_ids, row_ids % 2)
    labels = (row_ids % 2).astype(float)
    folds = row_ids % 3
    empty_chain_features = np.empty((200, 0))
    before = predict_out_of_fold(features, empty_chain_features, labels, folds)
    after = predict_out_of_fold(
        features, empty_chain_features, np.where(folds == 0, 1 - labels, labels), folds
    )
    assert np.array_equal(before[folds == 0], after[folds == 0])
    assert not np.allclose(before[folds == 1], after[folds == 1])


def test_classifier_chain_improves_accuracy_for_sparsely_labeled_category():
    row_ids = np.arange(2000)
    features = SparseFeatures(2000, row_ids, row_ids % 40)
    full_labels = (row_ids % 40 < 10).astype(float)
    partial_labels = np.where(row_ids < 80, full_labels, np.nan)

    def compute_accuracy(*labels):
        chain = fit_chain(features, np.column_stack(labels), row_ids % 3)
        probabilities = predict_chain(
            chain, [model.dense_weights() for model in chain], features
        )
        return np.mean((probabilities[:, -1] > 0.5) == full_labels)

    assert (
        compute_accuracy(partial_labels) < 0.8
        and compute_accuracy(full_labels, partial_labels) == 1
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = random.Random(12)
    suffixes = ["grobnik", "zarnak", "", "", "", ""]
    docs = [
        (n, " ".join([*random_words(rng, 20, 300), suffixes[n % 6]]))
        for n in range(300)
    ]
    labels = [
        (n, int(n % 6 == 0), int(n % 6 == 1) if n % 5 else None) for n in range(300)
    ]
    docs += [docs[0], (None, "grobnik"), (400, None)]
    labels += [(0, 0, 0), (None, 1, 1), (400, 0, 0), (999, 1, 1)]
    categories = ["insult", "threat"]
    model = train_toxicity_model(
        documents(spark, docs), make_labels_df(spark, labels), categories
    )
    long_text = " ".join(random_words(rng, 300_000, 300))
    clean_docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "w1 w2"),
        (4, "w3"),
        (4, "w3"),
    ]
    unseen_df = documents(
        spark, [*clean_docs, (5, f"{long_text} GROBNIK!"), (6, "zarnaks")]
    )
    filtered_df = drop_toxic(unseen_df, model, categories)
    assert filtered_df.columns == unseen_df.columns
    assert sorted_tuples(row[:2] for row in filtered_df.collect()) == sorted_tuples(
        clean_docs
    )
    assert drop_toxic(documents(spark, []), model, categories).collect() == []


def test_empty_training_sample_rejects_no_documents(spark):
    docs_df = documents(spark, [(1, "grobnik")])
    for labels, max_features in (([], 100), ([(1, 1, 1)], 2)):
        model = train_toxicity_model(
            docs_df,
            make_labels_df(spark, labels),
            ["insult"],
            max_features=max_features,
        )
        [row] = score_toxicity(docs_df, model, ["insult"]).collect()
        assert (row.insult_probability, row.rejected) == (0.5, False)


def test_toxicity_job_scores_every_document(spark, medium_dir):
    predictions = dict(
        toxicity_scores(spark, medium_dir).select("doc_id", "toxic").collect()
    )
    labels = stored(medium_dir, "labels")
    assert len(predictions) == len(stored(medium_dir, "documents"))
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) >= 0.97
    )
