"""Pipeline that turns stored documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns. Null and empty texts pass through all
stages and are packed as a single EOS token id, duplicate rows are reduced to one, and an empty
input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontamination import remove_contamination
from meterline.llm.frames import store
from meterline.llm.inputs import read_corpus_table, vocabulary_path
from meterline.llm.jobs import (
    PACKING_TOKENIZER_FILE,
    REJECT_CATEGORIES,
    SECRET_RANKS_FILE,
    train_corpus_toxicity_model,
)
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.packing import pack_pieces
from meterline.llm.secret_scan import redact_secrets
from meterline.llm.tokenizing import tokenize_and_split
from meterline.llm.toxicity import drop_toxic
from meterline.sources.folders import release, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the stored labels."""
    return drop_toxic(
        docs, train_corpus_toxicity_model(spark, sf_dir), REJECT_CATEGORIES
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder."""
    return redact_secrets(docs, vocabulary_path(SECRET_RANKS_FILE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(
        tokenize_and_split(docs, vocabulary_path(PACKING_TOKENIZER_FILE))
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_df = None
    for _, stage in STAGES:
        with scratch_scope() as scratch:
            docs = scratch.keep(store(stage(spark, docs, sf_dir)))
        if previous_df:
            release(previous_df)
        previous_df = docs
    return docs
