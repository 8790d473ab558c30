"""Jobs that run each operator on its full input table with production settings.

Where an operator returns texts, spans or token ids, its job reports their digests, which are
small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.chats import format_chats
from meterline.llm.decontamination import decontaminate
from meterline.llm.inputs import read_corpus_table, vocabulary_path
from meterline.llm.lm_scoring import score_documents
from meterline.llm.near_duplicates import group_near_duplicates
from meterline.llm.neighbour_graph import build_index
from meterline.llm.neighbour_search import search_index
from meterline.llm.packing import pack_pieces
from meterline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from meterline.llm.substrings import remove_repeated_spans
from meterline.llm.tokenizing import tokenize_and_split
from meterline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from meterline.llm.urls import apply_url_rules, create_rule_table

# Label categories in classifier chain order, and those that cause a document to be rejected.
CATEGORIES = ("quality", "toxic")
REJECT_CATEGORIES = ("toxic",)

SECRET_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier chain on the labelled documents in the corpus."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels, CATEGORIES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and quality probabilities and its `toxic` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_corpus_toxicity_model(spark, data_dir), REJECT_CATEGORIES
    )
    is_toxic = F.col("rejected").alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_probability", "quality_probability")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, matching ten-word runs or entire shorter items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and report word counts and a digest of each remaining text."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    normalized_text = F.regexp_replace(
        "clean_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.coalesce(F.trim(normalized_text), F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, vocabulary_path(SECRET_RANKS_FILE, tokenizer_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir), capacity=4096
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on about 6/7 of the documents."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(read_corpus_table(spark, data_dir, "documents"), is_training)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.85 similarity threshold."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )
