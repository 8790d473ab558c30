"""Detect secrets using regex patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary has long tokens for human-written text, so a random string
splits into far more tokens than a word or identifier of the same length.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import (
    ColumnBatch,
    per_text,
    encode_text,
    with_struct_fields,
    unpack_with_text,
)
from meterline.llm.inputs import broadcast_vocabulary
from meterline.llm.words import merge_spans

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
PLACEHOLDER = "[REDACTED]"

# Patterns for credential assignments, access key ids and long hexadecimal strings.
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")

# Known false positives for the randomness check.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*     # integrity digest
    | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})       # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                            # ULID
    | [-+/_]*(?:(?:[A-Z]?[a-z]+[0-9]*|[A-Z]+[0-9]*|[0-9]+)(?:[-+/_]+|=*$))*  # words and numbers
    """,
    re.X,
)

# Pre-tokenization regex used with the public BPE rank files.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RESULT_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted_text string"


def scan_secrets(
    docs: DataFrame,
    ranks_path: str,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Detect secrets in each document's `text`.

    The kinds `assign`, `access` and `hex` span entire regex matches, which are leftmost and
    non-overlapping within each kind. The kind `random` is any other run of at least `min_length`
    base64 characters averaging fewer than `max_chars_per_token` characters per token, using the
    tiktoken rank file at `ranks_path`. Digests, UUIDs, ULIDs and delimiter-separated words and
    numbers are never classified as `random`.

    Returns every input row with two added columns, replacing any of the same name: `secrets`
    (`kind`, `start` and exclusive `end` in code points, sorted by start and then by kind in the
    order above) and `redacted_text`, in which each merged span is replaced with a placeholder.

    Null or empty texts have no secrets and are left unchanged. Duplicate rows are scanned
    independently, only `text` is read, and empty input produces an empty result. Texts are never
    truncated, and invalid UTF-8 is decoded as U+FFFD. No shuffle is required.
    """
    broadcast_ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    candidate_regex = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    # Prefilter with Arrow's linear-time regex engine, which rejects most texts far faster than `re`.
    prefilter_pattern = "|".join(
        [
            f"(?i:{_SECRET_NAME_PATTERN})",
            _ACCESS_KEY_PATTERN.pattern,
            _HEX_PATTERN.pattern,
            candidate_regex.pattern,
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        get_encoding = cache(lambda: _load_encoding(broadcast_ranks.value))

        def is_random(candidate: str) -> bool:
            if _ALLOWLIST_PATTERN.fullmatch(candidate):
                return False
            return len(candidate) < max_chars_per_token * _count_tokens(
                get_encoding(), candidate
            )

        for batch in batches:
            secrets = [[]] * len(batch)
            redacted_texts = [None] * len(batch)
            for row_index in np.flatnonzero(
                pc.match_substring_regex(batch["text"], prefilter_pattern)
            ):
                text = batch["text"][row_index].as_py().decode(errors="replace")
                if findings := _find_secrets(text, candidate_regex, is_random):
                    secrets[row_index], redacted_texts[row_index] = findings, _redact(
                        text, findings
                    )
            yield {"secrets": secrets, "redacted_text": redacted_texts}

    scanned = with_struct_fields(
        docs, per_text(process_batches, _RESULT_SCHEMA, encode_text())
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace secrets in `text` with a placeholder, preserving all input rows and columns."""
    scanned = scan_secrets(docs.select(F.struct("*").alias("doc"), "text"), ranks_path)
    return unpack_with_text(scanned, "doc", F.col("redacted_text"))


def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_tokens(
    encoding: tiktoken.Encoding, text: str, chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, since BPE merging is quadratic in the length of an unbroken string."""
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _find_secrets(
    text: str, candidate_regex: re.Pattern, is_random: Callable[[str], bool]
) -> list[tuple[str, int, int]]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY_PATTERN.finditer(text), _HEX_PATTERN.finditer(text)),
    )
    findings = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    is_covered = np.zeros(len(text), bool)
    for _, start, end in findings:
        is_covered[start:end] = True
    for match in candidate_regex.finditer(text):
        if not is_covered[match.start() : match.end()].all() and is_random(match[0]):
            findings.append((RANDOM_KIND, *match.span()))
    return sorted(findings, key=lambda secret: secret[1])


def _redact(text: str, secrets: list[tuple[str, int, int]]) -> str:
    segments, previous_end = [], 0
    for start, end in merge_spans((start, end) for _, start, end in secrets):
        segments.append(text[previous_end:start])
        previous_end = end
    return PLACEHOLDER.join([*segments, text[previous_end:]])
