"""Tests for secret scanning and redaction. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import uuid

import pytest

from meterline.llm.inputs import vocabulary_path
from meterline.llm.jobs import SECRET_RANKS_FILE, secret_findings
from meterline.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import documents, stored

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path(SECRET_RANKS_FILE)


def pattern_matches(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_scan_matches_reference_regexes_on_fuzzed_and_edge_case_rows(spark, ranks):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "AKIA",
        "Z9" * 3,
        "ab1" * 6,
    ]
    docs = [(n, "".join(rng.choices(fragments, k=30))) for n in range(400)]
    docs += [docs[0], (None, "token=token: abcdefgh"), (500, None), (501, "")]
    docs += [(502, "é " * 700_000 + "passwd=12345678"), (503, "aB3" * 100_000)]
    rows = scan_secrets(documents(spark, docs), ranks).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert [
            secret for secret in row.secrets if secret.kind != "random"
        ] == pattern_matches(row.text)
        assert (row.redacted_text == row.text) == (not row.secrets)


def test_detects_random_keys_but_ignores_digests_and_identifiers(spark, ranks):
    rng = random.Random(4)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    non_secrets = [
        str(uuid.UUID(int=rng.getrandbits(128))),
        rng.randbytes(20).hex().upper(),
        "sha384-" + base64.b64encode(rng.randbytes(48)).decode(),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "MAX_RETRY_COUNT_V2_EU_WEST_1",
        "/usr/lib/x86_64-linux-gnu/libssl3",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
    ]
    docs_df = documents(
        spark, enumerate(f"é use {string} here" for string in keys + non_secrets)
    )
    secrets_by_doc = dict(
        scan_secrets(docs_df, ranks).select("doc_id", "secrets").collect()
    )
    assert sum(
        secrets_by_doc[n] == [("random", 6, 38)] for n in range(len(keys))
    ) >= 0.98 * len(keys)
    assert not any(secrets_by_doc[len(keys) + n] for n in range(len(non_secrets)))


def test_redaction_preserves_columns_and_merges_overlapping_secrets(spark, ranks):
    docs_df = documents(
        spark, [(1, f"a token = '{'0f' * 20}' b"), (2, "a token of thanks")]
    )
    redacted_df = redact_secrets(docs_df, ranks)
    assert redacted_df.columns == docs_df.columns
    texts = sorted(row.text for row in redacted_df.collect())
    assert texts == ["a [REDACTED]' b", "a token of thanks"]
    assert redact_secrets(documents(spark, []), ranks).collect() == []


def test_secret_findings_job_matches_reference_regexes(spark, medium_dir):
    findings_by_doc = {
        row.doc_id: row for row in secret_findings(spark, medium_dir).collect()
    }
    for doc in stored(medium_dir, "documents"):
        row, matches = findings_by_doc.pop(doc["doc_id"]), pattern_matches(doc["text"])
        expected_spans = ",".join(":".join(map(str, match)) for match in matches)
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(expected_spans.count(kind) for kind, *_ in PATTERNS)
        assert row.spans == expected_spans
    assert not findings_by_doc
