"""Fuzz JSON handling with mutated synthetic payloads, using Python's parser as the reference."""

import json
import math
from random import Random

import pytest

from meterline.operators.posts import filter_json_posts
from meterline.operators.records import decode
from meterline.operators.uploads import classify_uploads, validate
from tests.rows import make_df, upload

NUM_BODIES = 20_000
SEED_PAYLOADS = [
    '{"device_id":"a","reading":1500.25,"battery":92,"timestamp":1741392000.5,"anomaly":true}',
    '{"log":{"a":[1,-0.5e2,null,"x\\u00e9\\n"]}, "reading":"12", "battery":[3], "unit":"kWh"}',
    '{"reading":{"v":[10]},"status":"\\"open\\"","battery":-3000000000,"device_id":"é"}',
    '{"reading":100000000000000000000000000000000000.001,"timestamp":0.00000000000000000010}',
    '[{"reading":0}]',
]
MUTATION_TOKENS = [
    *"{}[]:,\"'\\ \t\n\r\f\x00\x7f\xa0/#+-.0019eEuxn_",
    "null",
    "true",
    "",
]
MALFORMED = object()


def random_mutated_payload(rng):
    text = rng.choice(SEED_PAYLOADS)
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(MUTATION_TOKENS)
            + text[start + rng.choice([0, 0, 1, 1, 4]) :]
        )
    return text


def without_repeats(pairs):
    if len(dict(pairs)) < len(pairs):
        raise KeyError
    return dict(pairs)


def whole_number(digits):
    """Parse an integer as Spark does: exactly up to 38 digits, otherwise as the nearest double."""
    return int(digits) if len(digits.lstrip("-")) <= 38 else float(digits)


@pytest.fixture(scope="module")
def parsed():
    """Map payloads to parsed values, skipping undefined cases (duplicate keys, trailing data)."""
    decoder = json.JSONDecoder(
        object_pairs_hook=without_repeats, parse_int=whole_number
    )
    rng, values = Random(0), {}
    for text in (random_mutated_payload(rng) for _ in range(NUM_BODIES)):
        try:
            values[text] = decoder.decode(text)
        except json.JSONDecodeError as error:
            if error.msg != "Extra data":
                values[text] = MALFORMED
        except KeyError:
            continue
    return values


def is_anomalous(reading):
    try:
        return float(reading) < 0 or float(reading) > 1000
    except (TypeError, ValueError):
        return True


def is_unchanged(sent, published):
    """Compare JSON values, allowing dropped trailing zeros and double overflows as strings."""
    if isinstance(sent, dict):
        return sent.keys() == published.keys() and all(
            is_unchanged(value, published[key]) for key, value in sent.items()
        )
    if isinstance(sent, list):
        return all(is_unchanged(*pair) for pair in zip(sent, published, strict=True))
    if isinstance(sent, float):
        return float(published) == sent and isinstance(published, str) == math.isinf(
            sent
        )
    return published == sent and type(published) is type(sent)


def test_upload_classification_matches_python_parser(spark, parsed):
    uploads_df = make_df(
        spark, "meter_uploads", [upload(*args) for args in enumerate(parsed)]
    )
    rows = (
        classify_uploads(validate(uploads_df))
        .toArrow()
        .sort_by("record_id")
        .to_pylist()
    )
    for row, (text, body) in zip(rows, parsed.items(), strict=True):
        if not isinstance(body, dict):
            assert row["reason"] == (
                "malformed" if body is MALFORMED else "not_object"
            ), text
        elif not isinstance(key := body.get("device_id", "unknown"), str) or not key:
            assert row["reason"] == "bad_key", text
        else:
            published = json.loads(row["data"])
            assert published["anomaly"] == is_anomalous(body.get("reading")), text
            for name in body.keys() & {
                "reading",
                "unit",
                "battery",
                "status",
                "timestamp",
            }:
                assert is_unchanged(body[name], published[name]), text


def test_post_filter_keeps_only_valid_json(spark, parsed):
    posts_df = make_df(spark, "alert_posts", [{"payload": text} for text in parsed])
    accepted = set(filter_json_posts(posts_df).toArrow()["payload"].to_pylist())
    assert accepted == {text for text, body in parsed.items() if body is not MALFORMED}
