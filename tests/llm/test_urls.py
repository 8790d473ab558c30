import random

import pyarrow as pa
import pytest

from meterline.llm.jobs import URL_RULES, url_verdicts
from meterline.llm.urls import apply_url_rules, create_rule_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import sorted_tuples, table, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string())
    )


def rules(spark, rows):
    return table(spark, rows, verdict=pa.string(), host=pa.string(), path=pa.string())


def test_url_rules_on_known_examples_and_edge_cases(spark):
    long_path = "/en/1" + "x" * 200_000
    expected = {
        "X://A.Example.ORG/en/12?q=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#f": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/a://org/": ("com", "/de/a://org/", "com/de/", "block"),
        "x://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), *[(None, "://com/de/a://org/")] * 5000, (0, None)]
    actual = apply_url_rules(
        pages(spark, rows), create_rule_table(spark, URL_RULES)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (n, *expected[url]) for n, url in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_matches_brute_force_with_overlapping_prefixes(spark, broadcast_bytes):
    rng = random.Random(5)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rule_rows = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rule_rows
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((n, host, path, rule, verdict))
    rule_rows += [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("allow", None, "/"),
        ("allow", "z", None),
    ]
    pages_df = pages(
        spark, enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = apply_url_rules(
        pages_df, rules(spark, rule_rows), "block", 1, broadcast_bytes
    )
    assert sorted_tuples(verdicts_df.collect()) == sorted_tuples(expected)


def test_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    verdicts_df = apply_url_rules(pages(spark, [(1, "x://org/")]), rules(spark, []))
    assert verdicts_df.collect() == [(1, "org", "/", None, "allow")]


def test_url_verdicts_job_matches_sql_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = url_verdicts(spark, medium_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "html")
    )
    assert_matches_sql(verdicts_df, medium_dir, "url_verdicts")
