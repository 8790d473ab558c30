"""Allow and block URLs by hashed host-suffix and path-prefix lookup keys, in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import store
from meterline.operators.busy_keys import BusyKeys

VERDICTS = ("allow", "block")

# Captures the host after the first "://" and the path that follows it.
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for `apply_url_rules` from a few (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Match the `url` of each `page_id` against `rules`, which have a `verdict`, `host` and `path`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by longer host, then `block`. Hosts are ASCII-lowercased but
    not otherwise normalized, and include any port. Paths are compared exactly.

    Returns `page_id`, `host`, `path`, the winning `rule` (its host and path, or null) and the
    `verdict`, which is `default` if no rule matches. Other columns are ignored.

    Each URL is expanded into one (host suffix, path prefix) lookup key per applicable rule shape.
    Keys are joined to the rules on the first `prefix_bytes` of their SHA-256 and verified on the
    full digest. Rules that fit in `broadcast_bytes` are broadcast. Otherwise keys are counted first
    to handle skew, since a key like `com/` is in most URLs, and only hot keys' rules are replicated.

    A null URL or one without `://` has an empty host and path, and matches no rule. Every input row
    gives one output row, even if it is a duplicate or its id is null. Rules without a host or a
    known verdict are ignored, and a null path counts as empty. Either input may be empty, and URL
    length is unlimited.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    index_df = store(_build_rule_index(rules, prefix_bytes))
    flat_rules_df = index_df.select(F.inline("rules"))
    index_bytes, shapes = flat_rules_df.agg(
        F.sum(F.octet_length("rule") + 128), F.collect_set("shape")
    ).first()
    lookup_keys_df = _generate_lookup_keys(pages, sorted(shapes))
    probes_df = lookup_keys_df.withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )
    if (index_bytes or 0) <= broadcast_bytes:
        joined_df = probes_df.join(F.broadcast(index_df), "prefix", "left")
    else:
        page_key = F.struct("page_id", "host", "path")
        joined_df = BusyKeys.of(probes_df, "prefix").join(
            probes_df, index_df, ["prefix"], page_key, "left"
        )
    matched_rules = F.filter("rules", lambda rule: rule.digest == F.col("digest"))
    sortable_rules = F.transform(
        matched_rules, lambda rule: rule.dropFields("digest", "shape")
    )
    is_sentinel = F.col("digest").isNull()
    best_rules_df = (
        joined_df.withColumn("best", F.array_max(sortable_rules))
        .where(is_sentinel | F.col("best").isNotNull())
        .groupBy("page_id", "host", "path")
        .agg(F.max("best").alias("best"), F.count_if(is_sentinel).alias("copies"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return _replicate_rows(best_rules_df).select(
        "page_id", "host", "path", "best.rule", verdict
    )


def _replicate_rows(df: DataFrame, batch_size: int = 4096) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to keep the arrays small."""
    batch_offset = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(batch_size))
    )
    copy_index = F.explode(
        F.sequence(
            F.lit(1), F.least(F.lit(batch_size), F.col("copies") - F.col("done"))
        )
    )
    return df.withColumn("done", batch_offset).withColumn("copy", copy_index)


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_host_path(host: Column, path: Column) -> Column:
    # A URL's host never contains "#", so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group valid rules by hash prefix. The leading struct fields sort rules by precedence."""
    host, path = F.col("host"), F.col("path")
    valid_df = rules.where((host != "") & F.col("verdict").isin(*VERDICTS)).select(
        "verdict",
        _lowercase_ascii(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    rule = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        F.concat(host, path).alias("rule"),
        _hash_host_path(host, path).alias("digest"),
        F.array(F.size(F.split(host, r"\.")), F.length(path)).alias("shape"),
    )
    prefix = F.substring(_hash_host_path(host, path), 1, prefix_bytes)
    return valid_df.groupBy(prefix.alias("prefix")).agg(
        F.collect_set(rule).alias("rules")
    )


def _generate_lookup_keys(pages: DataFrame, shapes: list[list[int]]) -> DataFrame:
    """Explode each page into one row per applicable shape, plus a sentinel with a null `digest`.

    A shape is a (host label count, path length) pair. There are few of them, since n distinct
    shapes require about n**1.5 characters of rules in total.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_df = pages.select(
        "page_id",
        _lowercase_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    ).withColumn("labels", F.split("host", r"\."))

    def compute_digest(shape: Column) -> Column:
        host_suffix = F.array_join(F.slice("labels", -shape[0], shape[0]), ".")
        return _hash_host_path(host_suffix, F.left("path", shape[1]))

    applicable_shapes = F.filter(
        F.from_json(F.lit(str(shapes)), "array<array<int>>"),
        lambda shape: (shape[0] <= F.size("labels")) & (shape[1] <= F.length("path")),
    )
    digests = F.array_append(
        F.transform(applicable_shapes, compute_digest), F.lit(None).cast("binary")
    )
    return parsed_df.select(
        "page_id", "host", "path", F.explode(digests).alias("digest")
    )
