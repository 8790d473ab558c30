"""Match the threshold alert stream against the posted alert stream to find unreported alerts.

A stream-stream join would emit every alert-post pair for a hot device key, and its watermark
would drop rows from whichever stream lags. Instead, both streams feed one journal, and each batch
recomputes the matches that its alerts and posts can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.times import MINUTE, seconds_between, shift_timestamp
from meterline.operators.frames import join_skewed_aggregate
from meterline.operators.posts import get_posts_with_device_id
from meterline.operators.records import alerts
from meterline.operators.timeline import Timeline, backward_fill, total
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.folders import new_folder
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import stream_table
from meterline.streaming.device_state import first_deliveries, journal_since
from meterline.streaming.sinks import start_committing

# A post matches an alert from the same device if it arrives within these intervals of the alert.
BEFORE = MINUTE
MATCH_WINDOW_AFTER = 15 * MINUTE

MATCH_SCHEMA = "sequence_no bigint, partition_key string, posts bigint, first_post_id bigint, delay_s double"

# Timestamp ties sort as window start, post, window end, which makes both bounds inclusive.
_OPENS, _POST, _CLOSES = range(3)


def match_posts(events: DataFrame) -> DataFrame:
    """Return each alert's matching post count, and its first matching post with the delay.

    Events have `partition_key`, `arrival_time`, `is_post` and `id`. An alert's post count is the
    running count of posts at its window end minus the running count at its window start.
    """
    arrival_time = F.col("arrival_time")
    phase = F.col("phase")
    phase_times = F.when(
        F.col("is_post"), F.create_map(F.lit(_POST), arrival_time)
    ).otherwise(
        F.create_map(
            F.lit(_OPENS),
            shift_timestamp(arrival_time, -BEFORE),
            F.lit(_CLOSES),
            shift_timestamp(arrival_time, MATCH_WINDOW_AFTER),
        )
    )
    points = events.select(
        "partition_key", "id", arrival_time, F.explode(phase_times).alias("phase", "at")
    )
    windows = (
        Timeline.of(points, ["partition_key"], ["at", "phase", "id"])
        .annotate(
            seen=total((phase == _POST).cast("int")),
            upcoming=backward_fill(F.when(phase == _POST, F.struct("at", "id"))),
        )
        .rows.where(phase != _POST)
        .groupBy(F.col("id").alias("sequence_no"), "partition_key", arrival_time)
        .agg(
            (F.max("seen") - F.min("seen")).alias("posts"),
            F.min("upcoming").alias("upcoming"),
        )
    )
    first_post = F.when(F.col("posts") > 0, F.col("upcoming"))
    return windows.select(
        "sequence_no",
        "partition_key",
        "posts",
        first_post["id"].alias("first_post_id"),
        seconds_between(arrival_time, first_post["at"]).alias("delay_s"),
    )


def start_post_matching(
    records: DataFrame,
    posts: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per alert into `matches`, and update it as posts arrive."""
    alerts_df = alerts(records, rules.alert_threshold, ["reading"]).select(
        "partition_key",
        "arrival_time",
        F.lit(False).alias("is_post"),
        F.col("sequence_no").alias("id"),
    )
    posts_df = get_posts_with_device_id(posts).select(
        "device_id", "received_at", F.lit(True), "post_id"
    )

    def write_batch(batch: DataFrame, commit: PendingCommit) -> None:
        events = first_deliveries(batch, store, commit, identity=("id", "is_post"))
        if store.holds("journal"):
            events = events.unionByName(_read_affected_events(events, store))
        commit.write("matches", match_posts(events))

    return start_committing(
        "post_matching", alerts_df.union(posts_df), store, write_batch, every
    )


def _read_affected_events(new_events: DataFrame, store: Store) -> DataFrame:
    """Read earlier alerts that new posts may match, and the posts those or new alerts may match."""
    time_ranges = new_events.groupBy("partition_key").agg(
        F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last")
    )
    arrival_time = F.col("arrival_time")
    window = BEFORE + MATCH_WINDOW_AFTER
    is_in_range = F.when(
        F.col("is_post"),
        arrival_time.between(
            shift_timestamp("first", -window), shift_timestamp("last", window)
        ),
    ).otherwise(
        arrival_time.between(
            shift_timestamp("first", -MATCH_WINDOW_AFTER),
            shift_timestamp("last", BEFORE),
        )
    )
    candidates = join_skewed_aggregate(
        journal_since(new_events, store, window), time_ranges, "partition_key"
    )
    return candidates.where(is_in_range).select(*new_events.columns)


def stream_alert_post_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Match each threshold alert to the posts that reported it, even if either stream lags."""
    store = Store(spark, output_dir or new_folder(spark, "post-matches"))
    records = stream_table(spark, data_dir, "stream_records")
    posts = stream_table(spark, data_dir, "alert_posts")
    start_post_matching(records, posts, store, rules, every).awaitTermination()
    return store.upserted("matches", MATCH_SCHEMA, ["sequence_no"])
