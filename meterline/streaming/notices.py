"""Per-device operator notices: alert sessions, notifications, offline periods and tickets.

Each job is a function from new events and previous state to output rows and state updates, run as
a `DeviceJob`. All jobs use arrival time, never wall-clock time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.readings import is_valid_battery_level
from meterline.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    get_period_index,
    shift_timestamp,
)
from meterline.operators.records import alerts, decode
from meterline.operators.sequences import (
    build_activity_spans,
    sessions,
    find_activity_gaps,
)
from meterline.operators.timeline import Timeline, position, previous_row
from meterline.rules import DEFAULT_RULES, UNKNOWN, Rules
from meterline.sources.folders import materialize, new_folder
from meterline.sources.store import PendingCommit, StateTable, Store
from meterline.sources.tables import stream_table
from meterline.streaming.device_state import KEY, ORDER, DeviceJob

SESSION_GAP = 90 * MINUTE
SESSION_SCHEMA = (
    "partition_key string, started_at timestamp, ended_at timestamp, alerts bigint, "
    "peak_reading double"
)

COOLDOWN = 6 * HOUR
# Spark applies a limit on `row_number` before the shuffle only up to this many rows.
ALERTS_PER_PASS = 1000
NOTIFICATION_SCHEMA = "sequence_no bigint, partition_key string, notified_at timestamp, suppressed_before bigint"
COOLDOWN_STATE_SCHEMA = (
    "partition_key string, notified_at timestamp, suppressed_since bigint"
)

MAX_SILENCE = 6 * HOUR
SILENCE_SCHEMA = "partition_key string, last_seen timestamp, resumed_at timestamp"
PRESENCE_SCHEMA = "partition_key string, last_seen timestamp"

# A ticket opens below the first threshold and closes at or above the second, to prevent flapping.
TICKET_OPEN_THRESHOLD = 15
TICKET_CLOSE_THRESHOLD = 30
TICKET_SCHEMA = "sequence_no bigint, partition_key string, arrival_time timestamp, battery int, action string"


def advance_sessions(
    raised: DataFrame, latest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sessionize new alerts, keeping each key's latest session as state and emitting the rest."""
    finite_reading = F.when(F.col("reading") < float("inf"), F.col("reading"))
    spans = build_activity_spans(
        raised,
        [KEY],
        "arrival_time",
        SESSION_GAP,
        alerts=F.count("*"),
        peak_reading=F.max(finite_reading),
    )
    merged = sessions(spans.unionByName(latest), [KEY], SESSION_GAP).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("alerts").alias("alerts"),
        F.max("peak_reading").alias("peak_reading"),
    )
    is_latest = F.col("session") == F.max("session").over(Window.partitionBy(KEY))
    flagged = materialize(merged.select(*latest.columns, is_latest.alias("is_latest")))
    return (
        flagged.where(~F.col("is_latest")).drop("is_latest"),
        flagged.where("is_latest").drop("is_latest"),
    )


SESSIONS = DeviceJob(
    "sessions", advance_sessions, SESSION_SCHEMA, SESSION_SCHEMA, (KEY, "started_at")
)


def start_alert_sessions(
    records: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Keep each key's latest alert session in `state` and append its earlier ones to `emitted`."""
    alerts_df = alerts(records, rules.alert_threshold, ["reading"]).select(
        KEY, *ORDER, "reading"
    )
    return SESSIONS.start(alerts_df, store, every)


def stream_alert_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each device's alerts with a 90-minute inactivity gap, including open sessions."""
    store = Store(spark, output_dir or new_folder(spark, "alert-sessions"))
    records = stream_table(spark, data_dir, "stream_records")
    start_alert_sessions(records, store, rules, every).awaitTermination()
    return SESSIONS.read(store).union(SESSIONS.states(store).read())


def apply_cooldown(
    numbered_alerts: DataFrame,
    last_notified: DataFrame,
    cooldown: timedelta,
    per_pass: int,
) -> DataFrame:
    """Return the alerts that arrive at least `cooldown` after their key's previous notification.

    Each decision depends on the previous one, so alerts must be scanned in order. A pass scans at
    most `per_pass` alerts per key. Keys with more continue in another pass from the first alert
    after their latest cooldown, so bursts of suppressed alerts are skipped by a filter.
    """

    def is_cooldown_expired(since: Column, timestamp: Column) -> Column:
        return micros_between(since, timestamp) >= micros(cooldown)

    def append_if_due(acc: Column, alert: Column) -> Column:
        is_due = is_cooldown_expired(
            F.element_at(acc, -1)["arrival_time"], alert["arrival_time"]
        )
        return F.when(is_due, F.concat(acc, F.array(alert))).otherwise(acc)

    row_num = F.row_number().over(Window.partitionBy(KEY).orderBy("position"))
    sorted_alerts = F.array_sort(F.collect_list(F.struct("position", *ORDER)))
    notified_at = F.col("notified_at")
    pending = numbered_alerts.join(last_notified, KEY, "left")
    selected = None
    while True:
        pass_results = materialize(
            pending.where(
                notified_at.isNull()
                | is_cooldown_expired(notified_at, F.col("arrival_time"))
            )
            .withColumn("place", row_num)
            .where(F.col("place") <= per_pass)
            .groupBy(KEY)
            .agg(
                F.aggregate(
                    sorted_alerts, F.slice(sorted_alerts, 1, 1), append_if_due
                ).alias("notified"),
                (F.count("*") == per_pass).alias("unfinished"),
            )
        )
        due_alerts = pass_results.select(KEY, F.inline("notified"))
        selected = due_alerts if selected is None else selected.union(due_alerts)
        unfinished = pass_results.where("unfinished")
        if unfinished.isEmpty():
            return selected
        last_notified_at = F.element_at("notified", -1)["arrival_time"].alias(
            "notified_at"
        )
        pending = numbered_alerts.join(unfinished.select(KEY, last_notified_at), KEY)


def advance_cooldowns(
    raised: DataFrame,
    state: DataFrame,
    cooldown: timedelta = COOLDOWN,
    per_pass: int = ALERTS_PER_PASS,
) -> tuple[DataFrame, DataFrame]:
    """Emit the notifications that are due, each with the number of alerts suppressed before it."""
    numbered_alerts = materialize(
        Timeline.of(raised, [KEY], ORDER).annotate(position=position()).rows
    )
    selected = apply_cooldown(
        numbered_alerts, state.select(KEY, "notified_at"), cooldown, per_pass
    )
    # New alerts are numbered from 1, so the previous notification is at `-suppressed_since`.
    previous = state.select(
        KEY, "notified_at", (-F.col("suppressed_since")).alias("position")
    )
    combined = selected.withColumnRenamed("arrival_time", "notified_at").unionByName(
        previous, allowMissingColumns=True
    )
    prev_position = F.lag("position", default=0).over(
        Window.partitionBy(KEY).orderBy("position")
    )
    notifications = combined.select(
        "sequence_no",
        KEY,
        "notified_at",
        (F.col("position") - prev_position - 1).alias("suppressed_before"),
    ).dropna(subset=["sequence_no"])
    latest = combined.groupBy(KEY).agg(
        F.max("notified_at").alias("notified_at"), F.max("position").alias("position")
    )
    suppressed_count = (F.zeroifnull("count") - F.col("position")).alias(
        "suppressed_since"
    )
    with_counts = latest.join(raised.groupBy(KEY).count(), KEY, "left")
    return notifications, with_counts.select(KEY, "notified_at", suppressed_count)


COOLDOWNS = DeviceJob(
    "cooldowns",
    advance_cooldowns,
    COOLDOWN_STATE_SCHEMA,
    NOTIFICATION_SCHEMA,
    ("sequence_no",),
)


def start_cooldowns(
    records: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each key's notifications to `emitted` and keep its latest one in `state`."""
    alerts_df = alerts(records, rules.alert_threshold, ["reading"]).select(KEY, *ORDER)
    return COOLDOWNS.start(alerts_df, store, every)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Notify at most once every six hours per device, counting the suppressed alerts."""
    store = Store(spark, output_dir or new_folder(spark, "notifications"))
    records = stream_table(spark, data_dir, "stream_records")
    start_cooldowns(records, store, rules, every).awaitTermination()
    return COOLDOWNS.read(store)


def first_and_last_signs(signs: DataFrame) -> DataFrame:
    """Return each key's first and last event per period; their gap cannot exceed `MAX_SILENCE`."""
    sort_key = F.struct(*ORDER)
    period = get_period_index("arrival_time", MAX_SILENCE)
    bounds = signs.groupBy(KEY, period).agg(
        F.array(F.min(sort_key), F.max(sort_key)).alias("ends")
    )
    return bounds.select(KEY, F.inline("ends"))


def advance_presence(signs: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Emit the offline periods that have ended and update each key's last-seen time."""
    last_seen = F.col("last_seen")
    state_spans = state.select(
        KEY, last_seen.alias("started_at"), last_seen.alias("ended_at")
    )
    spans = materialize(
        build_activity_spans(signs, [KEY], "arrival_time", MAX_SILENCE).union(
            state_spans
        )
    )
    closed_gaps = find_activity_gaps(
        spans.where(F.col(KEY) != UNKNOWN), [KEY], MAX_SILENCE
    ).withColumnsRenamed({"silent_from": "last_seen", "silent_to": "resumed_at"})
    return closed_gaps, spans.groupBy(KEY).agg(F.max("ended_at").alias("last_seen"))


def _is_offline(states: DataFrame) -> Column:
    """Check whether a device is offline as of the latest `last_seen` of any key, even `UNKNOWN`."""
    latest_micros = states.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    if latest_micros is None:
        return F.lit(False)
    cutoff = F.timestamp_micros(F.lit(latest_micros - micros(MAX_SILENCE)))
    return (F.col(KEY) != UNKNOWN) & (F.col("last_seen") < cutoff)


def raise_offline(table: StateTable, changed: DataFrame, draft: PendingCommit) -> None:
    """Append the devices that have timed out since the last batch to `offline`."""
    versions = table.versions().drop("commit")
    was_offline = _is_offline(versions)
    is_offline = _is_offline(versions.union(changed))
    went_offline = is_offline & ~was_offline
    timed_out = (
        table.read(keys_of=versions.where(went_offline))
        .where(went_offline)
        .join(changed, KEY, "left_anti")
    )
    already_reported = table.read(keys_of=changed.where(was_offline)).where(was_offline)
    draft.write(
        "offline", timed_out.union(changed.where(is_offline).subtract(already_reported))
    )


PRESENCE = DeviceJob(
    "presence",
    advance_presence,
    PRESENCE_SCHEMA,
    SILENCE_SCHEMA,
    (KEY, "last_seen"),
    condense=first_and_last_signs,
    follow_up=raise_offline,
)


def start_presence(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to `offline` when a device times out, and to `emitted` when it resumes."""
    return PRESENCE.start(records.select(KEY, *ORDER), store, every)


def read_offline_notices(store: Store) -> DataFrame:
    """Return all offline periods so far. Ongoing ones have a null `resumed_at`."""
    state_table = PRESENCE.states(store)
    ongoing = state_table.read().where(_is_offline(state_table.versions()))
    notices = PRESENCE.read(store).unionByName(ongoing, allowMissingColumns=True)
    offline_at = shift_timestamp("last_seen", MAX_SILENCE).alias("offline_at")
    return notices.select(KEY, "last_seen", offline_at, "resumed_at")


def stream_silent_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise a notice when a device sends nothing for six hours, and close it when data resumes."""
    store = Store(spark, output_dir or new_folder(spark, "silent-devices"))
    start_presence(
        stream_table(spark, data_dir, "stream_records"), store, every
    ).awaitTermination()
    return read_offline_notices(store)


def advance_tickets(
    requests: DataFrame, last_actions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Emit each request whose `action` differs from the previous action for its key."""
    merged = requests.withColumn("is_new", F.lit(True)).unionByName(
        last_actions.withColumn("is_new", F.lit(False))
    )
    is_transition = F.col("action") != F.coalesce("before.action", F.lit("close"))
    transitions = materialize(
        Timeline.of(merged, [KEY], ORDER)
        .annotate(before=previous_row("action"))
        .rows.where(F.col("is_new") & is_transition)
        .select(*requests.columns)
    )
    latest = transitions.groupBy(KEY).agg(
        F.max(F.struct(*ORDER, "battery", "action")).alias("last")
    )
    return transitions, latest.select(KEY, "last.*")


TICKETS = DeviceJob(
    "tickets", advance_tickets, TICKET_SCHEMA, TICKET_SCHEMA, ("sequence_no",)
)


def start_battery_tickets(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append ticket open and close events to `emitted` and keep each key's latest in `state`."""
    battery = F.col("battery")
    # Levels between the thresholds cannot change a ticket, so they need not be shuffled or stored.
    is_low = battery < TICKET_OPEN_THRESHOLD
    has_recovered = battery >= TICKET_CLOSE_THRESHOLD
    action = F.when(is_low, "open").when(has_recovered, "close")
    requests = (
        decode(records.where(F.col(KEY) != UNKNOWN), ["battery"])
        .where(is_valid_battery_level(battery) & action.isNotNull())
        .select(KEY, *ORDER, "battery", action.alias("action"))
    )
    return TICKETS.start(requests, store, every)


def stream_low_battery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Open and close low-battery tickets from the live stream without flapping."""
    store = Store(spark, output_dir or new_folder(spark, "battery-tickets"))
    records = stream_table(spark, data_dir, "stream_records")
    start_battery_tickets(records, store, every).awaitTermination()
    return TICKETS.read(store)
