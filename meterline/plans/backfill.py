"""Jobs that backfill readings from outside live ingestion: landed files, dumps and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import json_values
from meterline.operators.frames import evaluate_once
from meterline.operators.records import decode
from meterline.operators.uploads import (
    RECORD_SCHEMA,
    validate_bodies,
    sort_by_device,
    parse_bodies,
    published_records,
    rejected_uploads,
    classify_uploads,
    validate,
)
from meterline.rules import DEFAULT_RULES, Rules
from meterline.sources.dumps import split_dumps
from meterline.sources.folders import cached, new_folder, write_table
from meterline.sources.landing import land_uploads, landed_uploads
from meterline.sources.store import Store
from meterline.sources.tables import read_table

RECOVERED_SCHEMA = (
    f"{RECORD_SCHEMA}, record_id bigint, position int, key_repaired boolean"
)
STILL_REJECTED_SCHEMA = "record_id bigint, position int, payload string, reason string"

# Starting sequence numbers for each backfill type, far above those of live uploads.
DUMP_SEQUENCE = 2**62
REPLAY_SEQUENCE = 2**62 + 2**61
_POSITIONS, _ORIGINS = 2**20, 2**41


def backfilled_records(
    classified: DataFrame, offset: int, *extra_cols: str
) -> DataFrame:
    """Return published records, with separate sequence numbers for bodies sharing a `record_id`.

    Sequence numbers are deterministic and increase from `offset` with `record_id` and `position`.
    If either is out of range, the sequence number falls back to a negative hash of both.
    """
    record_id = F.col("record_id")
    position = F.col("position")
    in_range = record_id.between(0, _ORIGINS - 1) & (position < _POSITIONS)
    hashed = F.xxhash64(F.lit(offset), record_id, position).bitwiseOR(F.lit(-(2**63)))
    sequence_no = F.when(
        in_range, offset + record_id * _POSITIONS + position
    ).otherwise(hashed)
    records = published_records(classified, "record_id", "position", *extra_cols)
    return records.withColumn("sequence_no", sequence_no)


def ingest_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all requests as JSON Lines, read them back losslessly and classify every body."""
    output_dir = output_dir or new_folder(spark, "landing")
    land_uploads(read_table(spark, data_dir, "meter_uploads"), output_dir)
    is_object = F.col("body").isNotNull()
    non_object_kind = json_values.kind(F.try_parse_json("payload"), missing="malformed")
    return validate(landed_uploads(output_dir).read(spark), keys=()).select(
        "record_id",
        "received_at",
        "route",
        "payload",
        F.when(is_object, "object").otherwise(non_object_kind).alias("kind"),
        F.when(is_object, F.size(F.json_object_keys("payload"))).alias("key_count"),
        F.col("partition_key").isNotNull().alias("accepted"),
    )


def ingest_dump_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split gateway dump files into bodies and publish them as uploads received at `saved_at`.

    Sequence numbers are derived from the file id and the position in the file. Returns one row per
    body, with either its main record fields or its quarantine reason.
    """
    output_dir = output_dir or new_folder(spark, "dumps")
    bodies = split_dumps(
        read_table(spark, data_dir, "reading_dumps")
    ).withColumnsRenamed({"file_id": "record_id", "saved_at": "received_at"})
    with cached(
        classify_uploads(validate(bodies), rules, arrival=F.col("received_at"))
    ) as classified:
        rejected = rejected_uploads(classified).withColumnRenamed(
            "record_id", "file_id"
        )
        quarantine = write_table(rejected, f"{output_dir}/quarantine")
        sorted_records = sort_by_device(backfilled_records(classified, DUMP_SEQUENCE))
        output_records = sorted_records.withColumnRenamed("record_id", "file_id")
        records = write_table(output_records, f"{output_dir}/records")
    fields = ("device_id", "reading", "unit", "anomaly", "event_time")
    readings = decode(records, fields).select("file_id", "position", *fields)
    return quarantine.select("file_id", "position", "reason").unionByName(
        readings, allowMissingColumns=True
    )


def repair(rejected: DataFrame) -> DataFrame:
    """Repair array payloads and integer device ids, then revalidate.

    Arrays are exploded into one candidate per element, with a 1-based `position`; other payloads
    stay intact at position 0. Integer device ids are converted to strings and flagged with
    `key_repaired`.
    """
    payload = F.col("payload")
    candidates = (
        evaluate_once(rejected, elements=json_values.array_elements(payload))
        .withColumn("whole", F.when(F.size("elements") > 0, None).otherwise(payload))
        .select(
            "record_id",
            "received_at",
            "whole",
            F.posexplode_outer("elements").alias("at", "element"),
        )
        .select(
            "record_id",
            "received_at",
            F.zeroifnull(F.col("at") + 1).alias("position"),
            F.coalesce("element", "whole").alias("payload"),
        )
    )
    raw_device_id = F.col("body.device_id")
    id_text = json_values.as_text(raw_device_id)
    is_integer = json_values.is_number(raw_device_id) & id_text.rlike(r"\A-?[0-9]+\z")
    device_id = F.when(F.col("key_repaired"), id_text.cast("variant")).otherwise(
        raw_device_id
    )
    return validate_bodies(
        parse_bodies(candidates)
        .withColumn("key_repaired", F.coalesce(is_integer, F.lit(False)))
        .withColumn("body", F.col("body").withField("device_id", device_id))
    )


def replay(rejected: DataFrame, store: Store, rules: Rules = DEFAULT_RULES) -> None:
    """Append repairable candidates to the store's `records` and the rest to its `quarantine`.

    Idempotent: candidates written to either table by an earlier replay are not appended again.
    """
    published = store.appended("records", RECOVERED_SCHEMA)
    quarantined = store.appended("quarantine", STILL_REJECTED_SCHEMA)
    repaired = classify_uploads(repair(rejected), rules, arrival=F.col("received_at"))
    with cached(repaired) as classified, store.commit() as transaction:
        invalid = rejected_uploads(classified).join(
            quarantined, ["record_id", "position"], "left_anti"
        )
        recovered = backfilled_records(
            classified, REPLAY_SEQUENCE, "key_repaired"
        ).join(published, "sequence_no", "left_anti")
        transaction.write("quarantine", invalid)
        transaction.write("records", sort_by_device(recovered))


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recover uploads rejected only because of an array payload or an integer device id."""
    store = Store(spark, output_dir or new_folder(spark, "replay"))
    validated = validate(read_table(spark, data_dir, "meter_uploads"), keys=())
    replay(validated.where(F.col("partition_key").isNull()), store, rules)
    fields = ("device_id", "reading", "anomaly", "event_time")
    return decode(store.appended("records", RECOVERED_SCHEMA), fields).select(
        "record_id", "position", "key_repaired", *fields
    )
