"""Small synthetic tables that cover edge cases, including corrupted text.

Timestamps are coarse-grained, so ties and exact boundary values are common. The data is skewed,
with one device sending about a third of the rows. Some rows are heavily duplicated, and nulls
appear wherever they are allowed.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.rows import at, entry, record, stored, upload

DEVICE_IDS = ["busy"] * 5 + ["a", "A", "a ", "é", "😀", "ｚ", "", "leaky", "unknown"]
DEVICE_TYPES = (
    ["water_meter"] * 4
    + ["electricity_meter"] * 4
    + ["WATER_METER", "unknown", "", None]
)
UNITS = ["L"] * 4 + ["kWh"] * 3 + ["m³", "J", " L", "", None]
STATUSES = ["normal"] * 6 + ["fault", "", None]
SITES = ["Dublin"] * 4 + ["dublin", "Cork", None]
READINGS = [0, 0, 1, 2, 3, 5, 5, 8, 100, 1000, 1001, 1001, 5000, -1]

EDGE_CASE_VALUES = {
    "device_id": [None, "", 7, -12, 1.5, True, ["a"], "x" * 65, "😀" * 64],
    "device_type": [7, True, "x" * 50, "x" * 51, "heat/cold=meter"],
    "unit": ["mètre cube", "cubic metre", 3],
    "status": ['cover "open"\n', "故障 🔧", False, 7, "x" * 33, "\u2028\x00"],
    "battery": [None, "92", 9.5, -32768.9, 32767, 32768, 2**31, True, [1]],
    "anomaly": [None, "false", 0],
    "location": [None, 5, "x" * 101],
    "ingest_time": [None, "1741392000.5", 0, -5, 1e300],
    "timestamp": [None, True, 0, -5, "", "pending", 1741392000.25, "9" * 33, 2**63],
    "reading": [
        *(
            None,
            True,
            False,
            1000.01,
            -0.01,
            -2.7,
            2**63 - 1,
            2**63,
            1e30,
            [5],
            {"v": 5},
        ),
        *(
            "2000",
            " 12.5 ",
            "1_000",
            "1__0",
            ".5",
            "5.",
            "1e3",
            "12d",
            "0x1p3",
            "1,5",
            "",
        ),
        *(
            "NaN",
            "+nan",
            "Infinity",
            "+Infinity",
            "-Infinity",
            "+INF",
            "-INF",
            "INF",
            "inf",
        ),
    ],
}
MALFORMED_BODIES = [
    *(
        None,
        "",
        "  ",
        "heartbeat",
        '{"device_id":',
        "{'reading':2000}",
        '{"reading":2000,}',
    ),
    *('{"reading":2000,"unit":"L', '{"reading":02000}', '{"reading":2000,"log":"\\q"}'),
    *("null", "5", "true", '"text"', "[]", "[1,null,[{}]]", " {} ", '{"Reading":2000}'),
    '[{"device_id":7,"reading":2000},{"device_id":""},{}]',
    '{"_unparsed":"x","re\\u0061ding":2000,"":1,"a.b":{"reading":1}}',
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "0",
        " 1741392000",
        "1741392000\n",
        "1741392000.",
        "1.741392e9",
        "-1",
        "١٢٣",
    ),
    *(
        "99999999999",
        "100000000000",
        "253402300800000",
        "2025-02-29T00:00:00Z",
        "2025-03-08",
    ),
    *("2025-03-08T24:00:00", "2025-03-08T00:00:60Z", "1969-12-31T23:59:59Z"),
    *("9999-12-31T23:59:59-01:00", "2025-03-08t00:00:00z", "2025-03-08T00:00:00+0100"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    history = _history(rng)
    records = _records(rng, history)
    tables = {
        "warehouse_readings": history,
        "stream_records": records,
        "meter_uploads": _uploads(rng),
        "alert_posts": _posts(rng, records),
        "reading_dumps": _dumps(rng),
        "meter_registry": _registry(rng),
        "gateways": _gateways(rng),
        "meter_inspections": _inspections(rng),
        "unit_limits": [
            {"unit": "L", "base_unit": "L", "factor": 1.0},
            {
                "unit": "m³",
                "base_unit": "L",
                "factor": 1000.0,
                "low_limit": 1.0,
                "high_limit": 2.5,
            },
            {"unit": "kWh", "base_unit": "kWh", "factor": 1.0, "low_limit": -1.0},
            {"unit": "J", "base_unit": "MJ", "factor": 0.25, "high_limit": 5000.0},
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"tariffs": _tariffs(rng)}


def _random_timestamp_string(rng: Random, time: datetime) -> str:
    seconds = int(time.timestamp())
    local_time = time.astimezone(
        timezone(timedelta(minutes=rng.choice([-210, 345, 1380])))
    )
    return rng.choice(
        [
            *(
                f"{seconds}",
                f"{seconds}000",
                f"{seconds}.0000009",
                f"00{seconds}000.0009",
            ),
            *(
                f"{time:%Y-%m-%dT%H:%M:%SZ}",
                f"{time:%Y-%m-%d %H:%M:%S}",
                local_time.isoformat(),
            ),
        ]
    )


def _delay(rng: Random) -> timedelta:
    boundary_seconds = [-3601, -3600, 3600, 3601, 7200, 7201, 30_000, 604_800, 604_801]
    return timedelta(seconds=rng.choice(boundary_seconds) if rng.random() < 0.15 else 0)


def _history(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        event_time = at(minutes=30 * rng.randrange(9 * 48))
        status = rng.choice(STATUSES)
        row = stored(
            rng.choice([*DEVICE_IDS, None]),
            event_time,
            rng.choice([*READINGS, None, 2**62 + 1]),
            device_type=rng.choice(DEVICE_TYPES),
            unit=rng.choice(UNITS),
            battery=rng.choice([None, -1, 0, 40, 59, 60, 60, 60, 100, 101]),
            status=status,
            anomaly=rng.choice(
                [None, status == "fault", status == "fault", False, False, True]
            ),
            location=rng.choice(SITES),
            timestamp=_random_timestamp_string(rng, event_time),
            ingest_time=(event_time + _delay(rng)).timestamp(),
        )
        if rng.random() < 0.05:
            row["timestamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.03:
            row["ingest_time"] = rng.choice(
                [None, -1.0, 0.0, 1e300, float("nan"), float("inf")]
            )
        rows.append(row)
    for hour in range(9 * 24):
        reading = 900 if hour % 37 == 0 else rng.choice([4, 5, 6])
        rows.append(stored("leaky", at(hours=hour), reading, battery=90 - hour // 10))
        rows.append(stored("stuck", at(hours=hour), hour // 13 % 3))
        rows.append(stored("flat", at(hours=hour), 7))
    return rows + [rows[-1]] * 300 + rng.choices(rows, k=100)


def _body(rng: Random, device_id: str, time: datetime) -> dict:
    body = {
        "device_id": device_id,
        "device_type": rng.choice(DEVICE_TYPES),
        "reading": rng.choice([*READINGS, 2.5, 1500.5]),
        "unit": rng.choice(UNITS),
        "battery": rng.choice([-1, 0, 14, 15, 29, 30, 100, 101]),
        "status": rng.choice(STATUSES),
        "timestamp": rng.choice(
            [_random_timestamp_string(rng, time), int(time.timestamp()) * 1000]
        ),
        "anomaly": rng.random() < 0.3,
        "location": rng.choice(SITES),
    }
    body |= {
        key: rng.choice(values)
        for key, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.08
    }
    if rng.random() < 0.15:
        body["reading"] = rng.choice(EDGE_CASE_VALUES["reading"])
    return {key: value for key, value in body.items() if rng.random() > 0.05}


def _payload(rng: Random, time: datetime) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES)
    body = _body(rng, rng.choice(DEVICE_IDS), time)
    return json.dumps(body, ensure_ascii=rng.random() < 0.5)


def _records(rng: Random, history: list[dict]) -> list[dict]:
    rows = []
    for sequence_no in rng.sample(range(-50, 5000), 1200):
        key = rng.choice(DEVICE_IDS)
        arrival = at(days=8, minutes=30 * rng.randrange(4 * 48))
        row = record(
            sequence_no, key, arrival, **_body(rng, key, arrival - _delay(rng))
        )
        history_row = rng.choice(history)
        if rng.random() < 0.05:
            malformed_body = rng.choice(MALFORMED_BODIES)
            row["data"] = (
                b"\x1f\x8b\xff" if malformed_body is None else malformed_body.encode()
            )
        elif rng.random() < 0.1 and (history_row["ingest_time"] or 0) < 1e301:
            row["data"] = json.dumps(
                history_row | rng.choice([{}, {"reading": 2000}])
            ).encode()
        elif rng.random() < 0.1 and rows:
            row = rng.choice(rows) | {"sequence_no": sequence_no}
        rows.append(row)
    return rows + [rows[0]] * 200 + rng.choices(rows, k=100)


def _uploads(rng: Random) -> list[dict]:
    rows = []
    for upload_id in range(1000):
        received_at = at(
            days=rng.randrange(2), seconds=rng.choice([0, 0.25, 60, 120, 181, -1])
        )
        delay = rng.choice([None, -1, 0.5, 5, 5.000001])
        rows.append(
            upload(
                upload_id,
                _payload(rng, received_at),
                rng.choice(["edge", "edge", "cloud", "relay", "relay", "Edge"]),
                received_at=received_at,
                gateway_id=rng.choice([None, 99, *range(16)]),
                cloud_received_at=delay and received_at + timedelta(seconds=delay),
            )
        )
    hot_key_rows = [
        upload(i, {"device_id": "busy", "reading": 2000}) for i in range(1000, 1300)
    ]
    return rows + hot_key_rows


def _posts(rng: Random, records: list[dict]) -> list[dict]:
    rows = []
    for post_id, source_record in enumerate(rng.choices(records, k=600), start=-5):
        offset = rng.choice([-61, -60, 0, 0, 900, 901, -4 * 86_400, -4 * 86_400 + 900])
        received_at = source_record["arrival_time"] + timedelta(seconds=offset)
        matching_payload = json.dumps({"device_id": source_record["partition_key"]})
        payload = matching_payload if rng.random() < 0.7 else _payload(rng, received_at)
        rows.append(
            {"post_id": post_id, "received_at": received_at, "payload": payload}
        )
    return rows


def _dumps(rng: Random) -> list[dict]:
    bodies = [_payload(rng, at()) or "" for _ in range(80)]
    well_formed_bodies = [
        json.dumps(_body(rng, "a", at()), indent=1) for _ in range(40)
    ]
    files = [
        *(
            ("lines", text)
            for text in ("\n".join(bodies), "\r\n".join(bodies) + "\r\n", " \t\r\n")
        ),
        ("commas", ",\r\n".join(well_formed_bodies)),
        *(("commas", text) for text in ("{},", "{},{", "1,null,[{}],{}", " \n")),
        *((layout, text) for layout in ("lines", "commas") for text in (None, "")),
        ("zip", "{}"),
    ]
    return [
        {
            "file_id": file_id,
            "saved_at": at(hours=file_id),
            "layout": layout,
            "content": content,
        }
        for file_id, (layout, content) in enumerate(files)
    ]


def _registry(rng: Random) -> list[dict]:
    rows = [
        entry(
            entry_id,
            rng.choice([*DEVICE_IDS[:-3], "silent", "unknown"]),
            at(days=rng.choice([-9, -9, 1, 2.5, 4, 8.5, 10])),
            device_type=rng.choice(DEVICE_TYPES),
            premises=rng.choice(["Flat 1", "Flat 1", "flat 1", None]),
            gateway_id=rng.choice([None, 99, 0, 1, 1, 2, 3, 8, 9]),
            period_s=rng.choice([None, 0, -5, 720, 3600, 3600, 7200]),
            reading_mode=rng.choice(
                ["interval", "interval", "register", "Register", None]
            ),
        )
        for entry_id in range(-3, 40)
    ]
    common_fields = {
        "premises": "Flat 2",
        "period_s": 3600,
        "gateway_id": 4,
        "reading_mode": "interval",
    }
    return [
        *rows,
        entry(50, "leaky", device_type="water_meter", **common_fields),
        entry(51, "flat", device_type="electricity_meter", **common_fields),
    ]


def _gateways(rng: Random) -> list[dict]:
    chain = {0: None, **{gateway_id: gateway_id - 1 for gateway_id in range(1, 8)}}
    cycles_and_orphans = {
        8: 9,
        9: 10,
        10: 8,
        11: 8,
        12: 11,
        13: 13,
        14: 99,
        15: 14,
        -1: None,
    }
    return [
        {
            "gateway_id": gateway_id,
            "parent_id": parent_id,
            "site": rng.choice(SITES),
            "uplink_latency_ms": rng.choice([None, 5, 2**31 - 1]),
        }
        for gateway_id, parent_id in (chain | cycles_and_orphans).items()
    ]


def _inspections(rng: Random) -> list[dict]:
    return [
        {
            "inspection_id": inspection_id,
            "device_id": rng.choice([*DEVICE_IDS, "silent", "stuck"]),
            "inspected_at": at(days=rng.randrange(10)),
            "finding": rng.choice(["ok", "ok", "OK", "leak", None]),
        }
        for inspection_id in range(60)
    ]


def _tariffs(rng: Random) -> list[dict]:
    time_zones = ["Europe/Dublin", "America/St_Johns", "Asia/Kolkata"] * 2 + [
        "Harbour/Local",
        None,
    ]
    return [
        {
            "tariff_id": tariff_id,
            "site": rng.choice(SITES),
            "time_zone": rng.choice(time_zones),
            "valid_from": at(days=rng.choice([-99, 1, 3, 3, 99])),
            "band": rng.choice(["night", "day", "day", "peak", None]),
            "from_hour": rng.choice([0, 8, 8, 17, 23, 24, None]),
            "to_hour": rng.choice([0, 8, 17, 19, 24, 25]),
            "price": rng.choice(
                [-2.0, 0.0, 12.5, 30.25, float("nan"), float("inf"), None]
            ),
        }
        for tariff_id in range(120)
    ]
