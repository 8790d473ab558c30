"""Test bill line items against hand-calculated values. All tariffs are synthetic."""

from datetime import date

from meterline.plans.billing import electricity_bills
from tests.rows import at, stored, collect_tuples, write_tables
from tests.workbench import unit


def tariff(
    tariff_id,
    hours,
    price,
    valid_from=at(days=-9),
    zone="America/St_Johns",
    site="Dublin",
):
    hours = dict(zip(("from_hour", "to_hour"), hours))
    base_fields = {
        "tariff_id": tariff_id,
        "site": site,
        "time_zone": zone,
        "band": "day",
    }
    return base_fields | hours | {"valid_from": valid_from, "price": price}


def test_pricing_uses_local_time_and_latest_valid_tariff(spark, tmp_path):
    tariffs = [
        tariff(1, (23, 8), 10.0),
        tariff(2, (8, 17), 20.0),
        tariff(3, (8, 17), 25.0),
        tariff(4, (5, 5), 40.0, valid_from=at(days=3)),
        tariff(5, (0, 24), float("nan")),
        tariff(6, (0, 25), 99.0),
        tariff(7, (0, 24), 99.0, zone="Harbour/Local"),
        tariff(8, (0, 24), 99.0, site="dublin"),
    ]
    # The time zone is UTC-03:30 on the first day and UTC-02:30 once DST starts on the second.
    event_times = {
        "a 22:59": at(hours=2, minutes=29),
        "b 23:00": at(hours=2, minutes=30),
        "c 07:30": at(hours=11),
        "d 08:30": at(days=1, hours=11),
        "e new price": at(days=3),
    }
    data_dir = write_tables(
        tmp_path,
        warehouse_readings=[
            stored(device_id, ts, 2500, unit="Wh")
            for device_id, ts in event_times.items()
        ],
        unit_limits=[unit("Wh", "kWh", 0.001, 0.0, 1e6)],
        tariffs=tariffs,
    )
    bills_df = electricity_bills(spark, data_dir)
    assert collect_tuples(
        bills_df, "device_id", "local_day", "tariff_id", "kwh", "cents"
    ) == [
        ("a 22:59", date(2025, 3, 8), None, 2.5, None),
        ("b 23:00", date(2025, 3, 7), 1, 2.5, 25.0),
        ("c 07:30", date(2025, 3, 8), 1, 2.5, 25.0),
        ("d 08:30", date(2025, 3, 9), 3, 2.5, 62.5),
        ("e new price", date(2025, 3, 10), 4, 2.5, 100.0),
    ]
