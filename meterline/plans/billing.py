"""Electricity billing using each site's effective-dated, time-of-use tariffs in local time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import hour_of_day, utc_day
from meterline.operators.busy_keys import BusyKeys
from meterline.operators.measurements import read_history
from meterline.operators.registry import read_registry
from meterline.plans.usage import compute_electricity_usage
from meterline.sources.tables import read_table


def filter_valid_tariffs(tariffs: DataFrame) -> DataFrame:
    """Keep tariffs with no nulls, a finite price, valid hours and a known time zone."""
    dummy_timestamp_parts = map(F.lit, (2000, 1, 1, 0, 0, 0))
    return tariffs.dropna().where(
        (F.abs("price") < float("inf"))
        & F.col("from_hour").between(0, 23)
        & F.col("to_hour").between(0, 24)
        & F.try_make_timestamp(*dummy_timestamp_parts, F.col("time_zone")).isNotNull()
    )


def _rate_applies(rate: Column, time: Column) -> Column:
    """Check whether `rate` is effective at `time` and its band covers the local hour.

    A band wraps past midnight unless it ends after it starts; equal hours cover the whole day.
    """
    local_hour = hour_of_day(F.from_utc_timestamp(time, rate.time_zone))
    offset = F.pmod(local_hour - rate.from_hour, 24)
    return (rate.valid_from <= time) & (
        offset <= F.pmod(rate.to_hour - rate.from_hour - 1, 24)
    )


def with_effective_rate(
    df: DataFrame, tariffs: DataFrame, skewed_sites: BusyKeys = BusyKeys()
) -> DataFrame:
    """Add the effective tariff for each `location` and `event_time` as `rate`, or null if none.

    Picks the applicable valid tariff with the latest `valid_from`, then the highest id. Each site's
    tariffs are joined as a single array, so price changes never cause the join to fan out.
    """
    rate_struct = F.struct(
        "valid_from", "tariff_id", "time_zone", "from_hour", "to_hour", "band", "price"
    )
    tariffs_by_site = filter_valid_tariffs(tariffs).groupBy(
        F.col("site").alias("location")
    )
    rates = tariffs_by_site.agg(
        F.sort_array(F.collect_list(rate_struct), asc=False).alias("rates")
    )
    time = F.col("event_time")
    effective_rate = F.get(F.filter("rates", lambda rate: _rate_applies(rate, time)), 0)
    joined = skewed_sites.join(
        df, rates, ["location"], F.struct("device_id", time), "left"
    )
    return joined.withColumn("rate", effective_rate).drop("rates")


def electricity_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill line items: kWh and cost in `cents` per meter, site, local day and tariff.

    Readings are priced at their event time. Usage with no matching tariff gets a separate line per
    UTC day, with a null tariff and cost, so gaps in tariff coverage stay visible.
    """
    history = read_history(spark, data_dir)
    registry = read_registry(spark, data_dir)
    units, tariffs = (
        read_table(spark, data_dir, name) for name in ("unit_limits", "tariffs")
    )
    usage = compute_electricity_usage(history, registry, units, "location")
    local_time = F.from_utc_timestamp(
        "event_time", F.coalesce("rate.time_zone", F.lit("UTC"))
    )
    return (
        with_effective_rate(usage, tariffs, BusyKeys.of(history, "location"))
        .withColumn("local_day", utc_day(local_time))
        .groupBy(
            "device_id",
            "location",
            "local_day",
            "rate.tariff_id",
            "rate.band",
            "rate.price",
        )
        .agg(F.count("*").alias("measurements"), F.sum("amount").alias("kwh"))
        .withColumn("cents", F.col("kwh") * F.col("price"))
    )
