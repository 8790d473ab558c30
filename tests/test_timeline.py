"""Tests that slicing a skewed key preserves results and spreads its rows across tasks."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline.operators import timeline
from meterline.operators.timeline import Timeline
from tests.compare import assert_same_table

TIME_GENERATORS = {
    "even": lambda rng: rng.randrange(-500, 500),
    "burst and wild clock": lambda rng: rng.choice([10**15] + [rng.randrange(90)] * 99),
    "all at once": lambda rng: 7,
    "half at once": lambda rng: rng.choice([7, rng.randrange(500)]),
    "beyond doubles": lambda rng: 2**62 + rng.randrange(100),
}


def create_skewed_df(spark, time_distribution):
    rng = Random(0)
    rows = [
        {
            "key": rng.choice(["busy", "busy", None, f"quiet {rng.randrange(200)}"]),
            "time": TIME_GENERATORS[time_distribution](rng),
            "number": i,
            "value": rng.randrange(100) if rng.random() < 0.02 else None,
        }
        for i in range(4000)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def assert_sliced_matches_unsliced(df):
    value = F.col("value")
    sliced = Timeline.of(df, ["key"], ["time", "number"]).annotate(
        position=timeline.position(),
        total=timeline.total(F.col("number")),
        grand_total=timeline.grand_total(F.col("number")),
        greatest=timeline.max_preceding(value),
        last=timeline.forward_fill(value),
        upcoming=timeline.backward_fill(value),
        before=timeline.previous_row("value"),
        after=timeline.next_row("number"),
    )
    window = Window.partitionBy("key").orderBy("time", "number")
    expected_columns = {
        "position": F.count("*").over(window),
        "total": F.sum("number").over(window),
        "grand_total": F.sum("number").over(Window.partitionBy("key")),
        "greatest": F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last": F.last(value, True).over(window),
        "upcoming": F.first(value, True).over(
            window.rowsBetween(0, Window.unboundedFollowing)
        ),
        "before": F.lag(F.struct("value")).over(window),
        "after": F.lead(F.struct("number")).over(window),
    }
    assert sliced.has_large_keys
    assert_same_table(sliced.rows.toArrow(), df.withColumns(expected_columns).toArrow())


@pytest.mark.parametrize("times", TIME_GENERATORS)
def test_sliced_windows_match_unsliced_windows(strained, side_by_side, times):
    side_by_side(
        lambda times: assert_sliced_matches_unsliced(create_skewed_df(strained, times))
    )


def test_tied_rows_have_same_running_count(strained):
    df = create_skewed_df(strained, "half at once")
    sliced = Timeline.of(df, ["key"], ["time"]).annotate(rank=timeline.position())
    expected = df.withColumn(
        "rank", F.count("*").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_table(sliced.rows.toArrow(), expected.toArrow())


@pytest.mark.parametrize(
    "times", [name for name in TIME_GENERATORS if name != "beyond doubles"]
)
def test_skewed_keys_are_split_into_small_slices(strained, times):
    sliced_df = Timeline.of(
        create_skewed_df(strained, times), ["key"], ["time", "number"]
    ).sliced
    max_slice_size = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 0.04 * sliced_df.count()


def test_small_keys_are_not_sliced(spark):
    assert not Timeline.of(
        create_skewed_df(spark, "even"), ["key"], ["time"]
    ).has_large_keys
