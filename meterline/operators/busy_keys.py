"""Salted joins that spread skewed keys across tasks. They work in any session and on streams."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with up to this many rows stay in a single task, as splitting would cost more than it saves.
SLICE_ROWS_SETTING = "spark.meterline.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

_SALT_COLUMN = "_lane"


def get_rows_per_task(df: DataFrame) -> int:
    """Return the session's value of `SLICE_ROWS_SETTING`."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class BusyKeys:
    """Hashes of skewed keys, which exceed one task's share of rows, grouped by salt bucket count.

    There are fewer skewed keys than shuffle partitions, and at most twice as many buckets in total
    as partitions.
    """

    by_lanes: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BusyKeys":
        """Detect skewed keys by counting rows per `key`. For a stream, pass its historical data."""
        return cls._counted(df, key, df.count(), 1)

    @classmethod
    def among(cls, df: DataFrame, key: str, max_rows: int) -> "BusyKeys":
        """Like `of`, for iterative algorithms that know an iteration has at most `max_rows` rows.

        Keys within `get_rows_per_task` are never skewed, so small inputs trigger no Spark job.
        """
        min_threshold = get_rows_per_task(df)
        return (
            cls._counted(df, key, max_rows, min_threshold)
            if max_rows > min_threshold
            else cls()
        )

    @classmethod
    def _counted(
        cls, df: DataFrame, key: str, total_rows: int, min_threshold: int
    ) -> "BusyKeys":
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        threshold = max(total_rows // num_partitions + 1, min_threshold)
        key_counts = df.groupBy(F.xxhash64(key)).count()
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, row_count in key_counts.where(
            F.col("count") > threshold
        ).collect():
            hashes_by_bucket_count[2 ** (row_count // threshold).bit_length()].append(
                key_hash
            )
        return cls(dict(hashes_by_bucket_count))

    def lanes(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key."""
        key_hash = F.xxhash64(key)
        bucket_counts = (
            F.when(key_hash.isin(hashes), count)
            for count, hashes in self.by_lanes.items()
        )
        return F.coalesce(*bucket_counts, F.lit(1))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        salt_by: Column,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left join on `keys`. The first key is the one checked for skew.

        For a skewed key, `left` rows are salted by `salt_by`, which should vary within the key, and
        `right` rows are replicated to every bucket. The result always equals that of a plain join.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join would return the copies")
        if not self.by_lanes:
            return left.join(right, list(keys), how)
        num_buckets = self.lanes(keys[0])
        salted = left.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), num_buckets))
        replicated = right.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
