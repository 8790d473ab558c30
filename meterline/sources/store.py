"""A Parquet store with atomic, sequentially numbered multi-table commits.

A commit is a directory `<root>/commit=<id>` with one subdirectory per table. It is staged under a
hidden path and then renamed, so readers see all of its tables or none. This requires the same
atomic rename as a streaming checkpoint. Nothing is overwritten or deleted, and other tools can read
an append-only table as plain Parquet at `<root>/commit=*/table=<name>`.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.times import HOUR, micros, get_period_index
from meterline.sources.folders import SharedPath, write_table
from meterline.sources.tables import empty_dataframe

Schema = str | StructType
Days = Collection[date | None]

_FOLDER_NAMES = re.compile(r"commit=(\d+)/table=(\w+)(?:/day=([\w-]+))?$")
# The partition value Spark uses for rows whose day is null.
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PendingCommit:
    """A commit that is still being written."""

    folder: str

    def write(self, table: str, df: DataFrame, by_day: bool = False) -> DataFrame:
        """Write a table to the commit and read it back. The result is valid until it closes."""
        return write_table(
            df, f"{self.folder}/table={table}", "day" if by_day else None
        )


class Store:
    """A single-writer store of commits under one root, numbered consecutively from 0 or 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._days_written: dict[str, dict[int, set[date | None]]] = defaultdict(dict)
        self._newest = -1

    def has(self, commit_id: int) -> bool:
        """Return whether the commit exists."""
        return SharedPath(self.spark, self._folder(commit_id)).exists()

    def commits_of(self, table: str, days: Days | None = None) -> list[int]:
        """Return the sorted ids of the commits that wrote a table, optionally limited to `days`."""
        self._catch_up()
        commits = self._days_written[table].items()
        return sorted(
            n for n, written in commits if days is None or written.intersection(days)
        )

    def days_from(self, table: str, start_day: date) -> set[date]:
        """Return the table's day partitions on or after `start_day`."""
        self._catch_up()
        written_days = set().union(*self._days_written[table].values())
        return {day for day in written_days if day is not None and day >= start_day}

    def holds(self, table: str) -> bool:
        """Return whether any commit has written the table."""
        return bool(self.commits_of(table))

    @contextmanager
    def commit(self, commit_id: int | None = None) -> Iterator[PendingCommit]:
        """Stage a commit, by default the next one, and publish it only if the block succeeds."""
        if commit_id is None:
            self._catch_up()
            commit_id = self._newest + 1
        commit = PendingCommit(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        yield commit
        SharedPath(self.spark, commit.folder).rename(self._folder(commit_id))

    def write_once(self, table: str, df: DataFrame) -> DataFrame:
        """Return the stored table, writing it from `df` only if it does not exist yet."""
        if not self.holds(table):
            with self.commit() as commit:
                commit.write(table, df)
        return self.latest(table, df.schema)

    def rebuild(
        self, inputs: DataFrame | Observation, write: Callable[[PendingCommit], None]
    ) -> None:
        """Run `write` in a new commit, unless `inputs` are unchanged since the last rebuild.

        Pass the observation from `observe_fingerprint` to avoid scanning the inputs again.
        """
        is_observed = isinstance(inputs, Observation)
        metrics = (
            inputs.get
            if is_observed
            else _with_hash(inputs).agg(*_fingerprint()).first()
        )
        marker = f"_built_from_{metrics['rows']}_{metrics['checksum']}"
        self._catch_up()
        if not SharedPath(
            self.spark, f"{self._folder(self._newest)}/{marker}"
        ).exists():
            with self.commit() as commit:
                write(commit)
                SharedPath(self.spark, f"{commit.folder}/{marker}").touch()

    def latest(self, table: str, schema: Schema) -> DataFrame:
        """Read the latest snapshot of a table that each commit replaces in full."""
        return self._read(table, self.commits_of(table)[-1:], schema).drop("commit")

    def appended(
        self, table: str, schema: Schema, days: Days | None = None
    ) -> DataFrame:
        """Read an append-only table, optionally pruned to `days` if it is partitioned by day."""
        return self.changes(table, schema, days).drop("commit")

    def added_by(self, commit_id: int, table: str, schema: Schema) -> DataFrame:
        """Read the rows that a single commit wrote to a table."""
        return self._read(table, [commit_id], schema).drop("commit")

    def upserted(
        self, table: str, schema: Schema, keys: Sequence[str], days: Days | None = None
    ) -> DataFrame:
        """Read a table with upsert semantics, keeping the most recently committed row per key."""
        changes = self.changes(table, schema, days)
        if len(self.commits_of(table, days)) > 1:
            return _latest_per_key(changes, keys)
        return changes.drop("commit")

    def changes(
        self, table: str, schema: Schema, days: Days | None = None, since: int = 0
    ) -> DataFrame:
        """Read every row written to a table from commit `since` onward, with its `commit` id."""
        df = self._read(
            table, [n for n in self.commits_of(table, days) if n >= since], schema
        )
        if days is None:
            return df
        day_filter = F.col("day").isin([day for day in days if day is not None])
        return df.where(
            day_filter | F.col("day").isNull() if None in days else day_filter
        )

    def _folder(self, commit_id: int) -> str:
        return f"{self.root}/commit={commit_id:010d}"

    def _catch_up(self) -> None:
        """Index new commits. Commits are immutable, so a long-running job lists each only once."""
        if self._newest < 0:
            self._note(f"{self.root}/commit=*")
        while self.has(self._newest + 1):
            self._newest += 1
            self._note(self._folder(self._newest))

    def _note(self, commit_glob: str) -> None:
        for path in SharedPath(
            self.spark, f"{commit_glob}/{{table=*,table=*/day=*}}"
        ).matches():
            commit_id, table, day = _FOLDER_NAMES.search(path).groups()
            self._newest = max(self._newest, int(commit_id))
            written_days = self._days_written[table].setdefault(int(commit_id), set())
            if day:
                written_days.add(None if day == _NULL_DAY else date.fromisoformat(day))

    def _read(self, table: str, commit_ids: list[int], schema: Schema) -> DataFrame:
        paths = [f"{self._folder(commit_id)}/table={table}" for commit_id in commit_ids]
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_schema = StructType(list(table_schema)).add("commit", "long")
        if not paths:
            return empty_dataframe(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*read_schema.names)


@dataclass(frozen=True)
class StateTable:
    """A frequently updated table with one row per key, such as per-device state.

    A commit writes only the changed rows, as a delta in `<name>_changes`. After `max_changes`
    deltas it writes a full snapshot to `<name>` instead, which bounds the commits a read must scan.
    """

    store: Store
    name: str
    schema: str
    key: str
    max_changes: int = 20

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the keys present in `keys_of`."""
        versions = self.versions()
        if keys_of is not None:
            versions = versions.join(
                keys_of.select(self.key).distinct(), self.key, "left_semi"
            )
        _, delta_count = self._last_whole_and_changes()
        current_df = _latest_per_key(versions, [self.key]) if delta_count else versions
        return current_df.select(*StructType.fromDDL(self.schema).names)

    def versions(self) -> DataFrame:
        """Read the latest snapshot and its deltas without a shuffle, including superseded rows."""
        since, _ = self._last_whole_and_changes()
        snapshot = self.store.changes(self.name, self.schema, since=since)
        return snapshot.union(
            self.store.changes(f"{self.name}_changes", self.schema, since=since)
        )

    def upsert(self, commit: PendingCommit, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        _, delta_count = self._last_whole_and_changes()
        if self.store.holds(self.name) and delta_count < self.max_changes:
            commit.write(f"{self.name}_changes", df)
        else:
            commit.write(
                self.name, self.read().join(df, self.key, "left_anti").unionByName(df)
            )

    def _last_whole_and_changes(self) -> tuple[int, int]:
        since = max(self.store.commits_of(self.name), default=0)
        return since, sum(
            n > since for n in self.store.commits_of(f"{self.name}_changes")
        )


def _latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = changes.drop("commit").columns
    values = F.struct(*(name for name in columns if name not in keys))
    latest_df = changes.groupBy(*keys).agg(F.max_by(values, "commit").alias("newest"))
    return latest_df.select(*keys, "newest.*").select(*columns)


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the row count and checksum for `Store.rebuild`, available once an action has run."""
    observation = Observation()
    return (
        _with_hash(df).observe(observation, *_fingerprint()).drop("_hash"),
        observation,
    )


def _with_hash(df: DataFrame) -> DataFrame:
    hash_inputs = (expr for name in df.columns for expr in (name, F.isnull(name)))
    return df.withColumn("_hash", F.xxhash64(*hash_inputs).cast("decimal(38,0)"))


def _fingerprint() -> tuple[Column, Column]:
    return F.count("*").alias("rows"), F.sum("_hash").alias("checksum")


def collect_distinct_days(df: DataFrame) -> list[date | None]:
    """Collect distinct `day` values for partition pruning. Their low cardinality makes it safe."""
    return [row.day for row in df.select("day").distinct().collect()]


def build_hour_filter(df: DataFrame, time_col: Column) -> Column:
    """Build a filter for the `time_col` hours in `df`, including null (few enough to collect)."""
    hour = get_period_index(time_col, HOUR)
    hours = {row[0] for row in df.select(hour).distinct().collect()}
    non_null_hours = sorted(hours - {None})
    # The lower bound is redundant, but it can be pushed down to Parquet to skip files.
    lower_bound = F.timestamp_micros(
        F.lit(min(non_null_hours, default=0) * micros(HOUR))
    )
    hour_filter = (time_col >= lower_bound) & hour.isin(non_null_hours)
    return hour_filter | time_col.isNull() if None in hours else hour_filter
