"""Test harness and row builders for the hand-computed examples. All test data is synthetic."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq

from meterline.jobs import find_jobs
from tests.rows import at, append_to_tables, collect_tuples, write_tables

JOBS = find_jobs()


class Bench:
    """Runs jobs with dedicated directories for input tables and output."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.tables = write_tables(base_dir / "in")
        self.out = base_dir / "out"

    def run(self, job_name: str, *options, **tables):
        append_to_tables(self.tables, **tables)
        return JOBS[job_name](self.spark, self.tables, *options)

    def rows(self, job_name: str, **tables) -> list[tuple]:
        """Run a job and return all result rows as sorted tuples."""
        result = self.run(job_name, **tables)
        return collect_tuples(result, *result.columns)

    def run_into_folder(self, job_name: str, options: dict | None = None, **tables):
        append_to_tables(self.tables, **tables)
        return JOBS[job_name](self.spark, self.tables, str(self.out), **options or {})

    def on_disk(self, pattern: str) -> list[dict]:
        files = sorted(self.out.glob(f"{pattern}/**/*.parquet"))
        return [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]


def make_inspection(inspection_id, device_id):
    return {
        "inspection_id": inspection_id,
        "device_id": device_id,
        "inspected_at": at(),
        "finding": "ok",
    }


def dump(file_id, *payloads):
    content = "\n".join(map(json.dumps, payloads))
    return {
        "file_id": file_id,
        "saved_at": at(hours=9),
        "layout": "lines",
        "content": content,
    }


def unit(name, base_unit, factor, low, high):
    return {
        "unit": name,
        "base_unit": base_unit,
        "factor": factor,
        "low_limit": low,
        "high_limit": high,
    }


def collect_examples(namespace: dict) -> list[Callable[[Bench], None]]:
    return [
        function for name, function in namespace.items() if name.startswith("example_")
    ]
