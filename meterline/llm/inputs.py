"""Load corpus tables and vocabulary files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

MAX_VOCABULARY_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at `<data_dir>/<table>.parquet`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes so that executors don't need a local copy of the file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
