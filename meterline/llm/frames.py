"""DataFrame helpers to process text in bounded Arrow chunks and materialize intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.sources.folders import materialize

ColumnBatch = Mapping[str, Sequence | np.ndarray | pa.Array]

CHUNK_BYTES = 2**20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_STEP_SETTINGS = {
    # A step's shuffle files are never read again once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Python processes small chunks anyway, and both the JVM and the worker buffer each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def encode_text(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, aliased to `text`. Nulls are treated as empty strings."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Quote column names so that they can be selected even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks of at most `chunk_bytes` of text plus one row."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1, append=-1)
    ).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, end - start)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def per_text(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
    *inputs: Column
) -> Column:
    """Apply `func` to each task's chunks as an Arrow UDF, returning a struct column.

    `func` must produce one output row per input row. One of the `inputs` must come from
    `encode_text`. Only the `inputs` are sent from the JVM to Python.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for columns in func(
            chunk for batch in record_batches for chunk in split_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()

    return F.arrow_udf(apply, struct_type)(F.struct(*inputs))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields, evaluated once per row, replacing any columns of the same names."""
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [name for name in df.columns if name.lower() not in field_names]
    return df.select(*quote_column_names(passthrough_cols), fields)


def unpack_with_text(df: DataFrame, doc_col: str, text: Column) -> DataFrame:
    """Unpack the struct `doc_col`, replacing its `text`. Update any `n_chars` if the text changed."""
    updated_doc = F.col(doc_col).withField("text", text)
    doc_schema = df.schema[doc_col].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(doc_schema["n_chars"].dataType)
        )
    is_unchanged = text.eqNullSafe(F.col(doc_col)["text"])
    return df.select(
        F.inline(F.array(F.when(is_unchanged, F.col(doc_col)).otherwise(updated_doc)))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Stream each group's rows through `func`, which yields tuples matching `schema`.

    Suited to rows with packed arrays and to large numbers of small groups. Uses at least
    `min_partitions` partitions and prevents adaptive query execution from coalescing them, because
    the work is expensive relative to its input size.
    """
    column_names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for _, group in groupby(records, itemgetter(*keys)):
            for row in func(group):
                buffer.append(row)
                if len(buffer) == 4096:
                    yield dict(zip(column_names, zip(*buffer)))
                    buffer = []
        if buffer:
            yield dict(zip(column_names, zip(*buffer)))

    partitioned = df.repartition(max(min_partitions, get_shuffle_partitions(df)), *keys)
    return map_batches(partitioned.sortWithinPartitions(*keys), apply, schema)
