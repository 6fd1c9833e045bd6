"""Run NumPy code over a DataFrame's Arrow batches, slicing them to bound worker memory usage."""

import ctypes
import platform
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listwright.functions.columns import ColumnOrName, as_column
from listwright.llm.arrays import slice_by_size

# Target bytes of text per slice. Derived arrays need a few dozen times as much memory; a longer text is never split.
SLICE_BYTES = 1 << 20
# Spark defaults to 64 MB batches; the JVM and Python both retain buffers several times that size long after a task ends.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

type Columns = Sequence[pa.Array | np.ndarray | list]
type Slices = Iterator[list[pa.Array]]

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sanitize_text(column: ColumnOrName) -> Column:
    """Sanitize text input for all operators: replace null with '' and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once. Columns with the same names are replaced."""
    temp_name = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_column)
    field_names = df.schema[temp_name].dataType.names
    return df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from one Arrow array per input. Only `inputs` are serialized to Python."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in _iter_slices(batch.flatten()):
                yield _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark as nondeterministic so the optimizer doesn't inline the UDF into filters on its result and run it twice.
    udf = arrow_udf(compute_slices, spark_schema).asNondeterministic()
    return with_struct_fields(
        df, udf(struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs))))
    )


def map_slices(
    df: DataFrame, func: Callable[[Slices], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of slices and return the resulting rows."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (arrays for batch in batches for arrays in _iter_slices(batch.columns))
        return (_to_record_batch(columns, arrow_schema) for columns in func(slices))

    return df.mapInArrow(compute_partition, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by a numeric key and apply `func` to each group. Each group must fit in memory.

    Unlike `applyInArrow`, this transfers many small groups to and from Python in a single Arrow batch.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for group in _iter_groups(batches, key):
            buffer.append(_to_record_batch(func(group), arrow_schema))
            buffered_bytes += max(buffer[-1].get_total_buffer_size(), 1024)
            if buffered_bytes >= SLICE_BYTES:
                yield _drain_batches(buffer)
                buffered_bytes = 0
                release_memory()
        if buffer:
            yield _drain_batches(buffer)
        release_memory()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(compute_partition, spark_schema)
    )


def sum_vectors(
    df: DataFrame, accumulate: Callable[..., None], size: int, dtype: type = np.int64
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-size vector by calling `accumulate(vector, *arrays)` on every slice.

    Each task builds a partial vector. These are summed in a shuffle, so the driver collects at most `size` rows.
    """

    def aggregate_partition(slices: Slices) -> Iterator[Columns]:
        vector = np.zeros(size, dtype)
        for arrays in slices:
            accumulate(vector, *arrays)
        nonzero_indices = np.flatnonzero(vector)
        yield nonzero_indices, vector[nonzero_indices]

    partial_sums_df = map_slices(
        df,
        aggregate_partition,
        f"slot int, amount {'bigint' if np.issubdtype(dtype, np.integer) else 'double'}",
    )
    sums = (
        partial_sums_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(size, dtype)
    total[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return total


def release_memory() -> None:
    """Release freed memory to the OS. A reused process would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the input list to avoid keeping two copies in memory."""
    combined = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
    batches.clear()
    return combined


def _iter_slices(arrays: Sequence[pa.Array]) -> Slices:
    row_sizes = np.full(len(arrays[0]), 8)
    for array in arrays:
        if array.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(array).fill_null(0).to_numpy()
    return (
        [array[row_slice] for array in arrays]
        for row_slice in slice_by_size(row_sizes, SLICE_BYTES)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key value. The input must be sorted by `key`."""
    group_chunks, current_key = [], None
    for batch in batches:
        for key_value, start, length in zip(
            *np.unique(batch[key].to_numpy(), return_index=True, return_counts=True)
        ):
            if group_chunks and key_value != current_key:
                yield _drain_batches(group_chunks)
            group_chunks.append(batch.slice(start, length))
            current_key = key_value
    if group_chunks:
        yield _drain_batches(group_chunks)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_execution(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Distribute the package, set the Arrow batch size unless already configured, and parse the DDL schema."""
    _distribute_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_package(sc: SparkContext) -> None:
    """Ship this package to the executors once per application, unless it was imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
    _contexts_with_package.add(sc)
