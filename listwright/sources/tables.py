"""Read and write Parquet tables by path or catalog name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, input_file_name, spark_partition_id
from pyspark.sql.types import ArrayType, StructType

from listwright.functions.columns import collection_literal, quoted
from listwright.sources import files

SORT_POSITION = "listwright.sort_position"
# The `_SUCCESS` file marks a table as complete, so always write it regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# For tables made up mostly of hexadecimal keys, which are twice as large with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def is_path(table: str) -> bool:
    """Return whether `table` is a path (contains a slash) rather than a catalog name."""
    return "/" in table


def read_table(
    spark: SparkSession, table: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. For a path, passing a schema skips the schema inference job."""
    if not is_path(table):
        return spark.table(table)
    return (spark.read.schema(schema) if schema else spark.read).parquet(table)


def scan_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[str] = ("*",),
    where: Column | str | None = None,
) -> DataFrame:
    """Read `columns` from the rows matching `where`, with column pruning and predicate pushdown."""
    df = read_table(spark, table)
    return (df if where is None else df.filter(where)).select(*columns)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame of strings and numbers, such as table names or audit results, as a plan literal."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, ArrayType(schema)))
    )


def create_table(
    df: DataFrame,
    path: str,
    *,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    if_not_exists: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten.

    `sort_by` sorts rows within and across files to enable data skipping on those columns, and
    records the sort order in the file metadata. `partition_by` creates one directory per value.
    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    if if_not_exists and files.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    if sort_by:
        # Break ties on the input partition ID so that a hot key can span several range partitions.
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_by, "_origin")
        df = partitioned_df.sortWithinPartitions(*partition_by, *sort_by).drop(
            "_origin"
        )
    df = _set_sort_metadata(df, sort_by)
    df.write.options(**SUCCESS_MARKER_OPTIONS, **(options or {})).partitionBy(
        *partition_by
    ).parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


def _set_sort_metadata(df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Record each sort column's position in its metadata and clear positions inherited from the source table."""
    for field in df.schema.fields:
        metadata = {
            key: value for key, value in field.metadata.items() if key != SORT_POSITION
        }
        if field.name in sort_by:
            metadata[SORT_POSITION] = list(sort_by).index(field.name)
        if metadata != field.metadata:
            df = df.withMetadata(field.name, metadata)
    return df


def sort_key(spark: SparkSession, table: str) -> list[str]:
    """Return a stored table's sort columns from its metadata.

    Uses the sort order recorded by `create_table`, falling back to the partition and sort columns
    in the catalog.
    """
    sort_fields = [
        field
        for field in read_table(spark, table).schema
        if SORT_POSITION in field.metadata
    ]
    if sort_fields or is_path(table):
        return [
            field.name
            for field in sorted(
                sort_fields, key=lambda field: field.metadata[SORT_POSITION]
            )
        ]
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    spec = "".join(row.data_type for row in details if row.col_name == "Sort Columns")
    columns = spark.catalog.listColumns(table)
    sort_cols = sorted(
        (c.name for c in columns if quoted(c.name) in spec),
        key=lambda name: spec.index(quoted(name)),
    )
    return [column.name for column in columns if column.isPartition] + sort_cols


def insert_select(
    df: DataFrame, table: str, mapping: Mapping[str, Column] | None = None
) -> DataFrame:
    """Append rows to an existing table and read it back.

    Columns are matched by name. `mapping` provides expressions for target columns that are missing
    or named differently in `df`. Columns not in the target schema are dropped.
    """
    spark = df.sparkSession
    target_df = read_table(spark, table)
    source_df = df.withColumns(dict(mapping)) if mapping else df
    missing_columns = [
        name for name in target_df.columns if name not in source_df.columns
    ]
    if missing_columns:
        raise ValueError(f"no values for the columns {missing_columns} of {table}")
    source_df = source_df.to(target_df.schema.toNullable())
    if is_path(table):
        source_df.write.mode("append").partitionBy(
            *_partition_columns(target_df)
        ).parquet(table)
    else:
        source_df.write.insertInto(table)
    return read_table(spark, table, target_df.schema)


def _partition_columns(df: DataFrame) -> list[str]:
    """Infer the partition columns from the path of one data file."""
    path_row = df.select(input_file_name()).first()
    return [name for name in df.columns if path_row and f"/{name}=" in path_row[0]]
