"""Shared storage for staging tables and default job output."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from listwright.sources.catalog import create_bucketed_table

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on one machine falls back to a temporary folder. On a cluster, files on a
    machine's own disk would be invisible to the others and lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listwright-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: `output` if given, otherwise a new unique path."""
    output_dir = output or new_folder(spark, "output")
    log.info("writing to %s", output_dir)
    return output_dir


def stage_folder(spark: SparkSession) -> str:
    """Return this application's staging directory, which can be deleted once the application has ended."""
    return f"{shared_folder(spark)}/stages-{spark.sparkContext.applicationId}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an intermediate result in the staging directory and read it back.

    The result is computed once, survives executor loss, and has size statistics for join planning.
    """
    path = f"{stage_folder(df.sparkSession)}/{prefix}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(
    df: DataFrame, prefix: str, key: str, num_buckets: int, options: Mapping[str, str]
) -> DataFrame:
    """Like `stage`, but bucket the result by `key` so that joins on that column do not shuffle it.

    Spark keeps bucketing metadata only in the catalog. The entry is dropped immediately, leaving the files in place.
    """
    spark = df.sparkSession
    stage_id = uuid.uuid4().hex
    table_name = f"stage_{stage_id}"
    path = f"{stage_folder(spark)}/{prefix}-{stage_id}"
    staged_df = create_bucketed_table(df, table_name, path, [key], num_buckets, options)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df
