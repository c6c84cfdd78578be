"""Materialise intermediate tables in the cluster's shared checkpoint directory.

Data written here survives executor loss, so at most one step has to be recomputed.
"""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankstrata.filesystem import PARQUET_OPTIONS, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups keep writer memory low and let downstream steps split a file across tasks.
_ROW_GROUP_BYTES = 16 << 20


def materialise(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once and truncate the lineage. The copy lasts until the application exits.

    Uses Parquet rather than `checkpoint()` so downstream steps can prune columns and Spark has
    accurate size statistics when choosing a join strategy. Pass `session` to read the result in
    another session, such as the one that started the stream when `rows` is a micro-batch.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.options(**PARQUET_OPTIONS).parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def with_observation(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` and an `Observation` of `measures`, available once the rows are written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        ),
        observation,
    )


def materialise_observed(
    rows: DataFrame, session: SparkSession | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` and also return the `measures` aggregates, computed in the same pass."""
    rows, observation = with_observation(rows, **measures)
    return materialise(rows, session), observation.get


def materialise_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise `rows` and also return the row count."""
    materialised_df, metrics = materialise_observed(rows, count=F.count("*"))
    return materialised_df, metrics["count"]


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a uniquely named shared directory that is deleted on exit, and return its path."""
    scratch_dir = f"{_checkpoint_root(spark).rstrip('/')}/bankstrata/step-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bankstrata-"))
    return sc.getCheckpointDir()
