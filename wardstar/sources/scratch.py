"""Materialize intermediate results in shared scratch space, where they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardstar.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="wardstar-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str, within: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet under ``within`` (default: the scratch root) and read them back.

    Unlike a checkpoint, the staged copy supports column and partition pruning, and has size
    statistics that Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = f"{within}/{uuid4().hex}" if within else new_scratch_path(spark, "staged")
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
