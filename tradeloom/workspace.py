"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradeloom.folders import ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# For table-sized outputs, where a higher compression ratio than Spark's default is worth the extra CPU time.
HIGH_COMPRESSION_CODEC = "zstd"


def get_workspace_root(spark: SparkSession) -> str:
    """Return the workspace directory under ``spark.checkpoint.dir``, which is optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir()
    return f"{checkpoint_dir.rstrip('/')}/tradeloom"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace_root(spark)}/{prefix}-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a workspace directory for temporary data that is deleted before the job ends."""
    return ScratchFolder(spark, get_workspace_root(spark))


def materialize(
    df: DataFrame,
    scratch_dir: ScratchFolder | None = None,
    spark: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving the planner accurate size statistics.

    Files are written to ``scratch_dir`` if given, and otherwise remain in the workspace. Pass ``spark`` to read them
    back in a different session.
    """
    spark = spark or df.sparkSession
    path = (
        f"{scratch_dir.path}/{uuid4().hex}"
        if scratch_dir
        else new_workspace_path(spark, "rows")
    )
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="tradeloom-")).as_uri()
