"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import os
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kickstand.session import temporary_settings
from kickstand.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "KICKSTAND_WORK_DIR"

# Once a result is materialized, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    Only a local session may leave it unset. It then falls back to the `KICKSTAND_WORK_DIR`
    environment variable, or else to `_work` under the warehouse directory.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(WORK_DIR_ENV_VAR) or f"{warehouse}/_work"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit target."""
    return f"{get_shared_folder(spark)}/kickstand-{uuid4().hex}/{label}"


@cache
def _get_intermediates_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, folder).new_temporary_folder("kickstand-intermediates")


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Eagerly compute `df`, write it to the shared folder and read it back.

    The result has no lineage and survives the loss of any executor. Unlike with `checkpoint()`,
    Spark also gets accurate size statistics: in a join it is broadcast only if it is below
    `spark.sql.autoBroadcastJoinThreshold`, and otherwise gets a new shuffle, which adaptive query
    execution needs in order to split a skewed key. The files are kept until the application ends.

    Data that must be persisted anyway can be written directly to a new `folder`, which is retained.
    """
    spark = df.sparkSession
    path = (
        folder
        or _get_intermediates_folder(spark, get_shared_folder(spark)) / uuid4().hex
    ).path
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
