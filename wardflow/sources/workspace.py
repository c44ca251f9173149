"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[OwnedFolder]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path under this application's subfolder of the shared folder.

    Inside a `scratch` block, the path is deleted on exit unless `lasting` is set.
    """
    parent = f"{get_shared_folder(spark).rstrip('/')}/wardflow-{spark.sparkContext.applicationId}"
    folder = OwnedFolder(spark, parent, prefix)
    if not lasting:
        _scratch_folders.get([]).append(folder)
    return folder.path


def materialize(frame: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `frame` as Parquet to a path from `new_folder_path` and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = frame.sparkSession
    folder = new_folder_path(spark, "stage", lasting)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch() -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits."""
    folders: list[OwnedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.discard()
