"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources import filesystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _generate_unique_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/dockcast-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder path on shared storage, cleaned up when the application or enclosing `scratch_scope` exits."""
    if scope_root := _scope_folder.get():
        return _generate_unique_path(scope_root)
    folder = _generate_unique_path(_get_scratch_root(spark))
    filesystem.create_temp_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    folder = _generate_unique_path(_get_scratch_root(spark))
    with filesystem.temporary_folder(spark, folder):
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a cache, the written table survives executor loss and gives downstream joins accurate
    size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _table_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            filesystem.remove_temp_folder(df.sparkSession, folder)
