"""Distributed listing and reading of folder trees with many small files.

Spark's built-in file sources first list every path in a single process. They also skip empty files,
which failed downloads leave behind, and names that start with `_` or `.`. Executors therefore access
storage through Arrow's filesystem API, which supports local paths, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from dockcast.operators.sizing import shuffle_partitions
from dockcast.sources import filesystem
from dockcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
_FILE_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += len(row["path"]) + len(row.get("content", b""))
        if buffered_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_whole_files(
    spark: SparkSession, root: str, name_pattern: str = ".*"
) -> DataFrame:
    """Return the relative `path` and `content` of each file under `root` whose name matches the regex `name_pattern`.

    A single task lists the root folder. Its subfolders are repartitioned across tasks for recursive
    listing, and the resulting file paths are repartitioned again for reading.
    """
    fs_uri, folder = filesystem.split_filesystem_uri(spark, root)
    folder = folder.rstrip("/")

    def resolve_root() -> tuple[FileSystem, str]:
        fs, base_path = (
            (LocalFileSystem(), "")
            if fs_uri.startswith("file:")
            else FileSystem.from_uri(fs_uri)
        )
        return fs, base_path.rstrip("/") + folder

    def list_entries(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[dict]:
        fs, root_path = resolve_root()
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if entry["is_folder"]:
                selector = FileSelector(
                    f"{root_path}/{entry['path']}".rstrip("/"), recursive=recursive
                )
                for file_info in fs.get_file_info(selector):
                    yield {
                        "path": file_info.path[len(root_path) + 1 :],
                        "is_folder": file_info.type == FileType.Directory,
                    }
            else:
                yield entry

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, root_path = resolve_root()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if re.fullmatch(name_pattern, path.rpartition("/")[2], re.DOTALL):
                with fs.open_input_file(f"{root_path}/{path}") as file:
                    yield {"path": path, "content": file.read()}

    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    num_partitions = shuffle_partitions(entries_df)
    schema = entries_df.schema.toNullable()
    return (
        entries_df.mapInArrow(
            lambda batches: _iter_record_batches(
                list_entries(batches, False), _ENTRY_SCHEMA
            ),
            schema,
        )
        .repartition(num_partitions, "path")
        .mapInArrow(
            lambda batches: _iter_record_batches(
                list_entries(batches, True), _ENTRY_SCHEMA
            ),
            schema,
        )
        .where("NOT is_folder")
        .repartition(num_partitions, "path")
        .mapInArrow(
            lambda batches: _iter_record_batches(read_files(batches), _FILE_SCHEMA),
            "path string, content binary",
        )
    )
