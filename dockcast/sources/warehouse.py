"""File-based warehouse of Parquet, CSV and JSON output tables, with safe write operations."""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trunc
from pyspark.sql.types import DateType, StructField, StructType

from dockcast.operators.frames import create_local_dataframe
from dockcast.sources import filesystem
from dockcast.sources.scratch import materialize, create_scratch_folder
from dockcast.tasks import run_concurrently

_log = logging.getLogger(__name__)

# Retain enough versions for a slow reader to finish the one that was current when it started.
RETAINED_VERSIONS = 3

# Multiline CSV files are not splittable, so each file is read by a single task.
_CSV_MAX_ROWS_PER_FILE = 250_000

# Reader and writer options that make every value round-trip exactly.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False, "mode": "FAILFAST"},
    "csv": {
        "escape": '"',
        "multiLine": True,
        "maxRecordsPerFile": _CSV_MAX_ROWS_PER_FILE,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
}

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def get_partition_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a partition column, collecting only one row per partition."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _format_partition_dir(column: str, value: object) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped or _DEFAULT_PARTITION_NAME}"


@dataclass(frozen=True)
class Warehouse:
    """Named tables under one root directory. Assumes a single writer per table at a time."""

    spark: SparkSession
    root: str
    _own_editions: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Warehouse":
        """Return a warehouse rooted at `out_dir`, or at a temporary directory if none is given."""
        return cls(
            spark, str(out_dir).rstrip("/") if out_dir else create_scratch_folder(spark)
        )

    def within(self, subdir: str) -> "Warehouse":
        """Return a separate warehouse rooted at a subdirectory."""
        return Warehouse(self.spark, self.path(subdir))

    def path(self, table: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.root}/{table}"

    def read(
        self, table: str, schema: StructType, file_format: str = "parquet", **options
    ) -> DataFrame:
        """Read a table with an explicit schema."""
        reader = self.spark.read.schema(schema).options(
            **_FORMAT_OPTIONS[file_format], **options
        )
        return reader.load(self.path(table), file_format).select(*schema.names)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
        if filesystem.exists(self.spark, self.path(table)):
            return self.read(table, schema)
        return create_local_dataframe(self.spark, [], schema)

    def read_partitions(
        self,
        table: str,
        schema: StructType,
        partition_col: str,
        values: Collection,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_values = self._stored_partitions(table, partition_col, values)
        if not existing_values:
            return create_local_dataframe(self.spark, [], schema)
        paths = [
            self.path(f"{table}/{_format_partition_dir(partition_col, value)}")
            for value in existing_values
        ]
        reader = self.spark.read.schema(schema).options(
            **_FORMAT_OPTIONS[file_format], basePath=self.path(table)
        )
        return reader.load(paths, file_format).select(*schema.names)

    def partition_folders(self, table: str, partition_col: str) -> dict[str, str]:
        """Map each partition value, as a string, to its directory relative to the root. Opens no files."""
        paths = filesystem.glob_paths(
            self.spark, self.path(f"{table}/{partition_col}=*")
        )
        names = [path.rpartition("=")[2] for path in paths]
        return {
            (
                "" if name == _DEFAULT_PARTITION_NAME else unquote(name)
            ): f"{table}/{partition_col}={name}"
            for name in names
        }

    def overwrite(
        self, table: str, df: DataFrame, file_format: str = "parquet", **options
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        writer = df.write.mode("overwrite").options(
            **_FORMAT_OPTIONS[file_format], **options
        )
        writer.save(self.path(table), file_format)
        _log.info("Replaced %s", self.path(table))
        return self.read(table, df.schema, file_format, **options)

    def quarantine(self, source: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite the table of rejected records for `source`."""
        return self.overwrite(f"rejects/{source}", rejected_df)

    def overwrite_by_month(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a fact table, partitioned by the month of `local_date`, and read it back.

        Monthly partitions are coarse enough for every task to write its own files, so no shuffle is needed.
        """
        monthly_df = df.withColumn("month", trunc("local_date", "month"))
        writer = monthly_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.partitionBy("month").parquet(self.path(table))
        _log.info("Replaced %s", self.path(table))
        return self.read_dates(table, df.schema)

    def read_dates(
        self,
        table: str,
        schema: StructType,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Read an inclusive date range from a month-partitioned fact table, pruning other months."""
        df = self.read(table, StructType([*schema, StructField("month", DateType())]))
        if start_date is not None:
            df = df.where(
                (col("month") >= start_date.replace(day=1))
                & (col("local_date") >= start_date)
            )
        if end_date is not None:
            df = df.where((col("month") <= end_date) & (col("local_date") <= end_date))
        return df.drop("month")

    def append(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Append rows to a partitioned table."""
        writer = df.hint("rebalance", partition_col).write.mode("append")
        writer.partitionBy(partition_col).parquet(self.path(table))
        _log.info("Appended to %s", self.path(table))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").options(**_FORMAT_OPTIONS[file_format])
        writer = writer.option("partitionOverwriteMode", "DYNAMIC").partitionBy(
            *partition_cols
        )
        writer.save(self.path(table), file_format)
        _log.info("Replaced partitions of %s", self.path(table))

    def rewrite_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        values: Collection,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the partitions in `values` with `df`, truncating those that have no rows in `df`."""
        existing_values = self._stored_partitions(table, partition_col, values)
        incoming_values = (
            get_partition_values(df, partition_col) if existing_values else []
        )
        self.replace_partitions(table, df, [partition_col], file_format)
        for value in set(existing_values).difference(incoming_values):
            partition_dir = f"{table}/{_format_partition_dir(partition_col, value)}"
            self.overwrite(partition_dir, df.drop(partition_col).limit(0), file_format)

    def upsert(
        self,
        table: str,
        changes_df: DataFrame,
        partition_col: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list:
        """Merge `changes_df` into a partitioned table and return the affected partition values.

        `merge_fn` takes the existing rows of those partitions and the changes, and returns the rows
        to keep. It must be idempotent.

        Spark swaps partition directories one at a time, so a crash mid-commit could lose a partition.
        Rows for existing partitions are therefore staged in a pending table first, from which the
        next upsert completes an interrupted commit.
        """
        self._apply_pending(table, changes_df.schema, partition_col)
        affected_values = get_partition_values(changes_df, partition_col)
        existing_values = self._stored_partitions(table, partition_col, affected_values)
        partition_exists = col(partition_col).isin(existing_values)

        def write_new_partitions() -> None:
            if len(existing_values) < len(affected_values):
                new_df = merge_fn(
                    changes_df.limit(0), changes_df.where(~partition_exists)
                )
                self.replace_partitions(
                    table, new_df.hint("rebalance", partition_col), [partition_col]
                )

        def stage_merged_partitions() -> None:
            if existing_values:
                merged_df = merge_fn(
                    self.read_partitions(
                        table, changes_df.schema, partition_col, existing_values
                    ),
                    changes_df.where(partition_exists),
                )
                self._write_and_mark(
                    f"pending/{table}", merged_df.hint("rebalance", partition_col)
                )

        run_concurrently(self.spark, write_new_partitions, stage_merged_partitions)
        self._apply_pending(table, changes_df.schema, partition_col)
        return affected_values

    def read_settled(
        self, table: str, schema: StructType, partition_col: str, values: Collection
    ) -> DataFrame:
        """Complete any interrupted `upsert`, then read the given partitions. For the table's writer only."""
        self._apply_pending(table, schema, partition_col)
        return self.read_partitions(table, schema, partition_col, values)

    def put(
        self, table: str, df: DataFrame, key_cols: Sequence[str], partition_col: str
    ) -> None:
        """Upsert rows by key. New keys are appended; only partitions with a matching key are rewritten.

        This operation is idempotent.
        """

        def join_on_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
            keys_df = right_df.select(struct(*key_cols).alias("_key"))
            return left_df.join(keys_df, struct(*key_cols) == col("_key"), how)

        def merge_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return changes_df.unionByName(
                join_on_key(existing_df, changes_df, "left_anti")
            )

        self._apply_pending(table, df.schema, partition_col)
        if not filesystem.exists(self.spark, self.path(table)):
            self.append(table, df, partition_col)
            return
        df = materialize(df)
        existing_df = self.read_partitions(
            table, df.schema, partition_col, get_partition_values(df, partition_col)
        )
        updates_df = materialize(join_on_key(df, existing_df, "left_semi"))
        self.append(table, join_on_key(df, updates_df, "left_anti"), partition_col)
        self.upsert(table, updates_df, partition_col, merge_by_key)

    def add_edition(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Atomically replace a table by writing its next version to an `edition-N` directory.

        A version becomes visible only once it is marked complete, so readers never see partial data
        and a failed write leaves the previous version active. Of the versions written by this instance,
        the latest `RETAINED_VERSIONS` are kept; versions from earlier runs are never deleted.
        """
        version_dir = f"{table}/edition-{self._last_edition(table) + 1:08d}"
        own_versions = self._own_editions.setdefault(table, [])
        self._write_and_mark(version_dir, df, file_format)
        own_versions.append(version_dir)
        if len(own_versions) > RETAINED_VERSIONS:
            filesystem.remove_temp_folder(self.spark, self.path(own_versions.pop(0)))

    def read_edition(
        self, table: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the latest complete version of a table."""
        version = self._last_edition(table)
        if not version:
            raise FileNotFoundError(f"{self.path(table)} has no complete edition")
        return self.read(f"{table}/edition-{version:08d}", schema, file_format)

    def has_edition(self, table: str) -> bool:
        """Return whether the table has a complete version."""
        return self._last_edition(table) > 0

    def _write_and_mark(
        self, subdir: str, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        self.overwrite(subdir, df, file_format)
        filesystem.touch(self.spark, self.path(f"{subdir}/_COMPLETE"))

    def _last_edition(self, table: str) -> int:
        markers = filesystem.glob_paths(
            self.spark, self.path(f"{table}/edition-*/_COMPLETE")
        )
        return max(
            (int(re.search(r"(\d+)/_COMPLETE$", marker)[1]) for marker in markers),
            default=0,
        )

    def _stored_partitions(
        self, table: str, partition_col: str, values: Collection
    ) -> list:
        partition_dirs = set(self.partition_folders(table, partition_col).values())
        return [
            value
            for value in values
            if f"{table}/{_format_partition_dir(partition_col, value)}"
            in partition_dirs
        ]

    def _apply_pending(
        self, table: str, schema: StructType, partition_col: str
    ) -> None:
        pending_table = f"pending/{table}"
        complete_marker = self.path(f"{pending_table}/_COMPLETE")
        applied_marker = self.path(f"{pending_table}/_APPLIED")
        if filesystem.exists(self.spark, complete_marker) and not filesystem.exists(
            self.spark, applied_marker
        ):
            self.replace_partitions(
                table, self.read(pending_table, schema), [partition_col]
            )
            filesystem.touch(self.spark, applied_marker)
