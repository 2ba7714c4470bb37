"""A keyed table backed by an append-only changelog, so each micro-batch writes only its changes."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import BooleanType, StructType

from dockcast.operators.frames import keep_first_per_key
from dockcast.sources import filesystem
from dockcast.sources.schemas import LONG, schema_of
from dockcast.sources.warehouse import Warehouse

COMPACT_EVERY = 64

_MICRO_BATCH_COLUMN = "micro_batch"


@dataclass(frozen=True)
class ChangelogTable:
    """Upserts and `is_removed` tombstones partitioned by micro-batch; the latest record per key wins.

    Every `COMPACT_EVERY` micro-batches, compaction overwrites the older of two generations with the
    current snapshot, and a marker file makes it active. This bounds both storage and read cost.
    """

    warehouse: Warehouse
    table: str
    schema: StructType
    key: Sequence[str]

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding micro-batch `before`. `key_filter` runs before any shuffle."""
        changelog_schema = StructType(
            [*self.schema, *schema_of(is_removed=BooleanType(), micro_batch=LONG)]
        )
        changes_df = self.warehouse.read_or_empty(
            f"{self.table}/generation-{self._in_service()[1]}", changelog_schema
        )
        if before is not None:
            changes_df = changes_df.where(col(_MICRO_BATCH_COLUMN) < before)
        return (
            keep_first_per_key(
                key_filter(changes_df), self.key, [desc(_MICRO_BATCH_COLUMN)]
            )
            .where("NOT is_removed")
            .select(*self.schema.names)
        )

    def put(self, batch_number: int, df: DataFrame) -> None:
        """Upsert rows for a micro-batch. A replay overwrites that micro-batch's previous changes."""
        self._record(
            batch_number, df.select(*self.schema.names, lit(False).alias("is_removed"))
        )

    def revise(self, batch_number: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df` with `new_df` in a micro-batch, recording only the diff."""
        combined_df = old_df.withColumn("is_removed", lit(True)).unionByName(
            new_df.withColumn("is_removed", lit(False))
        )
        counts_df = combined_df.groupBy(*self.schema.names).agg(
            count("*").alias("n"), F.max("is_removed").alias("is_removed")
        )
        self._record(
            batch_number,
            keep_first_per_key(
                counts_df.where("n = 1").drop("n"), self.key, ["is_removed"]
            ),
        )

    def _record(self, batch_number: int, changes_df: DataFrame) -> None:
        start_batch, generation = self._in_service()
        if batch_number >= start_batch + COMPACT_EVERY:
            generation = 1 - generation
            self._compact(
                batch_number,
                self.warehouse.path(f"{self.table}/generation-{generation}"),
            )
        partition_dir = (
            f"{self.table}/generation-{generation}/{_MICRO_BATCH_COLUMN}={batch_number}"
        )
        self.warehouse.overwrite(
            partition_dir, changes_df.sortWithinPartitions(*self.key)
        )

    def _compact(self, batch_number: int, path: str) -> None:
        snapshot_df = self.read(before=batch_number).withColumns(
            {"is_removed": lit(False), _MICRO_BATCH_COLUMN: lit(batch_number - 1)}
        )
        writer = snapshot_df.sortWithinPartitions(
            _MICRO_BATCH_COLUMN, *self.key
        ).write.option("partitionOverwriteMode", "STATIC")
        writer.parquet(path, mode="overwrite", partitionBy=_MICRO_BATCH_COLUMN)
        filesystem.touch(self.warehouse.spark, f"{path}/_SINCE-{batch_number}")

    def _in_service(self) -> tuple[int, int]:
        """Return the active generation's starting micro-batch and its index (0 or 1)."""
        markers = filesystem.glob_paths(
            self.warehouse.spark,
            self.warehouse.path(f"{self.table}/generation-*/_SINCE-*"),
        )
        matches = [re.search(r"(\d)/_SINCE-(\d+)$", marker) for marker in markers]
        return max(
            ((int(match[2]), int(match[1])) for match in matches), default=(0, 0)
        )
