"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import itertools
import random
import shutil
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockcast.model.evaluation import balanced_error_rate
from dockcast.sources.schemas import LONG, schema_of
from dockcast.sources.warehouse import RETAINED_VERSIONS, Warehouse
from dockcast.streaming import ledger, scoring
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows


class LandingZone:
    """A copy of a data directory whose streaming source tables are initially empty."""

    def __init__(self, source: str, base_dir: Path, streaming_tables: list[str]):
        self.source = source
        self.path = str(base_dir / "landing")
        self.numbers = itertools.count()
        shutil.copytree(
            source,
            self.path,
            ignore=shutil.ignore_patterns(
                *[f"{table_name}.parquet" for table_name in streaming_tables]
            ),
        )
        Path(self.path).chmod(0o755)
        for table_name in streaming_tables:
            Path(self.path, f"{table_name}.parquet").mkdir()

    def shuffled_pieces(self, table_name: str, num_chunks: int) -> list:
        table = pq.read_table(f"{self.source}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(table.num_rows), table.num_rows
        )
        return [
            table.take(shuffled_indices[offset::num_chunks])
            for offset in range(num_chunks)
        ]

    def land(self, table_name: str, rows) -> None:
        table = (
            samples.make_arrow_table(table_name, rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(
            table, f"{self.path}/{table_name}.parquet/{next(self.numbers)}.parquet"
        )


def crash_after_each_new_write(monkeypatch) -> None:
    """Patch Warehouse to crash once per table, immediately after the first write to that table."""
    crashed_tables, lock = set(), threading.Lock()

    def make_crashing_write(method_name):
        original_write = getattr(Warehouse, method_name)

        def write_and_crash(warehouse, table, *args):
            original_write(warehouse, table, *args)
            with lock:
                is_first_write = table not in crashed_tables
                crashed_tables.add(table)
            if is_first_write:
                raise OSError("made-up crash")

        return write_and_crash

    for method_name in ["append", "replace_partitions", "add_edition", "overwrite"]:
        monkeypatch.setattr(Warehouse, method_name, make_crashing_write(method_name))


def restart_until_done(job):
    """Retry a job after simulated crashes and return its result, asserting that it crashed at least once."""
    for attempt in range(16):
        try:
            result = job()
        except (StreamingQueryException, OSError) as error:
            assert "made-up crash" in str(error)
        else:
            assert attempt > 0
            return result
    raise AssertionError("The stream never got through.")


def test_only_newer_forecast_replaces_published_batch(spark, inputs, tmp_path, out_dir):
    landing_zone = LandingZone(
        inputs(station_listings=[samples.make_station_listing(1)]),
        tmp_path,
        ["forecast_docs"],
    )
    forecast = samples.make_weather_document([samples.make_hourly_entry(1383440400)])

    def land_and_score(batch_id, document):
        landing_zone.land("forecast_docs", [(batch_id, "Cove", document)])
        return to_sorted_rows(
            scoring.stream_forecast_scoring(spark, landing_zone.path, out_dir).select(
                "batch_id", "published"
            )
        )

    assert land_and_score("b", forecast) == [("b", True)]
    assert land_and_score("a", forecast) == [("a", False), ("b", True)]
    assert land_and_score("b", forecast) == [("a", False), ("b", True)]
    assert land_and_score("d", "{cut off") == [("a", False), ("b", True)]
    assert land_and_score("c", forecast) == [("a", False), ("b", False), ("c", True)]
    rejects_df = spark.read.parquet(f"{out_dir}/streams/scoring/rejects/forecast_docs")
    assert_same_rows(rejects_df.select("batch_id", "reason"), [("d", "not_json")])


@pytest.fixture
def forecast_backlog(inputs, tmp_path) -> LandingZone:
    """Land one forecast batch as three files, one per city, with a batch ID that needs escaping in partition paths."""
    cities = ["Cove", "Dale", "Firth"]
    listings = [
        (n, "Pier", 37.0, -122.0, 15, city, "8/6/2013", "201402")
        for n, city in enumerate(cities, 1)
    ]
    landing_zone = LandingZone(
        inputs(station_listings=listings), tmp_path, ["forecast_docs"]
    )
    for city in cities:
        landing_zone.land(
            "forecast_docs",
            [
                (
                    "run=1 at 18:00",
                    city,
                    samples.make_weather_document(
                        [samples.make_hourly_entry(1383440400)]
                    ),
                )
            ],
        )
    return landing_zone


def get_version_row_counts(spark, out_dir) -> list[int]:
    version_dirs = sorted(Path(out_dir, "streams/scoring/published").iterdir())
    return [spark.read.text(str(version_dir)).count() for version_dir in version_dirs]


def test_backlog_is_published_once(spark, forecast_backlog, out_dir):
    scoring.stream_forecast_scoring(
        spark, forecast_backlog.path, out_dir, files_per_batch=1
    )
    result_df = scoring.stream_forecast_scoring(spark, forecast_backlog.path, out_dir)
    assert (
        to_sorted_rows(result_df.select("batch_id", "published"))
        == [("run=1 at 18:00", True)] * 3
    )
    assert get_version_row_counts(spark, out_dir) == [3]


def test_restart_recovers_from_crash_before_publish_without_new_files(
    spark, forecast_backlog, out_dir, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Warehouse, "add_edition", crash)
        scoring.stream_forecast_scoring(spark, forecast_backlog.path, out_dir)
    scoring.stream_forecast_scoring(spark, forecast_backlog.path, out_dir)
    assert get_version_row_counts(spark, out_dir) == [3]


def test_processing_time_trigger_publishes_each_micro_batch(
    spark, forecast_backlog, out_dir, monkeypatch
):
    original_write = Warehouse.add_edition

    def crash_after_final_publish(warehouse, table, df, file_format):
        original_write(warehouse, table, df, file_format)
        if df.count() == 3:
            raise OSError("made-up crash")

    monkeypatch.setattr(Warehouse, "add_edition", crash_after_final_publish)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        scoring.stream_forecast_scoring(
            spark, forecast_backlog.path, out_dir, files_per_batch=1, every="1 second"
        )
    assert get_version_row_counts(spark, out_dir) == [1, 2, 3]


def count_shuffled_and_written_rows(spark, job) -> tuple[int, int]:
    """Run a job and return its shuffle-write and output row counts, including writes to intermediate files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    job()
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def test_changelog_preserves_rows_across_compactions_and_replays(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(ledger, "COMPACT_EVERY", 2)
    schema = schema_of(key=LONG, value=LONG)
    table = ledger.ChangelogTable(Warehouse(spark, out_dir), "table", schema, ["key"])
    snapshots = {
        0: [(1, 1), (2, 1)],
        1: [(1, 2), (2, 1), (3, 1)],
        2: [(2, 1), (3, 2)],
        7: [(1, 3), (2, 1)],
    }
    for micro_batch_id in [0, 1, 2, 2, 7]:
        table.revise(
            micro_batch_id,
            table.read(before=micro_batch_id),
            spark.createDataFrame(snapshots[micro_batch_id], schema),
        )
        assert_same_rows(table.read(), snapshots[micro_batch_id])
    assert len(list(Path(out_dir).glob("table/*/micro_batch=*"))) <= 4


def test_retention_removes_only_versions_written_by_current_run(spark, out_dir):
    Warehouse(spark, out_dir).add_edition("table", spark.range(1))
    warehouse = Warehouse(spark, out_dir)
    for row_count in range(2, RETAINED_VERSIONS + 4):
        warehouse.add_edition("table", spark.range(row_count))
    assert sorted(int(path.name[-8:]) for path in Path(out_dir, "table").iterdir()) == [
        1,
        4,
        5,
        6,
    ]
