"""Jobs that process the dock status feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.defaults import TIME_ZONE
from dockcast.operators import availability, downtime, observations, spells, status
from dockcast.plans.dataset import Dataset
from dockcast.sources.scratch import materialize, delete_materialized
from dockcast.sources.warehouse import Warehouse, get_partition_values
from dockcast.tasks import run_concurrently


def status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and store all valid readings for reports that need finer granularity than hourly samples."""
    readings_df = Dataset(spark, data_dir)["status_readings"]
    warehouse = Warehouse.at(spark, out_dir)
    history_df, _ = run_concurrently(
        spark,
        lambda: warehouse.overwrite_by_month(
            "status_history", status.parse_valid_readings(readings_df)
        ),
        lambda: warehouse.quarantine(
            "status_readings", status.get_rejected_readings(readings_df)
        ),
    )
    return history_df


def merge_status_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    release_tag: str | None = None
) -> DataFrame:
    """Upsert one release, or all sequentially, into a history table with one row per station and second.

    Only the affected date partitions are rewritten. The merge is idempotent and order-independent.
    """
    readings_df = Dataset(spark, data_dir)["status_readings"]
    warehouse = Warehouse.at(spark, out_dir)
    table = "merged_status"
    columns = ["station_id", "reported_at", *status.COUNT_COLUMNS, "release_tag"]
    history_df = status.parse_valid_readings(readings_df).select(*columns, "local_date")

    def upsert_releases() -> None:
        updates_df = (
            history_df
            if release_tag is None
            else history_df.where(col("release_tag") == release_tag)
        )
        staged_df = materialize(updates_df.sortWithinPartitions("release_tag"))
        for tag in get_partition_values(staged_df, "release_tag"):
            warehouse.upsert(
                table,
                staged_df.where(col("release_tag") == tag),
                "local_date",
                status.with_corrections,
            )
        delete_materialized(staged_df)

    run_concurrently(
        spark,
        upsert_releases,
        lambda: warehouse.quarantine(
            "status_readings", status.get_rejected_readings(readings_df)
        ),
    )
    return warehouse.read_or_empty(table, history_df.schema).select(*columns)


def status_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct hourly reading to the cities and dock counts listed for its station."""
    data = Dataset(spark, data_dir)
    return observations.join_distinct_listings(
        status.sample_hourly_readings(data["status_readings"]), data["station_listings"]
    )


def status_with_release_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its station's listing from the same release."""
    data = Dataset(spark, data_dir)
    return observations.join_release_listings(
        data["status_readings"], data["station_listings"]
    )


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median available bikes and docks, and the shortage rate of each, by date and station name."""
    data = Dataset(spark, data_dir)
    return availability.aggregate_daily_by_station_name(
        status.with_times(data["status_readings"]), data["station_listings"]
    )


def approx_availability_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily medians of available bikes and docks per city, using bounded memory."""
    data = Dataset(spark, data_dir)
    return availability.compute_daily_city_medians(
        data["status_readings"], data.station_cities()
    )


def station_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's availability by day of week and hour of day."""
    return availability.compute_weekly_profile(
        Dataset(spark, data_dir).trusted_readings()
    )


def empty_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every continuous interval in which a station had no bikes or no free docks."""
    return spells.merge_daily_runs(
        spells.daily_runs(Dataset(spark, data_dir).trusted_readings())
    ).drop("is_open")


def daily_shortage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily time with no bikes or no docks, accounting for irregular reporting intervals."""
    return downtime.compute_daily_downtime(Dataset(spark, data_dir).trusted_readings())


def status_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each station's feed and count the hourly samples missed as a result."""
    return spells.find_feed_gaps(
        status.parse_valid_readings(Dataset(spark, data_dir)["status_readings"])
    )


def dock_capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported capacity (bikes plus free docks) with its listed dock count."""
    data = Dataset(spark, data_dir)
    return availability.audit_dock_capacity(
        data["status_readings"], data["station_listings"]
    )


def availability_by_conditions(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compare shortage rates by weather condition, using all readings rather than hourly samples."""
    data = Dataset(spark, data_dir, time_zone)
    return availability.aggregate_by_weather(
        data["status_readings"], data.station_cities(), data.weather()
    )
