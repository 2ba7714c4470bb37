"""Station listing operators. Each release is a full snapshot, so a station ID can have several versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    avg,
    col,
    collect_set,
    count,
    desc,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from dockcast.functions.labels import city_key
from dockcast.functions.parsing import us_date
from dockcast.operators.frames import keep_first_per_key

_VERSION_COLUMNS = ["station_id", "station_name", "latitude", "longitude", "dock_count"]

# Duplicate listings of a station within a release are ranked by these columns in descending order.
_TIE_BREAKERS = [
    "dock_count",
    "station_name",
    "landmark",
    "latitude",
    "longitude",
    "installed_text",
]

# Maps each change flag to the columns compared between releases.
_CHANGE_FLAGS = {
    "renamed": ["station_name"],
    "moved": ["latitude", "longitude"],
    "resized": ["dock_count"],
    "city_changed": ["landmark"],
}


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add `city` (the join key for weather data) and `installed_date`."""
    return listings.withColumns(
        {
            "city": city_key(col("landmark")),
            "installed_date": us_date(col("installed_text")),
        }
    )


def get_latest_listings(
    listings: DataFrame, tie_breakers: Sequence[str] = _TIE_BREAKERS
) -> DataFrame:
    """Return one listing per station, from the latest release that includes it."""
    sort_order = [desc(column) for column in ["release_tag", *tie_breakers]]
    latest = keep_first_per_key(parse_listings(listings), ["station_id"], sort_order)
    return latest.select(*_VERSION_COLUMNS, "city", "installed_date", "release_tag")


def get_latest_imported_listings(stored_stations: DataFrame) -> DataFrame:
    """Apply `get_latest_listings` to the combined table of all sources, comparing cities by key to break ties."""
    return get_latest_listings(
        stored_stations,
        [
            "dock_count",
            "station_name",
            "city",
            "latitude",
            "longitude",
            "installed_text",
        ],
    )


def get_station_cities(listings: DataFrame) -> DataFrame:
    """Return the current `city` of each station, excluding nulls."""
    return (
        get_latest_listings(listings)
        .select("station_id", "city")
        .where(col("city").isNotNull())
    )


def get_distinct_versions(listings: DataFrame) -> DataFrame:
    """Return the distinct versions of each station across all releases."""
    return (
        parse_listings(listings)
        .select(*_VERSION_COLUMNS, "landmark", "installed_date")
        .distinct()
    )


def compute_city_centroids(listings: DataFrame) -> DataFrame:
    """Compute the mean coordinates of each city's station versions."""
    return (
        get_distinct_versions(listings)
        .groupBy("landmark")
        .agg(
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            count("*").alias("version_count"),
        )
    )


def _pair_consecutive_listings(listings: DataFrame) -> DataFrame:
    """Pair each station's listing (`after`) with the previous release's (`before`), for all but the oldest release."""
    release_tags = listings.agg(sort_array(collect_set("release_tag"))).scalar()
    release_position = array_position("tags", col("release_tag")).cast("int")
    current_release = struct(
        when(release_position > 1, col("release_tag")).alias("release_tag"),
        lit(True).alias("is_own"),
    )
    next_release = struct(
        get("tags", release_position).alias("release_tag"), lit(False).alias("is_own")
    )
    return (
        keep_first_per_key(
            listings,
            ["station_id", "release_tag"],
            [desc(column) for column in _TIE_BREAKERS],
        )
        .withColumn("tags", release_tags)
        .select(
            "station_id",
            struct(*_TIE_BREAKERS).alias("listing"),
            inline(array(current_release, next_release)),
        )
        .where(col("release_tag").isNotNull())
        .groupBy("station_id", "release_tag")
        .agg(
            any_value(when(~col("is_own"), col("listing")), True).alias("before"),
            any_value(when(col("is_own"), col("listing")), True).alias("after"),
        )
    )


def detect_changes(listings: DataFrame) -> DataFrame:
    """Detect stations that were added, removed or changed between consecutive releases."""

    def has_changed(columns: list[str]) -> Column:
        before, after = (
            struct(*[f"{side}.{column}" for column in columns])
            for side in ("before", "after")
        )
        return when(
            col("before").isNotNull() & col("after").isNotNull(), before != after
        )

    change_kind = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .when(greatest(*_CHANGE_FLAGS), "changed")
    )
    return (
        _pair_consecutive_listings(listings)
        .withColumns(
            {flag: has_changed(columns) for flag, columns in _CHANGE_FLAGS.items()}
        )
        .select(
            "station_id",
            "release_tag",
            change_kind.alias("change_kind"),
            *_CHANGE_FLAGS,
        )
        .where(col("change_kind").isNotNull())
    )
