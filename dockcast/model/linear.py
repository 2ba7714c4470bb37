"""Table serialization and scoring for a fitted linear model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnull, lit

from dockcast.model.scaling import STAT_TERMS, scale_features
from dockcast.operators.frames import create_local_dataframe
from dockcast.operators.joins import skew_join
from dockcast.operators.sizing import prepare_lookup, repartition_if_small
from dockcast.sources.schemas import (
    MODEL_MEASURES,
    MODEL_TERMS,
    PUBLICATION,
    SCORE_COLUMNS,
)
from dockcast.sources.warehouse import Warehouse

STATION_TERM = "station"
WEATHER_TERMS = [f"weight_{feature}" for feature in MODEL_MEASURES.values()]
WEEKDAY_TERMS = [f"weekday_{day}" for day in range(7)]
SHARED_TERMS = ["intercept", *WEATHER_TERMS, *WEEKDAY_TERMS]

# Upper bound on the number of shared weights, statistics and metadata terms in a single model.
_MAX_TERMS = 100

# Each station fans out to one row per forecast hour, so a few hundred stations per task are enough.
_STATION_BYTES_PER_TASK = 4 << 10


@dataclass(frozen=True)
class LinearModel:
    """Model weights and the feature scaling statistics used in training.

    The few `terms` shared by all stations are inlined as literals in the query plan. `station_weights` grows
    with the number of stations, so it stays a DataFrame and is joined. Missing terms and weights default to 0.
    """

    terms: Mapping[str, float | None]
    station_weights: DataFrame

    @classmethod
    def from_inputs(
        cls, saved_model: DataFrame, station_weights: DataFrame
    ) -> "LinearModel":
        """Build a model from the `saved_model` and `station_weights` input tables."""
        known_terms = saved_model.where(col("term").isin(*SHARED_TERMS, *STAT_TERMS))
        return cls(
            dict(known_terms.select("term", "term_value").collect()), station_weights
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Build a model from the output of `as_table`."""
        shared_rows = (
            table.where(isnull("station_id"))
            .select("term", "weight")
            .take(_MAX_TERMS + 1)
        )
        if len(shared_rows) > min(_MAX_TERMS, len(dict(shared_rows))):
            raise ValueError("The table holds more than one model.")
        return cls(
            dict(shared_rows),
            table.where(col("term") == STATION_TERM).select("station_id", "weight"),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str) -> "LinearModel":
        """Load the latest model saved to `table_name`."""
        return cls.from_table(warehouse.read_edition(table_name, MODEL_TERMS))

    def save(self, warehouse: Warehouse, table_name: str) -> "LinearModel":
        """Atomically replace the saved weights and statistics, and return the reloaded model."""
        warehouse.add_edition(table_name, self.as_table())
        return self.load(warehouse, table_name)

    def with_terms(self, terms: Mapping[str, float | None]) -> "LinearModel":
        """Return a copy of the model with additional terms, such as scaling statistics."""
        return LinearModel({**self.terms, **terms}, self.station_weights)

    def as_table(self) -> DataFrame:
        """Return one row per shared term, with a null `station_id`, and one `station` row per station."""
        shared_rows = [(term, None, value) for term, value in self.terms.items()]
        station_df = self.station_weights.select(
            lit(STATION_TERM).alias("term"), "station_id", "weight"
        )
        return (
            create_local_dataframe(station_df.sparkSession, shared_rows, MODEL_TERMS)
            .coalesce(1)
            .unionByName(station_df)
        )

    def weights(self) -> DataFrame:
        """Return the weight rows of `as_table`, excluding the statistics."""
        return self.as_table().where(col("term").isin(STATION_TERM, *SHARED_TERMS))

    def term(self, name: str) -> float:
        """Return the value of a shared term, or 0 if it is missing or null."""
        return self.terms.get(name) or 0.0

    def score(self, observations: DataFrame) -> DataFrame:
        """Scale the weather features of station observations, and add `margin` and `prediction`."""
        return _with_prediction(
            self._prepared(observations).join(
                prepare_lookup(self.station_weights), "station_id", "left"
            )
        )

    def score_forecast(
        self, forecast: DataFrame, current_stations: DataFrame
    ) -> DataFrame:
        """Return a prediction for each station and each forecast hour in its city.

        Weather terms are summed per city and weights are looked up per station before the fan-out
        join, so each output row needs only one addition.
        """
        stations = current_stations.select(
            "station_id", "station_name", "city", "dock_count"
        )
        stations = repartition_if_small(stations, "station_id", _STATION_BYTES_PER_TASK)
        with_weights = stations.join(self.station_weights, "station_id", "left")
        return _with_prediction(
            skew_join(with_weights, self._prepared(forecast), ["city"])
        ).select(*PUBLICATION.names)

    def _prepared(self, df: DataFrame) -> DataFrame:
        return scale_features(df, self.terms).withColumn(
            "margin", self._shared_margin()
        )

    def _shared_margin(self) -> Column:
        margin = self.term("intercept") + get(
            lit([self.term(t) for t in WEEKDAY_TERMS]), col("day_of_week")
        )
        for term, column in zip(WEATHER_TERMS, SCORE_COLUMNS):
            margin = margin + self.term(term) * col(column)
        return margin


def _with_prediction(df: DataFrame) -> DataFrame:
    scored = df.withColumn("margin", col("margin") + coalesce("weight", lit(0.0))).drop(
        "weight"
    )
    return scored.withColumn("prediction", (col("margin") > 0).cast("int"))
