"""Exact nearest-neighbour join that avoids a cross join of points and sites.

Sites are grouped into bounding boxes, and a point is compared only with the sites in boxes that could
contain a closer site than its current best. Up to `MAX_BROADCAST_SITES` sites are broadcast, so
points are not shuffled. Above that threshold, the cells of the finest grid that roughly fits it are
broadcast instead. Points are then equi-joined to the sites in their sparse candidate cells, and only
points near a dense cell are searched on finer grids.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.operators.joins import skew_join
from dockcast.sources.scratch import materialize, delete_materialized
from dockcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BROADCAST_SITES = 100_000

_SITES_PER_CELL = 32
_CELL_SPLIT_FACTOR = 4

# At this level the cell width reaches the limit of double precision.
_MAX_GRID_LEVEL = 26

# Squared distances within floating-point error of the minimum are treated as ties.
_RELATIVE_TOLERANCE_FACTOR = 1 + 1e-6
_ABSOLUTE_TOLERANCE = 1e-24


class _Extents(NamedTuple):
    """The bounding box corners and one sample site position for each site or grid cell."""

    low: np.ndarray
    high: np.ndarray
    sample: np.ndarray


def find_nearest_candidates(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    axes: Sequence[tuple[str, str]],
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Pair each point with its nearest site, including any ties within floating-point tolerance.

    `axes` holds a (point column, site column) pair for each Euclidean coordinate, and `point_key`
    uniquely identifies a point. Site positions must be distinct. The caller must break ties.
    """
    site_table = sites.limit(max_broadcast_sites + 1).toArrow()
    if site_table.num_rows <= max_broadcast_sites:
        positions = np.column_stack(
            [site_table[column].to_numpy() for _, column in axes]
        )
        return _search_by_broadcast(
            points,
            axes,
            _Extents(positions, positions, positions),
            site_table,
            sites.schema,
        )
    return _search_by_grid_joins(points, sites, point_key, axes, max_broadcast_sites)


def _reach(squared_distance):
    return squared_distance * _RELATIVE_TOLERANCE_FACTOR + _ABSOLUTE_TOLERANCE


def _split_into_boxes(
    positions: np.ndarray, indices: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the sites along their widest axis until each box has at most `size` sites."""
    if len(indices) > size:
        box_positions = positions[indices]
        sorted_indices = indices[
            np.argsort(box_positions[:, np.ptp(box_positions, axis=0).argmax()])
        ]
        for half in np.array_split(sorted_indices, 2):
            yield from _split_into_boxes(positions, half, size)
    elif len(indices):
        yield indices


def _squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return ((points - points.clip(low, high)) ** 2).sum(axis=-1)


def _find_candidate_pairs(
    points: np.ndarray, extents: _Extents, boxes: list[np.ndarray]
) -> np.ndarray:
    """Return paired indices of points and the extents that could contain their nearest site."""
    low, high, sample = extents

    def compute_min_sample_dist(indices: np.ndarray, box: np.ndarray) -> np.ndarray:
        return ((points[indices, None] - sample[box]) ** 2).sum(axis=2).min(axis=1)

    box_dist = np.stack(
        [
            _squared_distance_to_box(
                points, low[box].min(axis=0), high[box].max(axis=0)
            )
            for box in boxes
        ]
    )
    nearest_box = box_dist.argmin(axis=0)
    best_dist = np.empty(len(points))
    for box_index, box in enumerate(boxes):
        point_indices = np.flatnonzero(nearest_box == box_index)
        best_dist[point_indices] = compute_min_sample_dist(point_indices, box)

    pairs, pair_dists = [], []
    for box_index, box in enumerate(boxes):
        point_indices = np.flatnonzero(box_dist[box_index] <= _reach(best_dist))
        best_dist[point_indices] = np.minimum(
            best_dist[point_indices], compute_min_sample_dist(point_indices, box)
        )
        extent_dist = _squared_distance_to_box(
            points[point_indices, None], low[box], high[box]
        )
        rows, columns = np.nonzero(
            extent_dist <= _reach(best_dist[point_indices, None])
        )
        pairs.append([point_indices[rows], box[columns]])
        pair_dists.append(extent_dist[rows, columns])
    pairs = np.concatenate(pairs, axis=1)
    return pairs[:, np.concatenate(pair_dists) <= _reach(best_dist[pairs[0]])]


def _search_by_broadcast(
    points: DataFrame,
    axes: Sequence[tuple[str, str]],
    extents: _Extents,
    labels: pa.Table,
    label_schema: StructType,
) -> DataFrame:
    """Join each point to the `labels` row of every extent that could contain its nearest site."""
    boxes = list(
        _split_into_boxes(
            extents.sample,
            np.arange(labels.num_rows),
            max(8, math.isqrt(labels.num_rows)),
        )
    )
    label_columns = [column.combine_chunks() for column in labels.columns]
    output_names = [*points.columns, *label_schema.names]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if boxes:
                positions = np.column_stack(
                    [batch[column].to_numpy() for column, _ in axes]
                )
                point_indices, label_indices = _find_candidate_pairs(
                    positions, extents, boxes
                )
                matched_labels = [
                    column.take(label_indices) for column in label_columns
                ]
                yield pa.record_batch(
                    [*batch.take(point_indices).columns, *matched_labels], output_names
                )

    return points.mapInArrow(
        search_batches, StructType([*points.schema, *label_schema]).toNullable()
    )


def _sum_of_squares(differences: Sequence[Column]) -> Column:
    return reduce(add, [difference * difference for difference in differences])


def _search_by_grid_joins(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    axes: Sequence[tuple[str, str]],
    max_cells: int,
) -> DataFrame:
    """Find each point's nearest sites by subdividing its candidate grid cells until they contain few sites.

    A cell is pruned when the bounding box of its sites is farther away than another cell's sample site.
    """
    sites = materialize(sites)
    site_axes = [column for _, column in axes]
    grid_origin, width = sites.agg(
        array(*map(F.min, site_axes)),
        array_max(array(*[F.max(a) - F.min(a) for a in site_axes])),
    ).first()
    root_width = 2.0 ** math.frexp(width)[1]
    point_window = Window.partitionBy(*point_key)

    def compute_cell_id(level: int | Column) -> Column:
        cell_width = root_width / F.pow(_CELL_SPLIT_FACTOR, lit(level))
        return array(
            *[
                floor((col(axis) - low) / cell_width)
                for axis, low in zip(site_axes, grid_origin)
            ]
        )

    def prune_candidates(
        pairs: DataFrame, lower_bound: Column, upper_bound: Column
    ) -> DataFrame:
        bounded = pairs.withColumn(
            "_reach", _reach(F.min(upper_bound).over(point_window))
        )
        return bounded.where(lower_bound <= col("_reach")).drop("_reach")

    box_dist = _sum_of_squares(
        [
            greatest(col(f"_low.{s}") - col(p), col(p) - col(f"_high.{s}"), lit(0.0))
            for p, s in axes
        ]
    )
    sample_dist = _sum_of_squares([col(p) - col(f"_sample.{s}") for p, s in axes])
    site_dist = _sum_of_squares([col(p) - col(s) for p, s in axes])
    cell_aggs = [
        struct(*[F.min(axis).alias(axis) for axis in site_axes]).alias("_low"),
        struct(*[F.max(axis).alias(axis) for axis in site_axes]).alias("_high"),
        F.min(struct(*site_axes)).alias("_sample"),
        F.count("*").alias("_sites"),
    ]

    levels = sites.withColumn("_level", explode(sequence(lit(1), lit(_MAX_GRID_LEVEL))))
    cell_counts = (
        levels.groupBy("_level")
        .agg(approx_count_distinct(xxhash64(compute_cell_id(col("_level")))))
        .collect()
    )
    level = max(
        (level for level, count in cell_counts if count <= max_cells), default=0
    )
    cells = sites.groupBy(compute_cell_id(level).alias("_cell")).agg(*cell_aggs)
    cell_table = cells.toArrow()
    labels = ["_cell", "_sites"]
    extents = _Extents(
        *[
            np.column_stack(cell_table[name].flatten())
            for name in ["_low", "_high", "_sample"]
        ]
    )
    frontier = materialize(
        _search_by_broadcast(
            points,
            axes,
            extents,
            cell_table.select(labels),
            cells.select(labels).schema,
        )
    )

    level_matches = []
    while True:
        is_dense = (col("_sites") > _SITES_PER_CELL) & lit(level < _MAX_GRID_LEVEL)
        cell_sites = sites.withColumn("_cell", compute_cell_id(level))
        dense_cells = frontier.where(is_dense).drop("_sites")
        pairs = skew_join(frontier.where(~is_dense), cell_sites, ["_cell"]).drop(
            *labels
        )
        level_matches.append(materialize(prune_candidates(pairs, site_dist, site_dist)))
        if dense_cells.isEmpty():
            break
        level += 1
        dense_cell_sites = cell_sites.join(
            dense_cells.select("_cell").distinct(), "_cell", "left_semi"
        )
        child_cells = dense_cell_sites.groupBy(
            "_cell", compute_cell_id(level).alias("_child")
        ).agg(*cell_aggs)
        candidate_cells = prune_candidates(
            skew_join(dense_cells, child_cells, ["_cell"]), box_dist, sample_dist
        )
        previous_frontier = frontier
        frontier = materialize(
            candidate_cells.select(
                *points.columns, col("_child").alias("_cell"), "_sites"
            )
        )
        delete_materialized(previous_frontier)
    nearest = materialize(
        prune_candidates(
            reduce(DataFrame.unionByName, level_matches), site_dist, site_dist
        )
    )
    delete_materialized(sites, frontier, *level_matches)
    return nearest
