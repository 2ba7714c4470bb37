"""Fit a separate model for each group of stations, such as a city.

A small group is packed into one block and fitted entirely in one task. Large groups are split into
blocks and optimized together, one pass per iteration, with each solver's state kept in a DataFrame.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    udf,
)

from dockcast.model.blocks import BLOCK_ROWS, Block, pack, task_count
from dockcast.model.fitting import station_penalty
from dockcast.model.linear import STATION_TERM
from dockcast.model.newton import (
    HINGE,
    SEARCH,
    advance,
    give_up,
    label_weights,
    measure,
    shared_terms,
    start,
    station_weights,
)
from dockcast.operators.joins import skew_join
from dockcast.sources.scratch import materialize, delete_materialized
from dockcast.tasks import arrow_batches_of, register_pickle_by_value

register_pickle_by_value(__name__)

_log = logging.getLogger(__name__)

# Groups with at most this many rows are fitted in a single task; larger groups are split.
GROUP_BLOCK_ROWS = 100_000

# Workers hold several copies of each Arrow batch of blocks, so cap the batch size regardless of partition size.
_BATCH_BYTES = "2m"

_STUCK_TERM = "stuck"
_WEIGHT_LIST_TYPE = "array<struct<term: string, station_id: bigint, weight: double>>"


def _decode_state(state: bytes) -> np.void:
    return np.frombuffer(state, SEARCH).copy()[0]


def _initial_state(negatives: int, positives: int, station_count: int) -> bytes:
    return start(
        station_penalty(station_count), label_weights(negatives, positives, True)
    ).tobytes()


def _compute_block_sums(payload: bytes, state: bytes) -> list[float]:
    return measure(Block(payload), _decode_state(state), HINGE).tolist()


def _advance_search(solver_state: np.void, total: np.ndarray) -> np.void:
    try:
        return advance(solver_state, total, HINGE)
    except (ArithmeticError, np.linalg.LinAlgError):
        return give_up(solver_state)


def _next_state(state: bytes, total: list[float]) -> tuple[bytes, bool]:
    solver_state = _advance_search(_decode_state(state), np.array(total))
    return solver_state.tobytes(), bool(solver_state["done"])


def _shared_weight_rows(state: bytes) -> list[tuple]:
    solver_state = _decode_state(state)
    terms = shared_terms(solver_state) | (
        {_STUCK_TERM: 1.0} if solver_state["stuck"] else {}
    )
    return [(term, None, weight) for term, weight in terms.items()]


def _station_weight_rows(payload: bytes, state: bytes) -> list[tuple]:
    block = Block(payload)
    weights = station_weights(block, _decode_state(state), HINGE)
    return [
        (STATION_TERM, *pair)
        for pair in zip(block.station_ids.tolist(), weights.tolist())
    ]


def _fit_alone(payload: bytes, state: bytes) -> list[tuple]:
    block = Block(payload)
    solver_state = _decode_state(state)
    while not solver_state["done"]:
        solver_state = _advance_search(
            solver_state, measure(block, solver_state, HINGE)
        )
    return _shared_weight_rows(solver_state.tobytes()) + _station_weight_rows(
        payload, solver_state.tobytes()
    )


def _apply_udf(func, return_type: str, *columns: str) -> Column:
    """Apply `func` as a UDF. It runs once per block or group, so the call overhead is amortized over many rows."""
    return udf(func, return_type, useArrow=True)(*columns)


def _iterate_until_done(
    blocks: DataFrame, states: DataFrame, group_col: str
) -> DataFrame:
    """Run solver iterations until every multi-block group is done, and return the final states."""
    states = states.select(group_col, "state", lit(False).alias("done"))
    while not (active := states.where(~col("done"))).isEmpty():
        totals = (
            skew_join(blocks, active, [group_col])
            .select(
                group_col,
                posexplode_outer(
                    _apply_udf(_compute_block_sums, "array<double>", "block", "state")
                ),
            )
            .groupBy(group_col, "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy(group_col)
            .agg(
                sort_array(collect_list(struct("pos", "total")))["total"].alias("total")
            )
        )
        updated = active.join(totals, group_col).withColumn(
            "next",
            _apply_udf(_next_state, "state binary, done boolean", "state", "total"),
        )
        previous = states
        states = materialize(
            updated.select(group_col, "next.*").unionByName(states.where("done"))
        )
        delete_materialized(previous)
    return states


def fit_per_group(
    labelled: DataFrame, group_col: str, block_rows: int = GROUP_BLOCK_ROWS
) -> DataFrame:
    """Fit a class-balanced classifier for each value of `group_col` that has both classes.

    Returns the group column, `term`, `station_id` and `weight`. Supports any number of groups of any size.
    A group that fails to converge keeps its best weights so far and is logged, without affecting the others.
    """
    group_sizes = labelled.groupBy(group_col).agg(
        count_if(col("label") == 0).alias("negatives"),
        count_if(col("label") == 1).alias("positives"),
        count_distinct("station_id").alias("station_count"),
        ceil(count("*") / block_rows).alias("block_count"),
    )
    group_sizes = materialize(
        group_sizes.where((col("negatives") > 0) & (col("positives") > 0))
    )
    states = group_sizes.withColumn(
        "state",
        _apply_udf(_initial_state, "binary", "negatives", "positives", "station_count"),
    )
    with_block_count = skew_join(
        labelled, group_sizes.select(group_col, "block_count"), [group_col]
    )
    num_tasks = task_count(labelled, labelled.count() // BLOCK_ROWS)
    blocks = pack(
        with_block_count, col("block_count"), num_tasks, [group_col, "block_count"]
    ).persist()
    is_multi_block = col("block_count") > 1

    def compute_weights(df: DataFrame, func, *columns: str) -> DataFrame:
        return df.select(
            group_col, inline_outer(_apply_udf(func, _WEIGHT_LIST_TYPE, *columns))
        )

    try:
        with arrow_batches_of(labelled.sparkSession, _BATCH_BYTES):
            multi_block_df = blocks.where(is_multi_block)
            final_states = _iterate_until_done(
                multi_block_df, states.where(is_multi_block), group_col
            )
            single_block_df = blocks.where(~is_multi_block).join(
                states.select(group_col, "state"), group_col
            )
            weights = materialize(
                compute_weights(single_block_df, _fit_alone, "block", "state")
                .unionByName(
                    compute_weights(final_states, _shared_weight_rows, "state")
                )
                .unionByName(
                    compute_weights(
                        skew_join(multi_block_df, final_states, [group_col]),
                        _station_weight_rows,
                        "block",
                        "state",
                    )
                )
            )
    finally:
        blocks.unpersist()
    if unconverged := weights.where(col("term") == _STUCK_TERM).take(10):
        _log.warning(
            "No proof of a near-least cost for groups such as %s",
            [row[group_col] for row in unconverged],
        )
    return weights.where(col("term") != _STUCK_TERM)
