"""An exact self-join of documents by the Jaccard similarity of their word shingles.

A document is represented by its set of `width`-word shingles, with ASCII letters lower-cased. A shorter
text is a single shingle; a null text, or one without words, has the empty set and matches nothing.

Identical sets are searched only once. A single R-tree over all sets would not fit in a task, so sets
are first grouped into overlapping *neighbourhoods*: all sets that share a prefix shingle are assigned
to the one with the smallest id, their *anchor*. Any two similar sets share a neighbourhood, and most
sets need none. A large neighbourhood is split into *tiles* of about `tile_shingles` shingles. A task
indexes one or two tiles at a time in a count-vector R-tree and verifies the candidate pairs that its
bound does not prune.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from dockcast.llm.components import connected_components
from dockcast.llm.frames import (
    checkpoint,
    semi_join_on_key,
    make_text_udf,
    aggregate_for_skew_join,
    rebatch_by_key,
)
from dockcast.llm.prefixes import with_prefixes
from dockcast.llm.ragged import Ragged, rechunk_batches
from dockcast.llm.rtree import CountTree
from dockcast.llm.words import hash_shingles
from dockcast.sources.scratch import delete_materialized

TILE_SHINGLES = 1 << 19

# Fixed cost added to each set's shingle count, which bounds the number of pairs in a tile of tiny sets.
_SET_OVERHEAD = 256
# Size of the pivots replicated to each tile of a neighbourhood, as a fraction of the tile.
_PIVOT_FRACTION = 1 / 16
_OUTPUT_BATCH_ROWS = 1 << 14


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _filter_shared_shingles(postings: DataFrame) -> DataFrame:
    """Keep the (`set_id`, `shingle`) rows whose shingle occurs in multiple sets, with their minimum id as `anchor`."""
    id_ranges = aggregate_for_skew_join(
        postings, "shingle", anchor=F.min("set_id"), last=F.max("set_id")
    )
    return postings.join(id_ranges.where("anchor < last"), "shingle")


def _find_neighbourhood_members(prefixes: DataFrame) -> DataFrame:
    """Return the member sets of each `anchor`'s neighbourhood, excluding sets with too little prefix overlap.

    To avoid comparing near duplicates repeatedly under many anchors, each neighbourhood is reassigned
    to the smallest anchor among the neighbourhoods that its own anchor belongs to.
    """
    postings = prefixes.select("set_id", explode("prefix").alias("shingle"))
    shared_postings = checkpoint(
        _filter_shared_shingles(postings).select("set_id", "shingle")
    )
    size = col("n_shingles").alias("size")
    sets = prefixes.groupBy("set_id", size, "n_witnesses").agg(
        F.min("row_key").alias("row_key")
    )
    candidates = checkpoint(
        sets.join(shared_postings.distinct().groupBy("set_id").count(), "set_id").where(
            "count >= n_witnesses"
        )
    )
    assignments = checkpoint(
        _filter_shared_shingles(semi_join_on_key(shared_postings, candidates, "set_id"))
        .select("anchor", "set_id")
        .distinct()
    )
    min_anchors = aggregate_for_skew_join(
        assignments, "set_id", least=F.min("anchor")
    ).withColumnRenamed("set_id", "anchor")
    merged = (
        assignments.join(min_anchors, "anchor")
        .select(col("least").alias("anchor"), "set_id")
        .distinct()
    )
    members = checkpoint(
        merged.join(candidates.select("set_id", "size", "row_key"), "set_id")
    )
    delete_materialized(shared_postings, candidates, assignments)
    return members


class _NeighbourhoodTables:
    """Materialized tables for one similarity join: row summaries, neighbourhood members and member texts."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, tile_shingles: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self.width = width
        self.tile_shingles = tile_shingles
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        keyed_docs = docs.select("doc_id", "text", _row_key())
        self.rows = checkpoint(
            with_prefixes(keyed_docs, width, self.threshold).drop("text")
        )
        self.members = _find_neighbourhood_members(self.rows)
        texts = semi_join_on_key(keyed_docs.drop("doc_id"), self.members, "row_key")
        self.texts = checkpoint(texts.dropDuplicates(["row_key"]))

    def tiled(self, members: DataFrame) -> DataFrame:
        """Return the number of `tiles` needed to hold `members` for each `anchor`."""
        n_tiles = ceil(F.sum(col("size") + _SET_OVERHEAD) / self.tile_shingles)
        return aggregate_for_skew_join(
            members, "anchor", tiles=least(n_tiles, count("*"))
        )

    def around_pivots(self) -> DataFrame:
        """Assign members to one `cell` per tile.

        The sets with the smallest ids, effectively a small random sample, are replicated to every tile as pivots.
        """
        relative_rank = (col("set_id").cast("double") - col("anchor")) / (
            2.0**63 - col("anchor")
        )
        assigned_tile = array(pmod("set_id", "tiles"))
        all_tiles = sequence(lit(0), col("tiles") - 1)
        tile = explode(
            when(relative_rank * col("tiles") < _PIVOT_FRACTION, all_tiles).otherwise(
                assigned_tile
            )
        )
        tiled_members = self.members.join(
            self.tiled(self.members), "anchor"
        ).withColumn("tile", tile)
        return tiled_members.withColumn("cell", xxhash64("anchor", "tile"))

    def without_outsiders(self, members: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with the rest of their neighbourhood to reach the threshold.

        This removes texts that share only boilerplate, in linear time.
        """
        width, threshold = self.width, self.threshold
        shingle_set = make_text_udf(
            lambda texts: hash_shingles(texts, width).distinct().to_arrow(),
            "array<long>",
        )("text")
        postings = members.join(self.texts, "row_key").select(
            "anchor", "set_id", explode_outer(shingle_set)
        )
        id_ranges = postings.groupBy("anchor", "col").agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        )
        unshared_counts = (
            id_ranges.where("set_id = last").groupBy("anchor", "set_id").count()
        )
        is_candidate = (
            col("size") - zeroifnull("count")
        ) * threshold.denominator >= col("size") * threshold.numerator
        return (
            members.join(unshared_counts, ["anchor", "set_id"], "left")
            .where(is_candidate)
            .drop("count")
        )

    def across_tiles(self, subset: DataFrame, members: DataFrame) -> DataFrame:
        """Build cells that pair each tile of a `subset` of `members` with each tile of `members` in the same neighbourhood."""
        grid_shape = (
            self.tiled(subset)
            .toDF("anchor", "height")
            .join(self.tiled(members).toDF("anchor", "width"), "anchor")
        )

        def replicate_tiles(
            sets: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            replicas = sets.join(grid_shape, "anchor").withColumn(
                replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
            )
            return replicas.withColumn(hash_axis, pmod("set_id", hash_axis))

        cells = replicate_tiles(subset, "height", "width").unionByName(
            replicate_tiles(members, "width", "height")
        )
        return cells.withColumn(
            "cell", xxhash64("anchor", "height", "width")
        ).distinct()

    def search(
        self,
        cells: DataFrame,
        query_tree: Callable[[CountTree, list[int]], Iterator],
        schema: str,
    ) -> DataFrame:
        """Run `query_tree` on each cell's R-tree and sorted set ids, prepending `anchor` to each result row."""
        width = self.width
        threshold = self.threshold
        names = StructType.fromDDL(schema).names

        def with_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.drop_columns("text").append_column(
                "set", hash_shingles(batch["text"], width).distinct().to_arrow()
            )

        def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for cell in rebatch_by_key(
                map(with_shingle_sets, rechunk_batches(batches)), "cell"
            ):
                tree, anchor = (
                    CountTree(Ragged.from_arrow(cell["set"]).rows(), threshold),
                    cell["anchor"][0].as_py(),
                )
                yield from (
                    (anchor, *row)
                    for row in query_tree(tree, cell["set_id"].to_pylist())
                )

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = iter_results(batches)
            while rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
                yield pa.record_batch(
                    [np.array(column) for column in zip(*rows)], names=names
                )

        cell_texts = cells.join(self.texts, "row_key").select(
            "cell", "anchor", "set_id", "text"
        )
        by_cell = cell_texts.repartition("cell").sortWithinPartitions("cell", "set_id")
        return checkpoint(by_cell.mapInArrow(search_cells, schema))


def _iter_spanning_edges(tree: CountTree, set_ids: list[int]) -> Iterator[tuple]:
    return (
        (set_ids[member], set_ids[root])
        for member, root in enumerate(tree.roots().tolist())
        if member != root
    )


def _iter_all_edges(tree: CountTree, set_ids: list[int]) -> Iterator[tuple]:
    return (
        (*sorted([set_ids[first], set_ids[second]]), similarity)
        for first, second, similarity in tree.links()
    )


def _assign_groups(
    docs: DataFrame, width: int, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `n_shingles`, with the `root` that identifies its group.

    Pivots connect near duplicates across tiles. Only members outside the largest resulting component
    need to be compared with the other tiles of their neighbourhood, so a very large group of near
    duplicates takes linear time.
    """
    tables = _NeighbourhoodTables(docs, width, threshold, tile_shingles)
    schema = "anchor long, set_id long, root long"
    join_keys = ["anchor", "set_id"]
    edges = tables.search(tables.around_pivots(), _iter_spanning_edges, schema)
    multi_tile_members = tables.members.join(
        tables.tiled(tables.members).where("tiles > 1"), "anchor", "left_semi"
    )
    largest_components = aggregate_for_skew_join(
        edges.groupBy("anchor", "root").count(),
        "anchor",
        root=F.max(struct("count", "root"))["root"],
    )
    connected = edges.join(largest_components, ["anchor", "root"]).withColumn(
        "set_id", explode(array("set_id", "root"))
    )
    unresolved = checkpoint(multi_tile_members.join(connected, join_keys, "left_anti"))
    intermediates = [tables.rows, tables.members, tables.texts, unresolved, edges]
    if not unresolved.isEmpty():
        candidates = checkpoint(
            tables.without_outsiders(
                multi_tile_members.join(tables.tiled(unresolved), "anchor", "left_semi")
            )
        )
        cells = tables.across_tiles(
            candidates.join(unresolved, join_keys, "left_semi"), candidates
        )
        cross_tile_edges = tables.search(cells, _iter_spanning_edges, schema)
        edges = edges.union(cross_tile_edges)
        intermediates = [*intermediates, candidates, cross_tile_edges]
    roots = connected_components(edges.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )

    node_id = when(col("n_shingles") > 0, col("set_id")).otherwise(col("row_key"))
    assignments = tables.rows.withColumn("set_id", node_id).join(
        roots, "set_id", "left"
    )
    assignments = checkpoint(
        assignments.select(
            "doc_id", "row_key", "n_shingles", coalesce("root", "set_id").alias("root")
        )
    )
    delete_materialized(*intermediates)
    return assignments


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    Two documents are connected if their similarity is at least `threshold`, and `component_id` is the
    smallest `doc_id` in the connected component. Rows with a null or duplicate id are matched like any
    others; `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    assignments = _assign_groups(docs, width, threshold, tile_shingles)
    groups = aggregate_for_skew_join(assignments, "root", component_id=F.min("doc_id"))
    return assignments.join(groups, "root").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each group from `find_similar_groups`.

    A hash of the text breaks ties. Rows without words are deduplicated only if both id and text match.
    """
    first_row_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    canonical_keys = (
        _assign_groups(docs, width, threshold, tile_shingles)
        .groupBy("root")
        .agg(first_row_key.alias("row_key"))
    )
    keyed_docs = docs.select(struct("*").alias("doc"), _row_key())
    return (
        keyed_docs.join(canonical_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows of `docs` to sets.

    The first table has `first_set`, `second_set` and `similarity`; the second has `doc_id`, `set_id` and
    `n_shingles`. Exact duplicates share a set and are not expanded into pairs. The pair count is still
    quadratic in the number of distinct near duplicates, so prefer `find_similar_groups` if groups are enough.
    """
    tables = _NeighbourhoodTables(docs, width, threshold, tile_shingles)
    schema = "anchor long, first_set long, second_set long, similarity double"
    edges = tables.search(
        tables.across_tiles(tables.members, tables.members), _iter_all_edges, schema
    )
    delete_materialized(tables.members, tables.texts)
    return edges.drop("anchor").distinct(), tables.rows.select(
        "doc_id", "set_id", "n_shingles"
    )
