"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from dockcast.llm import jaccard, prefixes
from dockcast.llm.components import connected_components
from dockcast.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from dockcast.llm.rtree import CountTree
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    build_shingles,
)


def brute_force_similar_pairs(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs)
    return [
        (i, j)
        for i, j, overlap, total_size in overlaps
        if overlap and overlap >= threshold * (total_size - overlap)
    ]


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        components = [
            merged if node in merged else component
            for node, component in enumerate(components)
        ]
    return components


@pytest.mark.parametrize("n_groups", [2, 128])
def test_count_tree_matches_brute_force(n_groups):
    rng, threshold = random.Random(0), Fraction(4, 5)
    sets = [
        set(rng.sample(range(size + 3), size))
        for size in rng.choices(range(1, 40), k=300)
    ]
    tree = CountTree([np.array(sorted(tokens)) for tokens in sets], threshold, n_groups)
    expected = brute_force_similar_pairs(sets, threshold)
    assert sorted(tuple(sorted(edge[:2])) for edge in tree.links()) == expected
    assert tree.roots().tolist() == [
        min(component) for component in find_connected_components(len(sets), expected)
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (7000, 7000),
    ]
    expected = [(node, -30) for node in range(-29, 30)] + [
        (node, 100) for node in [500, *range(101, 300)]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


@pytest.fixture(scope="module")
def rows():
    """Edge cases, a near-duplicate cluster and chain, shared boilerplate, and pairs at and just below 0.9 similarity."""
    rng = random.Random(2)
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, original, rng.randrange(3)) for _ in range(60)]
        + chain
        + [original.upper()]
    )
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(1, 12))}" for _ in range(30)
    ]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", [12, 11, 11, 10])
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, 100), (None, original)]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(3, "0.9", 3000), (5, "0.8", 1 << 19)]
)
def test_similar_groups_match_brute_force_components(
    spark, rows, width, threshold, tile_shingles
):
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    components = find_connected_components(
        len(rows), brute_force_similar_pairs(shingle_sets, Fraction(threshold))
    )
    min_doc_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    groups_df = find_similar_groups(
        make_documents_df(spark, rows), width, float(threshold), tile_shingles
    )
    assert_same_rows(
        groups_df,
        list(zip([doc_id for doc_id, _ in rows], map(len, shingle_sets), min_doc_ids)),
    )


def test_similar_pairs_match_brute_force_on_distinct_sets(spark, rows):
    texts = {doc_id: text for doc_id, text in rows if (doc_id or 0) >= 100}
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), 3, 0.9, tile_shingles=3000
    )
    sets_by_id = dict(
        sorted(
            (row.set_id, build_shingles(texts[row.doc_id], 3))
            for row in members_df.collect()
        )
    )
    set_ids = list(sets_by_id)
    sets = list(sets_by_id.values())
    edges = brute_force_similar_pairs(sets, Fraction(9, 10))
    expected = [
        (set_ids[i], set_ids[j], len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in edges
    ]
    assert_same_rows(pairs_df, expected)


@pytest.fixture
def crossing(monkeypatch):
    """Return a callable that counts the sets that needed a cross-tile comparison within their neighbourhood."""
    counts = []
    across_tiles = jaccard._NeighbourhoodTables.across_tiles

    def across_tiles_spy(tables, sets_df, members_df):
        counts.append(sets_df.count())
        return across_tiles(tables, sets_df, members_df)

    monkeypatch.setattr(jaccard._NeighbourhoodTables, "across_tiles", across_tiles_spy)
    return lambda: sum(counts)


def test_near_duplicates_and_boilerplate_need_no_cross_tile_comparisons(
    spark, monkeypatch, crossing
):
    rng = random.Random(4)
    boilerplate = generate_text(rng, 100)
    original = generate_text(rng, 120)
    texts = [f"{boilerplate} {generate_text(rng, 60)}" for _ in range(1000)] + [
        replace_random_words(rng, original, 1) for _ in range(2000)
    ]
    monkeypatch.setattr(
        prefixes, "_count_hashed", lambda *_: np.zeros((2, prefixes._NUM_COUNTERS))
    )
    groups_df = find_similar_groups(
        make_documents_df(spark, enumerate(texts)), tile_shingles=60_000
    )
    assert_same_rows(
        groups_df.drop("n_shingles"),
        [(doc_id, min(doc_id, 1000)) for doc_id in range(3000)],
    )
    assert crossing() == 0


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    expected = [(2, text), (5, "other"), (6, None), (7, ""), (None, "no id")]
    docs_df = make_documents_df(
        spark,
        [*expected, (2, text), (3, replace_random_words(rng, text, 1)), (None, text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert deduplicated_df.columns == docs_df.columns and preserves_extra_columns(
        deduplicated_df
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(make_documents_df(spark, []), threshold=0)
