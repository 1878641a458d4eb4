import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallystar.llm import queries
from tallystar.llm.simhash import find_spanning_edges
from tallystar.llm.vantage_tree import HammingIndex, hamming_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    generate_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(points, edges) -> set[frozenset]:
    component_by_point = {point: {point} for point in points}
    for a, b in edges:
        if component_by_point[a] is not component_by_point[b]:
            component_by_point[a] |= component_by_point[b]
            component_by_point.update(
                dict.fromkeys(component_by_point[b], component_by_point[a])
            )
    return set(map(frozenset, component_by_point.values()))


def generate_clustered_points(count: int) -> np.ndarray:
    """Generate fingerprints from a dense hypercube and random walks of 1-3 bit flips per step."""
    rng, points = random.Random(1), set(range(128))
    while len(points) < count:
        point = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            points.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
    return np.array(sorted(points), np.uint64).view(np.int64)


def find_near_pairs(points: np.ndarray, reach: int) -> list[tuple[int, int]]:
    left, right = np.nonzero(hamming_distance(points[:, None], points) <= reach)
    return sorted(
        (a, b) for a, b in zip(points[left].tolist(), points[right].tolist()) if a < b
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    original = generate_text(rng, 3000)
    near_duplicates = [
        (500 + i, f"{original} {generate_text(rng, i)}", "a") for i in range(25)
    ]
    return [
        *generate_rows(40),
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (600, original.upper(), "b"),
        generate_long_row(70_000),
    ]


@pytest.fixture(scope="module")
def components(rows) -> list[list[tuple]]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    points = {point for _, point in fingerprints}
    edges = [(a, b) for a in points for b in points if (a ^ b).bit_count() <= 2]
    return [
        [row for row in fingerprints if row[1] in component]
        for component in reference_components(points, edges)
    ]


def min_member_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_hamming_index_finds_each_near_pair_once(reach):
    points = generate_clustered_points(1500)
    pairs = np.vstack(
        list(HammingIndex(points, leaf_size=4).pairs(points, reach, members=True))
    )
    assert sorted(map(tuple, np.sort(pairs).tolist())) == find_near_pairs(points, reach)


def test_spanning_edges_preserve_connectivity_across_shards(spark):
    points = generate_clustered_points(3000)
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.tolist() * 2], "fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance=2, shard_points=100
    ).collect()
    assert reference_components(points.tolist(), edges) == reference_components(
        points.tolist(), find_near_pairs(points, 2)
    )


def test_components_match_brute_force(spark, tmp_path, rows, components):
    assert any(len({point for _, point in members}) > 2 for members in components)
    assert collect_multiset(
        queries.simhash_components(spark, write_corpus(tmp_path, rows))
    ) == Counter(
        (doc_id, f"{point:016x}", min_member_id(members))
        for members in components
        for doc_id, point in members
    )


def test_keeps_one_document_per_component(spark, rows, components):
    docs = make_documents_df(spark, rows)
    deduped_df = queries.similar_documents(docs).kept_documents()
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (min_member_id(members),) for members in components
    )


def test_empty_table_returns_no_components(spark, tmp_path):
    assert queries.simhash_components(spark, write_corpus(tmp_path, [])).count() == 0


def test_deduplication_shuffles_document_text_once(
    spark, tmp_path, as_if_large, capsys
):
    docs = queries.read_table(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    queries.similar_documents(docs).kept_documents().explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert sum("Exchange" in node and "document#" in node for node in plan_nodes) == 1
