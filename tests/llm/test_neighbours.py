import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar.llm import neighbours, queries
from tests.llm.corpus import write_corpus


def make_embeddings_table(
    rows: list[tuple], element_type: pa.DataType = pa.float32()
) -> pa.Table:
    return pa.table(
        {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(element_type)),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in ("score", "width")
            },
        }
    )


def check_and_compute_recall(
    result_df, vectors: np.ndarray, query_stride: int
) -> float:
    """Validate scores and ranking against brute-force search, and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = result_df.toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert result_df.query_id.unique().tolist() == list(
        range(0, len(vectors), query_stride)
    )
    for query_id, rows in result_df.groupby("query_id"):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert rows.score.tolist() == pytest.approx(scores[rows.vec_id], abs=1e-12)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:5]))
    return hits / len(result_df)


def test_recall_across_shards_with_duplicates_and_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    vectors[:2000] = vectors[0]
    vectors[2000:3000] = vectors[2000] + rng.normal(size=(1000, 32)) / 20
    vectors = rng.permutation(vectors).astype(np.float32)
    embeddings_df = spark.createDataFrame(
        make_embeddings_table(list(enumerate(vectors.tolist())))
    )
    index = neighbours.build_index(embeddings_df, shard_vectors=1500)
    assert index.graphs.count() == 3 and index.members.count() == len(vectors)
    result_df = index.search(embeddings_df.where("vec_id % 20 = 0"), k=5, breadth=64)
    assert check_and_compute_recall(result_df, vectors.astype(np.float64), 20) >= 0.97


def test_recall_on_sample_data(spark, sample_data):
    embeddings = pq.read_table(sample_data / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    result_df = queries.nearest_neighbours(spark, str(sample_data / "sf0.1"))
    assert (
        check_and_compute_recall(
            result_df, np.array(embeddings["embedding"].to_pylist()), 50
        )
        >= 0.97
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    rows = [
        *zip(range(100, 1000, 50), invalid_vectors),
        (None, [1, 0]),
        (0, [1, 0]),
        (7, [2e300, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [-1e-300, 0]),
        (50, [1, 0, 0]),
    ]
    folder = write_corpus(
        tmp_path, [], embeddings=make_embeddings_table(rows, pa.float64())
    )
    result_df = queries.nearest_neighbours(spark, folder)
    assert result_df.dtypes[:2] == [("query_id", "bigint"), ("rank", "int")]
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 4, -1.0),
    ]


def test_empty_table_returns_no_neighbours(spark, tmp_path):
    folder = write_corpus(tmp_path, [], embeddings=make_embeddings_table([]))
    assert queries.nearest_neighbours(spark, folder).count() == 0
