"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Identical vectors share a node, so duplicates cannot skew a shard or dominate a search. Nodes are
hash-partitioned into shards. Each query block searches every shard, candidates are rescored in
double precision against the original vectors, and the top results from each shard are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallystar.llm.batches import single_row_batch
from tallystar.llm.hnsw import NO_NODE, HnswGraph
from tallystar.operators.frames import materialize, prepare_skew_join
from tallystar.operators.ordering import first_per_key, top_n_per_key

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384

_QUERIES_PER_BATCH = 128
_GRAPH_SCHEMA = (
    "width long, shard long, links long, nodes array<string>, first_ids array<long>,"
    " components array<double>, neighbours array<int>"
)
_SEARCH_RESULTS_SCHEMA = "query_id long, node string, first_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid `vec_id` and `embedding` rows, with their dimension as `width`.

    Drops rows whose id is null or whose vector is null, empty, zero, or has a null or non-finite
    component. For duplicate ids, the smallest vector in sort order is kept. Other columns are
    ignored. An index built with no valid rows is empty and returns no results.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS embedding"
    )
    valid_rows = rows.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    return first_per_key(valid_rows, ["vec_id"], "embedding").selectExpr(
        "*", "bigint(size(embedding)) AS width"
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of two tables that can be saved as is: per-shard graphs and a row-to-node mapping."""

    graphs: DataFrame
    members: DataFrame

    def search(self, queries: DataFrame, k: int, breadth: int = 256) -> DataFrame:
        """Return each valid query's `k` approximate nearest neighbours, excluding its own id.

        Columns are `query_id`, 1-based `rank`, `vec_id` and `score`; ties go to the smaller id. Only
        vectors of the query's dimension are searched. Higher `breadth` trades speed for recall.
        """
        queries = materialize(filter_valid_vectors(queries))
        block_counts = _count_partitions_by_width(queries, BLOCK_QUERIES, "blocks")
        shards = self.graphs.groupBy("width").agg(expr("max(shard) AS last_shard"))
        shard_queries = (
            queries.join(block_counts, "width")
            .join(broadcast(shards), "width")
            .selectExpr(
                "width",
                "explode(sequence(0, last_shard)) AS shard",
                "pmod(xxhash64(vec_id), blocks) AS block",
                "vec_id",
                "embedding",
            )
        )
        graphs = self.graphs.join(block_counts, "width").selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )

        def search_shard(graph: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(graph, block, k + 1, max(breadth, k + 1))

        cogroup_keys = ["width", "shard", "block"]
        cogrouped = graphs.groupBy(*cogroup_keys).cogroup(
            shard_queries.groupBy(*cogroup_keys)
        )
        top_nodes = top_n_per_key(
            cogrouped.applyInArrow(search_shard, _SEARCH_RESULTS_SCHEMA),
            ["query_id"],
            "score DESC, first_id",
            k + 1,
        )
        lowest_ids = top_n_per_key(self.members, ["node"], "vec_id", k + 1).select(
            "node", "vec_id"
        )
        candidates = top_nodes.join(prepare_skew_join(lowest_ids), "node").filter(
            "vec_id != query_id"
        )
        ranked = top_n_per_key(
            candidates, ["query_id"], "score DESC, vec_id", k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    links: int = 16,
    breadth: int = 100,
    shard_vectors: int = SHARD_VECTORS,
) -> NeighbourIndex:
    """Index all valid rows, in shards of about `shard_vectors` distinct vectors."""
    digest = (
        "concat(hex(xxhash64(embedding)), ':', hex(xxhash64(width, embedding))) AS node"
    )
    rows = materialize(filter_valid_vectors(vectors).selectExpr("*", digest))
    nodes = materialize(first_per_key(rows, ["node"], "vec_id"))
    sharded = nodes.join(
        _count_partitions_by_width(nodes, shard_vectors, "shards"), "width"
    ).withColumn("shard", expr("pmod(xxhash64(node), shards)"))

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, links, breadth)

    graphs = sharded.groupBy("width", "shard").applyInArrow(build_shard, _GRAPH_SCHEMA)
    return NeighbourIndex(materialize(graphs), rows.select("node", "vec_id"))


def _count_partitions_by_width(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Count the partitions of `size` rows needed for each vector width.

    The result is safe to broadcast: N components in total span fewer than sqrt(2 N) widths.
    """
    return broadcast(
        vectors.groupBy("width").agg(expr(f"ceil(count(*) / {size}) AS {name}"))
    )


def _to_scaled_matrix(components: pa.Array, width: int) -> np.ndarray:
    """Return row vectors scaled by powers of two, preventing overflow and preserving cosines."""
    matrix = components.to_numpy().reshape(-1, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=-1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _l2_norms(matrix)[:, None]).astype(np.float32)


def _build_shard(shard: pa.Table, links: int, breadth: int) -> pa.Table:
    (nodes,) = shard.sort_by("node").combine_chunks().to_batches()
    width = nodes["width"][0].as_py()
    components = nodes["embedding"].flatten()
    graph = single_row_batch(
        width=width,
        shard=nodes["shard"][0].as_py(),
        links=links,
        nodes=nodes["node"],
        first_ids=nodes["vec_id"],
        components=components,
        neighbours=HnswGraph.build(
            _l2_normalize(_to_scaled_matrix(components, width)), links, breadth
        ).flat(),
    )
    return pa.Table.from_batches([graph])


def _search_shard(
    graph_table: pa.Table, block: pa.Table, count: int, breadth: int
) -> pa.Table:
    types = {
        "query_id": "int64",
        "node": "string",
        "first_id": "int64",
        "score": "float64",
    }
    schema = pa.schema(types.items())
    if not len(graph_table) or not len(block):
        return schema.empty_table()
    width, links = (graph_table[name][0].as_py() for name in ("width", "links"))
    node_keys = graph_table["nodes"][0].values
    first_ids = graph_table["first_ids"][0].values.to_numpy()
    vectors = _to_scaled_matrix(graph_table["components"][0].values, width)
    norms = _l2_norms(vectors)
    graph = HnswGraph.from_flat(
        _l2_normalize(vectors), graph_table["neighbours"][0].values.to_numpy(), links
    )
    results = []
    for batch in block.to_batches(_QUERIES_PER_BATCH):
        queries = _to_scaled_matrix(batch["embedding"].flatten(), width)
        candidates = graph.search(_l2_normalize(queries), breadth)
        dot_products = np.stack(
            [
                (vectors[row] * query).sum(axis=1)
                for row, query in zip(candidates, queries)
            ]
        )
        scores = dot_products / (norms[candidates] * _l2_norms(queries)[:, None])
        scores[candidates == NO_NODE] = -np.inf
        top_indices = np.lexsort((first_ids[candidates], -scores), axis=1)[:, :count]
        candidates, scores = (
            np.take_along_axis(array, top_indices, axis=1)
            for array in (candidates, scores)
        )
        row, slot = np.nonzero(candidates != NO_NODE)
        node = candidates[row, slot]
        columns = [
            batch["vec_id"].take(row),
            node_keys.take(node),
            first_ids[node],
            scores[row, slot],
        ]
        results.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(results)
