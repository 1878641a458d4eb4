"""Market basket analysis with exact co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallystar.functions.text import normalized
from tallystar.operators.frames import exprs, materialize, observe_metrics

# Baskets with more products than this are split into tiles of roughly this size.
TILE_SIZE = 256

# Minimum share of all pairs for a basket to be probed instead of expanded into pairs.
DOMINANT_SHARE = 0.1

# Target number of items or pairs aggregated per task. They compress so well that shuffle size,
# which Spark uses to size partitions, is a poor estimate of their memory usage.
ROWS_PER_TASK = 1_000_000


def mine_association_rules(
    lines: DataFrame, min_baskets: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return confidence and lift, in both directions, for pairs in at least `min_baskets` baskets.

    Three optimisations limit the cost of pair generation. Infrequent products are pruned first. Up
    to `min_baskets - 1` dominant baskets are not expanded: a pair that occurs only in them cannot
    qualify, so they are only probed for pairs found elsewhere. Other large baskets are split into
    tiles to distribute their pairs across tasks.
    """
    purchases = (
        lines.filter("quantity > 0")
        .selectExpr("doc_entry", f"{normalized('item_code')} AS product")
        .filter("product IS NOT NULL")
    )
    line_count = purchases.count()
    items = materialize(
        _repartition_by_size(purchases, line_count, "doc_entry").distinct()
    )
    basket_sizes, metrics = observe_metrics(
        items.groupBy("doc_entry").agg(expr("count(*) AS size")),
        baskets="count(*)",
        pairs="coalesce(sum(pow(size, 2)), 0)",
    )
    large_baskets = materialize(basket_sizes.filter(f"size > {tile_size}"))
    dominant = large_baskets.filter(
        F.pow("size", 2) >= DOMINANT_SHARE * metrics.get["pairs"]
    )
    probed_baskets = dominant.orderBy(desc("size"), "doc_entry").take(min_baskets - 1)
    is_probed = col("doc_entry").isin([basket.doc_entry for basket in probed_baskets])
    probed_by_product = (
        items.filter(is_probed)
        .groupBy("product")
        .agg(expr("collect_list(doc_entry) AS probed"))
    )

    frequent = materialize(
        items.groupBy("product")
        .agg(expr("count(*) AS support"))
        .filter(f"support >= {min_baskets}")
        .join(probed_by_product, "product", "left")
        .selectExpr(
            "monotonically_increasing_id() AS id",
            "struct(product, support, coalesce(probed, array()) AS probed) AS item",
        )
    )
    items_to_pair = items.filter(~is_probed).join(
        frequent.select("id", "item.product"), "product"
    )
    return (
        _count_pairs(
            items_to_pair.join(large_baskets, "doc_entry", "left"),
            line_count,
            tile_size,
        )
        .filter(f"count + {len(probed_baskets)} >= {min_baskets}")
        .join(frequent.toDF("low", "one"), "low")
        .join(frequent.toDF("high", "other"), "high")
        .selectExpr(
            "*", "count + size(array_intersect(one.probed, other.probed)) AS baskets"
        )
        .filter(f"baskets >= {min_baskets}")
        .selectExpr("baskets", "stack(2, one, other, other, one) AS (given, also)")
        .withColumn("all_baskets", lit(metrics.get["baskets"]))
        .selectExpr(
            "given.product AS product",
            "also.product AS also_product",
            "baskets",
            "baskets / given.support AS confidence",
            "baskets / given.support / (also.support / all_baskets) AS lift",
        )
    )


def _repartition_by_size(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` based on the row count `rows`, with at least one partition per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, rows // ROWS_PER_TASK + 1), *keys)


def _count_pairs(items: DataFrame, max_items: int, tile_size: int) -> DataFrame:
    """Count the baskets containing each (`low`, `high`) id pair. Small baskets use one tile."""
    tile_key = ["doc_entry", "row", "col"]
    tiled_items = (
        items.selectExpr(
            "doc_entry", "id", f"coalesce(ceil(size / {tile_size}), 1) AS tiles"
        )
        .selectExpr(
            "*",
            "pmod(hash(id), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS met",
        )
        .selectExpr("*", "least(tile, met) AS row", "greatest(tile, met) AS col")
    )
    agg_exprs = exprs(
        "collect_list(IF(tile = row, id, NULL)) AS in_row",
        "collect_list(IF(tile = col, id, NULL)) AS in_col",
    )
    tiles, metrics = observe_metrics(
        _repartition_by_size(tiled_items, max_items, *tile_key)
        .groupBy(*tile_key)
        .agg(*agg_exprs),
        pairs="coalesce(sum(bigint(size(in_row)) * size(in_col) DIV IF(row = col, 2, 1)), 0)",
    )
    tiles = materialize(tiles)
    pairs = (
        _repartition_by_size(tiles, metrics.get["pairs"], *tile_key)
        .selectExpr("row", "col", "in_col", "explode(in_row) AS a")
        .selectExpr("row", "col", "a", "explode(in_col) AS b")
        .filter("row != col OR a < b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
    )
    return (
        _repartition_by_size(pairs, metrics.get["pairs"], "low", "high")
        .groupBy("low", "high")
        .count()
    )
