"""Customer segments and product recommendations, from `operators.documents.filter_purchases`."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, desc, expr

from tallystar.functions.money import total
from tallystar.operators.frames import exprs, materialize, prepare_skew_join
from tallystar.operators.ordering import top_n_per_key
from tallystar.session import run_concurrently

_FEATURE_COLUMNS = ("recency_days", "invoices", "products", "units")


def segment_customers(
    purchases: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each customer a k-means `segment` by recency, frequency, product count and volume.

    Features are log-transformed and standardised. The lowest-cost model out of `num_runs` is used,
    because k-means can converge to a poor local optimum.
    """
    customers = materialize(
        purchases.groupBy("customer").agg(
            *exprs(
                "max(doc_date) AS last_purchase",
                "count(DISTINCT doc_entry) AS invoices",
                "count(DISTINCT product) AS products",
                f"{total('quantity')} AS units",
            )
        )
    )
    recency = datediff(
        customers.selectExpr("max(last_purchase)").scalar(), "last_purchase"
    )
    metrics = customers.withColumn("recency_days", recency).select(
        "customer", *_FEATURE_COLUMNS
    )
    logs = [f"log1p(double({name}))" for name in _FEATURE_COLUMNS]
    stats = metrics.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in logs)
    ).first()
    standardised = [
        f"({x} - {mean!r}D) / {std!r}D" for x, (mean, std) in zip(logs, stats) if std
    ]
    if not standardised:
        return metrics.selectExpr("*", "0 AS segment")

    features = array_to_vector(array(*exprs(*standardised)))
    train_df = materialize(metrics.withColumn("features", features))
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        train_df.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")


def recommend_products(
    purchases: DataFrame,
    cutoff: date,
    limit: int = 10,
    half_life_days: int = 365,
    popularity_weight: float = 2.0,
) -> DataFrame:
    """Return the `limit` products each customer is most likely to order on or after `cutoff`.

    B2B customers mostly reorder, so a product's score is the time-decayed count of days on which
    the customer bought it, plus the weighted share of all customers who buy it. Among products a
    customer has never bought, only the `limit` most popular can rank high enough, so only those
    are added as candidates.
    """
    decay = f"pow(0.5, datediff(DATE '{cutoff}', doc_date) / {half_life_days})"
    affinities = materialize(
        purchases.filter(f"doc_date < DATE '{cutoff}'")
        .select("customer", "product", "doc_date")
        .distinct()
        .groupBy("customer", "product")
        .agg(expr(f"double(sum(CAST({decay} AS DECIMAL(8,6)))) AS habit"))
    )
    customers = affinities.select("customer").distinct()
    buyer_counts = affinities.groupBy("product").agg(expr("count(*) AS buyers"))
    top_products = buyer_counts.orderBy(desc("buyers"), "product").limit(limit)
    popular_candidates = customers.withColumn(
        "favourites", top_products.selectExpr("collect_list(product)").scalar()
    )
    scored = (
        affinities.union(
            popular_candidates.selectExpr("customer", "explode(favourites)", "0D")
        )
        .groupBy("customer", "product")
        .agg(expr("max(habit) AS habit"))
        .join(prepare_skew_join(buyer_counts), "product")
        .withColumn("customers", customers.selectExpr("count(*)").scalar())
        .selectExpr(
            "customer",
            "product",
            f"habit + {popularity_weight}D * buyers / customers AS score",
        )
    )
    ranked = top_n_per_key(scored, ["customer"], "score DESC, product", limit)
    return ranked.select("customer", "position", "product", "score")
