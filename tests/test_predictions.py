"""Test model accuracy on held-out months of the sample tables and check for data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallystar.ledger.datasets import credit_lines, invoice_lines
from tallystar.operators.documents import filter_purchases
from tallystar.predictions import queries
from tallystar.predictions.credit_links import (
    LinkModel,
    select_best_links,
    describe,
    fit_link_model,
    predict_links,
)
from tallystar.predictions.customers import recommend_products, segment_customers
from tallystar.predictions.demand import forecast_demand
from tallystar.predictions.returns import predict_return_probabilities
from tallystar.sources.inputs import Inputs
from tests.builders import documents, make_inputs, line, collect_sorted_rows
from tests.messy_tables import generate_messy_tables

LINE_KEY_COLUMNS = ["doc_entry", "line_num"]
OCTOBER = date(2025, 10, 1)
MESSY_CUTOFF = date(2024, 3, 1)


@pytest.fixture(scope="module")
def sample(spark, sample_data) -> Inputs:
    return Inputs(spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def bought(sample) -> pd.DataFrame:
    return filter_purchases(invoice_lines(sample)).toPandas()


@pytest.fixture(scope="module")
def messy(spark) -> tuple:
    inputs = make_inputs(spark, generate_messy_tables(seed=5))
    return invoice_lines(inputs), credit_lines(inputs)


def test_link_predictions_are_accurate_on_holdout(spark, sample):
    predictions_df = queries.learn_credit_links(spark, sample.folder).join(
        sample["erp_credit_lines"], LINE_KEY_COLUMNS
    )
    metrics_df = predictions_df.where("has_label").selectExpr(
        "count(*)",
        "avg(int(predicted_entry = base_entry AND predicted_line = base_line))",
    )
    count, accuracy = metrics_df.first()
    assert count >= 500 and accuracy >= 0.92


def test_holdout_labels_do_not_leak_into_link_predictions(messy):
    sales_df, credits_df = messy
    before_cutoff = f"doc_date < DATE '{MESSY_CUTOFF}'"
    masked_df = credits_df.selectExpr(
        "* EXCEPT (base_entry)", f"IF({before_cutoff}, base_entry, NULL) AS base_entry"
    )
    with_holdout, without_holdout = (
        collect_sorted_rows(predict_links(sales_df, df, MESSY_CUTOFF).drop("has_label"))
        for df in (credits_df, masked_df)
    )
    assert with_holdout == [pytest.approx(row) for row in without_holdout]
    assert len(with_holdout) == credits_df.where(f"NOT {before_cutoff}").count()
    assert all(row[2:] == (None, None, None) or 0 < row[4] <= 1 for row in with_holdout)


def generate_pools_with_linked_credits(
    *pool_sizes: int,
) -> tuple[list[dict], list[dict]]:
    rng, sales, credits = random.Random(0), [], []
    for entry, size in enumerate(size for size in pool_sizes for _ in range(size)):
        quantity = rng.randrange(1, 9)
        day = date(2024, 1, 1) + timedelta(rng.randrange(0, 700, 3))
        fields = {
            "slp_code": rng.choice([1, 2, 3, None]),
            "whs_code": rng.choice("ABC"),
        }
        total = quantity * rng.choice([9, 10, 11])
        sales.append(line(entry, day, quantity, total, card_code=str(size), **fields))
        noise = rng.choice(
            [{}, {}, {"slp_code": None}, {"quantity": 0}, {"whs_code": "D"}]
        )
        link = {"doc_date": day + timedelta(rng.randrange(-3, 30)), "base_entry": entry}
        credits.append(sales[-1] | noise | link | {"base_line": 0})
    return sales, credits


def compute_comparison_vector(credit: dict, sale: dict) -> list[int]:
    """Return four field-match flags, a sale-after-credit flag and the gap in days (max 365)."""

    def get_comparison_fields(row: dict) -> tuple:
        price = row["line_total"] / row["quantity"] if row["quantity"] else None
        return price, row["quantity"], row["slp_code"], row["whs_code"]

    gap_days = (sale["doc_date"] - credit["doc_date"]).days
    matches = (
        a is not None and a == b
        for a, b in zip(get_comparison_fields(credit), get_comparison_fields(sale))
    )
    return [*matches, gap_days > 0, min(abs(gap_days), 365)]


def test_weights_links_and_confidence_match_brute_force_across_pool_sizes(spark):
    sales, credits = generate_pools_with_linked_credits(2, 32, 33, 300)
    candidate_pools = [
        {
            sale["doc_entry"]: compute_comparison_vector(credit, sale)
            for sale in sales
            if sale["card_code"] == credit["card_code"]
        }
        for credit in credits
    ]
    matches = np.array([pool[entry] for entry, pool in enumerate(candidate_pools)])
    non_matches = np.array(
        [
            pool[n]
            for entry, pool in enumerate(candidate_pools)
            for n in pool
            if n != entry
        ]
    )
    match_log_odds, non_match_log_odds = (
        np.log(
            (vectors[:, :5].sum(axis=0) + 1) / ((1 - vectors[:, :5]).sum(axis=0) + 1)
        )
        for vectors in (matches, non_matches)
    )
    weights = [
        *np.maximum(match_log_odds - non_match_log_odds, 0)[:4],
        match_log_odds[4],
        -1 / (matches[:, 5].mean() + 1),
    ]

    inputs = make_inputs(spark, documents(sales, credits))
    lines_df, credits_df, links_df = describe(
        invoice_lines(inputs), credit_lines(inputs)
    )
    model = fit_link_model(lines_df, links_df)
    assert [*model.weights.values(), model.later, -1 / model.mean_gap] == pytest.approx(
        weights
    )
    expected = []
    for entry, pool in enumerate(candidate_pools):
        scores = {n: math.exp(np.dot(vector, weights)) for n, vector in pool.items()}
        best_entry = max(scores, key=scores.get)
        expected.append(
            pytest.approx(
                (entry, 0, best_entry, 0, scores[best_entry] / sum(scores.values()))
            )
        )
    assert (
        collect_sorted_rows(select_best_links(lines_df, credits_df, model)) == expected
    )


def test_confidence_is_split_evenly_across_identical_candidates(spark):
    sales = [line(entry, "2024-01-01", 1, 10) for entry in range(33)]
    inputs = make_inputs(spark, documents(sales, [line(1, "2024-01-05", 1, 10)]))
    lines_df, credits_df, _ = describe(invoice_lines(inputs), credit_lines(inputs))
    model = LinkModel(
        {"price": 3.0, "units": 1.0, "salesperson": 0.0, "warehouse": 2.0}, -2.0, 9.0
    )
    assert collect_sorted_rows(select_best_links(lines_df, credits_df, model)) == [
        pytest.approx((1, 0, 0, 0, 1 / 33))
    ]


def test_return_scores_meet_auc_threshold_and_are_calibrated(spark, sample):
    scored = queries.predict_returns(spark, sample.folder).toPandas()
    n_positive = scored.returned.sum()
    n_negative = (~scored.returned).sum()
    rank_sum = scored.probability.rank()[scored.returned].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.65
    assert 0.5 < scored.probability.mean() / scored.returned.mean() < 2


def test_holdout_and_undated_credits_do_not_leak_into_return_scores(messy):
    sales_df, credits_df = messy
    with_holdout, without_holdout = (
        collect_sorted_rows(
            predict_return_probabilities(sales_df, df, MESSY_CUTOFF),
            *LINE_KEY_COLUMNS,
            "probability",
        )
        for df in (credits_df, credits_df.where(f"doc_date < DATE '{MESSY_CUTOFF}'"))
    )
    assert with_holdout == without_holdout and all(
        0 < row[2] < 1 for row in with_holdout
    )
    assert (
        len(with_holdout)
        == sales_df.where(f"doc_date >= DATE '{MESSY_CUTOFF}'").count()
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, sample, bought):
    forecast = (
        queries.forecast_demand(spark, sample.folder)
        .toPandas()
        .astype({"actual": float})
    )
    september_sales = bought[
        bought.doc_date.between(date(2025, 9, 1), date(2025, 9, 30))
    ]
    baseline = (
        forecast["product"]
        .map(september_sales.groupby("product").quantity.sum())
        .astype(float)
    )
    error = (forecast.actual - forecast.forecast).abs().sum()
    assert error <= 0.85 * (forecast.actual - baseline.fillna(0)).abs().sum()


def test_holdout_invoices_do_not_leak_into_forecast(messy):
    sales_df, cutoff = messy[0], date(2025, 7, 1)
    with_holdout, without_holdout = (
        collect_sorted_rows(forecast_demand(df, cutoff), "product", "month", "forecast")
        for df in (sales_df, sales_df.where(f"doc_date < DATE '{cutoff}'"))
    )
    assert with_holdout == without_holdout and all(row[2] >= 0 for row in with_holdout)
    assert len(with_holdout) == 3 * len({row[0] for row in with_holdout}) > 0


def test_segments_have_low_within_cluster_variance(spark, sample, bought):
    customers = (
        queries.segment_customers(spark, sample.folder).toPandas().set_index("customer")
    )
    by_customer = bought.groupby("customer")
    assert customers.invoices.to_dict() == by_customer.doc_entry.nunique().to_dict()
    assert customers.products.to_dict() == by_customer["product"].nunique().to_dict()
    assert customers.units.to_dict() == by_customer.quantity.sum().to_dict()

    log_features = np.log1p(customers.drop(columns="segment").astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean().to_numpy()
    distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(scaled_features)), customers.segment].sum()
        <= 0.35 * scaled_features.size
    )


@pytest.mark.parametrize("quantities", [[1], [2, 2], [1, 9]])
def test_fewer_distinct_customers_than_segments(spark, quantities):
    sales = [
        line(n, "2024-01-01", q, 1, card_code=f"C{n}") for n, q in enumerate(quantities)
    ]
    segments_df = segment_customers(
        filter_purchases(invoice_lines(make_inputs(spark, documents(sales))))
    )
    assert len(set(collect_sorted_rows(segments_df, "segment"))) == len(set(quantities))


def test_recommendations_outperform_popularity_baseline(spark, sample, bought):
    recommendations = queries.recommend_products(spark, sample.folder).toPandas()
    train = bought[bought.doc_date < OCTOBER]
    holdout = bought[bought.doc_date >= OCTOBER][
        ["customer", "product"]
    ].drop_duplicates()
    top_products = train.groupby("product").customer.nunique().nlargest(10).index
    baseline_hits = (
        holdout["product"].isin(top_products) & holdout.customer.isin(train.customer)
    ).sum()
    assert len(recommendations.merge(holdout)) >= 1.3 * baseline_hits
    by_customer = recommendations.sort_values("position").groupby("customer")
    assert by_customer["product"].nunique().to_dict() == dict.fromkeys(
        train.customer, 10
    )
    assert by_customer.score.is_monotonic_decreasing.all()


def test_recommends_all_products_to_every_customer_when_catalog_is_small(messy):
    history = (
        filter_purchases(messy[0]).where(f"doc_date < DATE '{MESSY_CUTOFF}'").toPandas()
    )
    recommendations_df = recommend_products(filter_purchases(messy[0]), MESSY_CUTOFF)
    assert collect_sorted_rows(recommendations_df, "customer", "product") == sorted(
        (customer, product)
        for customer in set(history.customer)
        for product in set(history["product"])
    )
