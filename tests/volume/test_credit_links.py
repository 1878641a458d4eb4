import pytest

from tallystar.ledger.datasets import credit_lines, invoice_lines
from tallystar.operators.prefilter import bloom_prefilter
from tallystar.predictions import credit_links
from tests.builders import documents, make_inputs, collect_sorted_rows
from tests.plans import get_shuffle_keys, capture_parquet_writes
from tests.test_predictions import generate_pools_with_linked_credits


@pytest.mark.parametrize("max_words, most_kept", [(1, 10_000), (1000, 300)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, max_words, most_kept
):
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    lookup_keys = df.filter("id % 100 = 0").selectExpr("int(key) AS key")
    retained_ids = [
        row.id for row in bloom_prefilter(df, lookup_keys, ["key"], max_words).collect()
    ]
    assert set(range(0, 10_000, 100)) <= set(retained_ids)
    assert len(set(retained_ids)) == len(retained_ids) <= most_kept


def test_candidate_search_does_not_shuffle_lines_by_pool_key(inputs, monkeypatch):
    written_dfs = capture_parquet_writes(monkeypatch)
    credit_links.describe(invoice_lines(inputs), credit_lines(inputs))
    assert "customer, product, currency" not in get_shuffle_keys(*written_dfs)


def test_enumerated_and_aggregated_pools_produce_same_model_and_links(
    spark, monkeypatch
):
    inputs = make_inputs(
        spark, documents(*generate_pools_with_linked_credits(2, 32, 33, 300))
    )
    lines, credits, links = credit_links.describe(
        invoice_lines(inputs), credit_lines(inputs)
    )

    def fit_and_predict(max_listed_lines: int) -> list[tuple]:
        monkeypatch.setattr(credit_links, "LISTED_LINES", max_listed_lines)
        model = credit_links.fit_link_model(lines, links)
        best_links = collect_sorted_rows(
            credit_links.select_best_links(lines, credits, model)
        )
        return [(*model.weights.values(), model.later, model.mean_gap), *best_links]

    expected = [pytest.approx(row) for row in fit_and_predict(300)]
    assert fit_and_predict(32) == expected
    assert fit_and_predict(0) == expected
