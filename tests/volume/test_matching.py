from tallystar.ledger.datasets import matched_credits
from tallystar.operators import matching
from tallystar.operators.frames import union_all
from tests.builders import documents, make_inputs, line, collect_sorted_rows


def test_lines_without_candidate_credits_are_filtered_before_pool_shuffle(
    spark, monkeypatch
):
    sales = [
        line(entry, "2024-01-01", 1, 10, item_code=f"P{entry}") for entry in range(500)
    ]
    credits = [line(1, "2024-01-05", 1, 10, item_code="P7")]
    shuffle_row_counts = []

    def spy_union_all(dfs):
        shuffle_row_counts.append(union_all(dfs).count())
        return union_all(dfs)

    monkeypatch.setattr(matching, "union_all", spy_union_all)
    matches = matched_credits(make_inputs(spark, documents(sales, credits)))
    assert collect_sorted_rows(matches, "base_entry") == [(7,)]
    assert shuffle_row_counts[0] < 20
