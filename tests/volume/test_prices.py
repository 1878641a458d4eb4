import statistics

import pytest

from tallystar.audits.documents import flag_price_outliers
from tallystar.ledger.datasets import invoice_lines
from tallystar.operators.ordering import with_medians
from tests.builders import make_df, collect_sorted_rows
from tests.plans import get_shuffle_keys, capture_parquet_writes


def test_lines_and_headers_are_joined_once(inputs, monkeypatch):
    written_dfs = capture_parquet_writes(monkeypatch)
    result = flag_price_outliers(invoice_lines(inputs))
    assert get_shuffle_keys(result, *written_dfs).count("doc_entry") == 2


@pytest.mark.parametrize("slice_rows", [3, 100])
def test_medians_are_exact_with_and_without_group_splitting(spark, slice_rows):
    groups = {
        "a": [0.1],
        "b": [0.1, 0.7],
        "c": [3.0, 1.0, 1.0],
        "d": [0.3, 9.0, 0.1, 0.2],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, {"key": "string", "value": "double"}, rows)
    assert collect_sorted_rows(
        with_medians(df, ["key"], "value", slice_rows)
    ) == sorted(
        (key, value, len(groups[key]), statistics.median(groups[key]))
        for key, value in rows
    )
