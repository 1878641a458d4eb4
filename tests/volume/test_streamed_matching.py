from unittest.mock import Mock

import pytest

from tallystar.streaming import documents as streams
from tallystar.streaming.lookups import MAX_RANGES, sorted_copy
from tests.builders import documents, line


@pytest.mark.parametrize("pools, copies", [(2, 1), (MAX_RANGES + 1, 0)])
def test_initial_batch_sorts_lines_only_if_data_skipping_applies(
    run, monkeypatch, pools, copies
):
    monkeypatch.setattr(
        streams, "sorted_copy", spy_sorted_copy := Mock(wraps=sorted_copy)
    )
    sales = [
        line(entry, "2024-01-01", 1, 10, item_code=f"P{entry}") for entry in range(100)
    ]
    actual = run(
        "stream_match_credits",
        documents(sales, sales[:pools]),
        "doc_entry",
        "base_entry",
    )
    assert actual == [(entry, entry) for entry in range(pools)]
    assert spy_sorted_copy.call_count == copies
