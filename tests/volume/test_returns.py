from datetime import date

from tallystar.ledger.datasets import credit_lines, invoice_lines
from tallystar.predictions.returns import predict_return_probabilities
from tests.plans import plan, get_shuffle_keys


def test_scoring_uses_broadcast_joins_without_shuffling(inputs):
    predictions = predict_return_probabilities(
        invoice_lines(inputs), credit_lines(inputs), date(2024, 3, 1)
    )
    assert plan(predictions).count("BroadcastHashJoin") == 3
    assert get_shuffle_keys(predictions) == []
