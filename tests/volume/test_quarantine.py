from tallystar.plans.queries import quarantine_rows
from tests.plans import plan, capture_parquet_writes


def test_net_rows_are_validated_without_shuffling_by_customer(
    spark, inputs, monkeypatch
):
    written_dfs = capture_parquet_writes(monkeypatch)
    quarantine_rows(spark, inputs.folder)
    (validation_plan,) = (plan(df) for df in written_dfs if "part" in df.columns)
    assert (
        "BroadcastHashJoin [customer" in validation_plan
        and "card_type" not in validation_plan
    )
