import pytest

from tallystar.operators import broadcasts
from tallystar.operators.members import with_surrogate_key, with_business_key
from tallystar.schemas import CUSTOMER, PRODUCT
from tests.builders import collect_sorted_rows
from tests.plans import plan


@pytest.mark.parametrize("dimension", [CUSTOMER, PRODUCT])
@pytest.mark.parametrize("fits", [True, False])
def test_key_lookups_broadcast_only_if_dimension_fits_in_memory(
    spark, monkeypatch, dimension, fits
):
    if not fits:
        monkeypatch.setattr(broadcasts, "HEAP_SHARE", 1e-7)
    members = spark.range(50).selectExpr(
        f"id AS {dimension.key}", f"'k' || id AS {dimension.code}"
    )
    facts = spark.range(200).selectExpr("id", f"id % 50 AS {dimension.key}")
    result = with_surrogate_key(
        with_business_key(facts, members, dimension).drop(dimension.key),
        members,
        dimension,
    )
    assert plan(result).count("BroadcastHashJoin") == (2 if fits else 0)
    assert collect_sorted_rows(result, "id", dimension.key) == [
        (n, n % 50) for n in range(200)
    ]


@pytest.fixture
def room_for_packed_members_only(monkeypatch):
    monkeypatch.setattr(
        broadcasts, "_smallest_heap", lambda spark: 3000 / broadcasts.HEAP_SHARE
    )


@pytest.mark.usefixtures("room_for_packed_members_only")
def test_dimension_too_large_for_hash_table_is_still_broadcast(spark):
    members = spark.range(50).selectExpr(
        "int(id) AS id_product", "IF(id = 7, NULL, ' k' || id % 49) AS item_code"
    )
    facts = spark.range(60).selectExpr("id", "nullif(id, 3) AS id_product")
    result = with_surrogate_key(
        with_business_key(facts, members, PRODUCT).drop("id_product"), members, PRODUCT
    )
    assert plan(result).count("BroadcastHashJoin") == 2
    assert result.columns == ["product", "id", "id_product"]
    assert collect_sorted_rows(result, "id", "product", "id_product") == [
        (n, None, None) if n in (3, 7) or n >= 50 else (n, f"K{n % 49}", n % 49)
        for n in range(60)
    ]


@pytest.mark.usefixtures("room_for_packed_members_only")
def test_duplicate_surrogate_key_returns_all_matching_business_keys(spark):
    members = spark.range(50).selectExpr(
        "id % 49 AS id_product", "'k' || id AS item_code"
    )
    result = with_business_key(spark.range(2).toDF("id_product"), members, PRODUCT)
    assert collect_sorted_rows(result) == [(0, "K0"), (0, "K49"), (1, "K1")]
