"""Exact amounts for quantities and prices that exceed Spark's decimal precision.

This runs in Python workers and is pickled by value, so it imports nothing from the package.
"""

from __future__ import annotations

import sys
from decimal import (
    MAX_EMAX,
    MAX_PREC,
    MIN_EMIN,
    ROUND_HALF_UP,
    Context,
    Decimal,
    localcontext,
)
from math import prod

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

_AMOUNT_QUANTUM = Decimal("0.000001")
# The smallest amount that overflows 15 integer digits after rounding.
_OVERFLOW_THRESHOLD = 10**15 - _AMOUNT_QUANTUM / 2


def arbitrary_precision_extended_price(
    quantity: str, price: str, rate: str = "1"
) -> Column:
    """Compute `functions.money.extended_price` with arbitrary precision in a Python Arrow UDF."""
    factors = (expr(f"string({factor})") for factor in (quantity, price, rate))
    return arrow_udf(_compute_amounts, "decimal(21,6)")(*factors)


def _compute_amounts(
    quantities: pa.Array, prices: pa.Array, rates: pa.Array
) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in (quantities, prices, rates)))
    with localcontext(Context(MAX_PREC, ROUND_HALF_UP, MIN_EMIN, MAX_EMAX, traps=[])):
        products = (prod(Decimal(factor or "NaN") for factor in row) for row in rows)
        rounded = [
            p.quantize(_AMOUNT_QUANTUM) if abs(p) < _OVERFLOW_THRESHOLD else None
            for p in products
        ]
    return pa.array(rounded, pa.decimal128(21, 6))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
