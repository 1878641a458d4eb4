"""SQL expressions for currencies and exact decimal arithmetic.

Amounts are rounded once, half-up, to six decimal places. Spark rounds a decimal product to the
scale of its result type, so operands are widened to precision 38, which gives a result scale of 6.
Narrower operands would cause double rounding. This requires the default setting of
`spark.sql.decimalOperations.allowPrecisionLoss`.
"""

from __future__ import annotations

from tallystar.functions.text import normalized, trimmed
from tallystar.schemas import MEASURE_TYPE, RATE_TYPE, TOTAL_TYPE

# Maps ERP-specific currency codes to ISO codes.
CURRENCY_ALIASES = {"COL": "CRC"}

# Stored quantities and amounts have at most 15 integer digits.
MEASURE_LIMIT = 10**15

_PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"
_ANY_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def currency_code(raw: str) -> str:
    """Normalize a document's currency to its ISO code, or null if it is blank."""
    code = normalized(raw)
    when_clauses = " ".join(
        f"WHEN '{alias}' THEN '{iso}'" for alias, iso in CURRENCY_ALIASES.items()
    )
    return f"coalesce(CASE {code} {when_clauses} END, {code})"


def currency_label(raw: str) -> str:
    """Return `currency_code` as a report label, using NONE for a missing currency."""
    return f"coalesce({currency_code(raw)}, 'NONE')"


def extract_numeric_text(cell: str) -> str:
    """Return a cell's trimmed text if it is in decimal or scientific notation, otherwise null."""
    return f"nullif(regexp_extract({trimmed(cell)}, r'{_ANY_NUMBER}', 0), '')"


def whole_number(cell: str) -> str:
    """Parse a cell as an integer, accepting values like 2024.0. Return null for anything else."""
    number = f"try_cast({extract_numeric_text(cell)} AS DECIMAL(38,20))"
    return f"IF({number} = floor({number}), try_cast({number} AS INT), NULL)"


def parse_rate(cell: str) -> str:
    """Parse a text cell as a rate, or null unless it is a plain decimal that fits `RATE_TYPE`."""
    return f"try_cast(regexp_extract({trimmed(cell)}, r'{_PLAIN_NUMBER}', 0) AS {RATE_TYPE})"


def as_measure(number: str) -> str:
    """Cast to `MEASURE_TYPE`, rounding half-up to six decimal places. Return null on overflow."""
    return f"try_cast({number} AS {MEASURE_TYPE})"


def out_of_range(number: str) -> str:
    """Check whether a scale-6 decimal would overflow `MEASURE_TYPE`."""
    return f"({number} >= {MEASURE_LIMIT} OR {number} <= -{MEASURE_LIMIT})"


def multiply_decimals(left: str, right: str) -> str:
    """Multiply two scale-6 decimals, rounding once. Return null beyond 32 integer digits."""
    return f"try_multiply(CAST({left} AS {TOTAL_TYPE}), CAST({right} AS {TOTAL_TYPE}))"


def usd_to_crc(usd_amount: str, rate: str) -> str:
    """Convert USD to CRC, returning null if either input is null or the result overflows."""
    return as_measure(multiply_decimals(usd_amount, rate))


def extended_price(quantity: str, price: str, rate: str = "1") -> str:
    """Compute quantity * price * rate as a measure from numeric strings.

    The product of quantity and price is scaled up by 10^17, so its six decimal places preserve 23
    places of the actual amount. The rate is scaled down to match, and only the final product is
    rounded. This is exact for inputs that satisfy `fits_decimal_precision`; `operators.pricing`
    handles the rest.
    """
    scaled_quantity = (
        f"try_multiply(try_cast({quantity} AS DECIMAL(38,23)), {10**17}.000BD)"
    )
    scaled_amount = (
        f"try_multiply({scaled_quantity}, try_cast({price} AS DECIMAL(38,20)))"
    )
    return as_measure(
        f"try_multiply({scaled_amount}, CAST({rate} AS {RATE_TYPE}) * 1E-17BD)"
    )


def fits_decimal_precision(quantity: str, price: str) -> str:
    """Check that both strings are plain decimals short enough for an exact `extended_price`."""
    within_limits = (
        f"length({price}) <= 18 AND length({quantity}) + length({price}) <= 24"
    )
    combined = f"concat({quantity}, {price})"
    return f"({within_limits} AND NOT contains({combined}, 'e') AND NOT contains({combined}, 'E'))"


def unit_price(amount: str, quantity: str) -> str:
    """Return the amount per unit as a double, or null for a null input or zero quantity."""
    return f"try_divide(double({amount}), double({quantity}))"


def total(measure: str) -> str:
    """Return the exact sum of a measure, ignoring nulls, or zero if there are no values."""
    return f"CAST(coalesce(sum({measure}), 0) AS {TOTAL_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two numbers as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"
