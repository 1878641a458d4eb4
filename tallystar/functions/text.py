"""SQL expression builders for cleaning and validating codes and labels."""

from __future__ import annotations

from collections.abc import Mapping

# Characters with the Unicode White_Space property. SQL `trim` only strips spaces.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def literal(value: str | int | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `text`, preserving case."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def normalized(code: str) -> str:
    """Return SQL that normalizes a code for comparison: trimmed, uppercased, and null if blank.

    Most codes start and end with a printable ASCII character. Checking for that is much cheaper
    than trimming, so those codes skip the trim.
    """
    is_trimmed = f"{code} >= '!' AND {code} <= '~' AND ascii(substr({code}, -1)) BETWEEN 33 AND 126"
    return f"IF({is_trimmed}, upper({code}), nullif(upper({trimmed(code)}), ''))"


def header_name(cell: str) -> str:
    """Return SQL that trims and lowercases a column header and replaces spaces with underscores."""
    return f"replace(lower({trimmed(cell)}), ' ', '_')"


def all_reasons(rules: Mapping[str, str]) -> str:
    """Return SQL for the comma-separated names of all matching rules, or null if none match."""
    reason_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    any_match = " OR ".join(f"({condition})" for condition in rules.values())
    return f"IF({any_match}, concat_ws(',', {reason_exprs}), NULL)"


def first_reason(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return SQL for the name of the first matching rule, or `otherwise` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"
