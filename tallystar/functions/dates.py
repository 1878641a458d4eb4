"""SQL expressions for date parsing, date keys and calendar periods."""

from __future__ import annotations

from tallystar.functions.text import trimmed

# Supported date formats: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and yyyy/MM/dd.
_DATE_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    r"|\d{4}/\d\d/\d\d)$"
)

# Epoch for spreadsheet serial dates. The range covers 0001-01-01 to 9999-12-31.
_SERIAL_ORIGIN = "DATE '1899-12-30'"
_SERIAL_RANGE = "-693593 AND 2958465"


def parse_day(cell: str) -> str:
    """Parse a text cell as a date, returning null for unsupported formats and invalid dates."""
    text = trimmed(cell)
    date_expr = f"try_cast(replace(left({text}, 10), '/', '-') AS DATE)"
    return f"IF({text} RLIKE r'{_DATE_PATTERN}', {date_expr}, NULL)"


def serial_day(number: str) -> str:
    """Convert a spreadsheet serial number to a date, discarding the time-of-day fraction."""
    days = f"floor(try_cast({number} AS DECIMAL(38,20)))"
    return f"IF({days} BETWEEN {_SERIAL_RANGE}, date_add({_SERIAL_ORIGIN}, int({days})), NULL)"


def date_key(date: str) -> str:
    """Convert a date to its integer yyyyMMdd key in the calendar dimension."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def first_of_month(year: str, month: str) -> str:
    """Return the first day of the month, or null unless `year` is 1-9999 and `month` is 1-12."""
    is_valid = f"{year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12"
    return f"IF({is_valid}, make_date({year}, {month}, 1), NULL)"


def month_of(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MONTH')"


def month_of_key(key: str) -> str:
    """Return the first day of the month for a yyyyMMdd date key."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), 1)"


def months_between(end: str, start: str) -> str:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def quarter_of(date: str) -> str:
    """Truncate a date to the first day of its quarter."""
    return f"trunc({date}, 'QUARTER')"


def quarter_label(date: str) -> str:
    """Format a date as a quarter label, such as 2024-Q1."""
    return f"concat(lpad(year({date}), 4, '0'), '-Q', quarter({date}))"


def calendar_attributes(date: str) -> list[str]:
    """Return the aliased column expressions of the calendar dimension for a date."""
    return [
        f"{date_key(date)} AS id_date",
        f"{date} AS cal_date",
        f"year({date}) AS year",
        f"tinyint(month({date})) AS month",
        f"tinyint(day({date})) AS day",
        f"tinyint(quarter({date})) AS quarter",
        f"date_format({date}, 'MMMM') AS month_name",
    ]
