"""Checks and normalisation of report parameters.

Parameters are checked on the caller's side before any plan is built: a
malformed value raises ``ValueError`` instead of silently matching nothing.
"""

from __future__ import annotations

import datetime as dt
import re

from cardwise.functions.columns import TRANSACTION_TYPES

_ASCII_DIGITS = {n: re.compile(rf"[0-9]{{{n}}}") for n in (5, 9, 16)}
_TWO_LETTERS = re.compile(r"[A-Za-z]{2}")


def transaction_type(value: str) -> str:
    """Match a type case-insensitively after trimming spaces; ``gas`` means ``Gas``."""
    if not isinstance(value, str):
        raise ValueError(f"transaction type must be text, got {value!r}")
    wanted = value.strip(" ").lower()
    for name in TRANSACTION_TYPES:
        if name.lower() == wanted:
            return name
    raise ValueError(f"unknown transaction type {value!r}; expected one of {TRANSACTION_TYPES}")


def state(value: str) -> str:
    """Two ASCII letters, returned upper case."""
    if not isinstance(value, str) or not _TWO_LETTERS.fullmatch(value):
        raise ValueError(f"state must be two ASCII letters, got {value!r}")
    return value.upper()


def _digits(value, n: int, what: str) -> str:
    text = value if isinstance(value, str) else (str(value) if isinstance(value, int) and not isinstance(value, bool) else None)
    if text is None or not _ASCII_DIGITS[n].fullmatch(text):
        raise ValueError(f"{what} must be {n} ASCII digits, got {value!r}")
    return text


def zip_code(value) -> str:
    return _digits(value, 5, "zip")


def ssn(value) -> int:
    return int(_digits(value, 9, "ssn"))


def card_number(value) -> str:
    return _digits(value, 16, "card number")


def year_month(year, month) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    if isinstance(year, bool) or isinstance(month, bool):
        raise ValueError("year and month must be integers")
    try:
        y, m = int(year), int(month)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"bad year/month {year!r}/{month!r}") from exc
    if not 1 <= m <= 12 or not 1 <= y <= 9999:
        raise ValueError(f"bad year/month {year!r}/{month!r}")
    first = dt.date(y, m, 1)
    following = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, following


def date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"bad date {value!r}") from exc


def positive_count(value) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"count must be a positive integer, got {value!r}")
    return value
