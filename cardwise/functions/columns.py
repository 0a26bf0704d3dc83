"""Column expressions used by the cleaning steps and reports.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored exactly, in cents.
MONEY = "decimal(18,2)"

# The seven transaction types of the card system, in report order.
TRANSACTION_TYPES = ["Education", "Entertainment", "Healthcare", "Grocery", "Test", "Gas", "Bills"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every space-separated word, lower-case the rest.

    Only a space starts a word: ``lee-park`` becomes ``Lee-park``.  Spaces are kept.
    """
    return F.initcap(col_of(c))


def lower_case(c: str | Column) -> Column:
    return F.lower(col_of(c))


def full_street_address(apt: str | Column, street: str | Column) -> Column:
    """Apartment, a comma without a space, then street; NULL parts are skipped."""
    return F.concat_ws(",", col_of(apt), col_of(street))


def mask_phone(c: str | Column) -> Column:
    """Show a phone as ``(ddd)ddd-dddd`` from characters 1-3, 4-6 and 7-10 of its text.

    There is no length check: characters past the end are simply empty, and
    NULL stays NULL.
    """
    text = col_of(c).cast("string")
    return F.concat(F.lit("("), F.substring(text, 1, 3), F.lit(")"),
                    F.substring(text, 4, 3), F.lit("-"), F.substring(text, 7, 4))


def synthetic_phone(cust_phone: str | Column, branch_phone: str | Column) -> Column:
    """Lengthen a seven-digit customer phone with three digits of its home branch's phone.

    The result is the customer's digits 1-2, the branch phone's digits 3-5,
    then the customer's digits 3-9, masked as ``(ddd)ddd-dddd``.  It is a
    synthetic number, not a real area code; it is NULL when either phone is.
    """
    cust = col_of(cust_phone).cast("string")
    branch = col_of(branch_phone).cast("string")
    return mask_phone(F.concat(F.substring(cust, 1, 2), F.substring(branch, 3, 3),
                               F.substring(cust, 3, 7)))


def five_char_zip(c: str | Column, default: str = "99999") -> Column:
    """A numeric ZIP as text: NULL gives the default, short values are zero-padded to five.

    Longer values are kept in full (``lpad`` alone would cut them).
    """
    text = col_of(c).cast("string")
    return (F.when(text.isNull(), F.lit(default))
            .when(F.length(text) < 5, F.lpad(text, 5, "0"))
            .otherwise(text))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date of three integers; NULL when a part is NULL or the date does not exist."""
    four_digits = F.when(col_of(year).between(1, 9999), F.lpad(col_of(year).cast("string"), 4, "0"))
    return F.try_to_date(F.concat(four_digits, F.lit("-"), col_of(month), F.lit("-"), col_of(day)), "yyyy-M-d")


def money(c: str | Column) -> Column:
    """An amount in dollars as an exact ``decimal(18,2)``, rounded half away from zero; NULL if it does not fit."""
    return col_of(c).try_cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of the non-NULL values, NULL when there is none."""
    return F.sum(col_of(c)).cast(MONEY)


def sum_or_zero(c: str | Column) -> Column:
    """Exact decimal sum of the non-NULL values, 0 when there is none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def instant(c: str | Column) -> Column:
    """Read an ISO 8601 text with offset (``2019-07-04T11:23:11.000-04:00``) as an instant."""
    return col_of(c).try_cast("timestamp")


def rounded_pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` of two counts as ``decimal(5,2)``, rounded half up once; NULL when whole is 0."""
    p, w = col_of(part).cast("bigint"), col_of(whole).cast("bigint")
    hundredths = F.call_function("div", p * 20_000 + w, w * 2)
    return F.when(w != 0, hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def ratio_pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double; NULL when whole is NULL or 0."""
    w = col_of(whole).cast("double")
    return F.when(w == 0, F.lit(None)).otherwise(col_of(part).cast("double") * 100 / w)
