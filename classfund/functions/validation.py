"""Validation of raw requests: every value arrives as text and is checked
and typed with built-in expressions, producing the typed value, a flag for
validity and a reason for the first failed check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY
from .columns import PLAIN_AMOUNT, col, generated_id, strict_iso_date

# Flag spellings accepted for the optional-donation flag, compared trimmed and
# ignoring case; null or empty means "not given".
TRUE_WORDS = ["true", "yes", "1"]
FALSE_WORDS = ["false", "no", "0"]


def parsed_amount(text: str | Column) -> Column:
    """Money from a non-negative plain decimal (trimmed, at most two decimals), else null."""
    t = F.trim(col(text))
    return F.when(t.rlike(PLAIN_AMOUNT), t.try_cast(MONEY))


def parsed_flag(text: str | Column) -> Column:
    """True / false from the accepted spellings, null when not given or not understood."""
    t = F.lower(F.trim(col(text)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def flag_ok(text: str | Column) -> Column:
    t = F.lower(F.trim(col(text)))
    return col(text).isNull() | (t == F.lit("")) | t.isin(*TRUE_WORDS, *FALSE_WORDS)


def parsed_count(text: str | Column) -> Column:
    """A 32-bit integer from text made only of digits, else null."""
    t = col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def optional_amount(text: str | Column) -> tuple[Column, Column]:
    """(value, ok) for an amount that may be null or empty."""
    empty = col(text).isNull() | (F.trim(col(text)) == F.lit(""))
    value = parsed_amount(text)
    return value, empty | value.isNotNull()


def optional_date(text: str | Column) -> tuple[Column, Column]:
    """(value, ok) for a YYYY-MM-DD date that may be null or empty; blanks alone are not a date."""
    empty = col(text).isNull() | (col(text) == F.lit(""))
    value = strict_iso_date(text)
    return value, empty | value.isNotNull()


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, null when all pass."""
    reason = F.lit(None).cast("string")
    for ok, name in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def validate_donation_requests(requests: DataFrame, namespace: str = "donations") -> DataFrame:
    """Typed donation columns, ``reason`` (null when accepted) and a derived donation id."""
    amount = parsed_amount("amount")
    cart = parsed_count("cart_seq")
    checks = [
        (amount.isNotNull(), "bad_amount"),
        (flag_ok("donor_opt"), "bad_flag"),
        (F.col("cart_seq").isNull() | cart.isNotNull(), "bad_cart_seq"),
    ]
    return requests.select(
        "*",
        generated_id(namespace, "request_id").alias("donation_id"),
        amount.alias("donation_amount"),
        parsed_flag("donor_opt").alias("donation_included_optional_donation"),
        cart.alias("donor_cart_sequence"),
        first_failure(checks).alias("reason"),
    )


def validate_project_requests(requests: DataFrame, namespace: str = "projects") -> DataFrame:
    """Typed project columns, ``reason`` (null when accepted) and a derived project id."""
    cost, cost_ok = optional_amount("proj_cost")
    expires, date_ok = optional_date("proj_exp_date")
    checks = [(cost_ok, "bad_cost"), (date_ok, "bad_exp_date")]
    return requests.select(
        "*",
        generated_id(namespace, "request_id").alias("project_id"),
        cost.alias("project_cost"),
        expires.alias("project_expiration_date"),
        first_failure(checks).alias("reason"),
    )
