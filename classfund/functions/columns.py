"""Column expressions shared by the jobs.

Everything here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage code generation on the JVM; none of it calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder printed for a missing value in display text and fills.
NONE_TEXT = "None"

# A non-negative plain decimal: digits, at most one point, at most two decimals.
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A calendar date written exactly as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage_funded(total: str | Column, cost: str | Column) -> Column:
    """total / cost * 100 as a double, not capped; null for a null or zero cost."""
    return F.try_divide(col(total).cast("double"), col(cost).cast("double")) * F.lit(100.0)


def rounded_share(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """part / whole * 100 rounded half to even (0.125 -> 0.12); null when whole is 0."""
    # Counts are divided as decimals: a double can lie just beside a tie such as 14.375.
    exact = F.try_divide(col(part).cast("decimal(20,0)") * 100, col(whole).cast("decimal(20,0)"))
    return F.bround(exact, places).cast("double")


def share(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double fraction."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double"))


def strict_iso_date(text: str | Column) -> Column:
    """The date for text that is exactly a valid YYYY-MM-DD date, else null."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def format_label(project_id: str | Column, title: str | Column) -> Column:
    """Display label '<id> - <title>', a null written as 'None'."""
    return F.concat(
        F.coalesce(col(project_id), F.lit(NONE_TEXT)),
        F.lit(" - "),
        F.coalesce(col(title), F.lit(NONE_TEXT)),
    )


def text_or_none(c: str | Column) -> Column:
    """A value as display text, 'None' when null."""
    return F.coalesce(col(c).cast("string"), F.lit(NONE_TEXT))


def money_text(c: str | Column) -> Column:
    """An amount with exactly two decimals, 'None' when null."""
    return F.coalesce(col(c).cast("decimal(38,2)").cast("string"), F.lit(NONE_TEXT))


def generated_id(namespace: str, *keys: str | Column) -> Column:
    """A 32-character lower-case hex id, derived from a namespace and the row's keys.

    Deriving the id from the request key (instead of drawing a random one)
    makes a replayed write produce the same ids, so reruns stay idempotent.
    """
    parts = [F.lit(namespace)] + [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws("\u001f", *parts))
