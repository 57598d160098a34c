"""Property checks: the Spark validation expressions agree with a plain
Python statement of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from classfund.functions.columns import strict_iso_date
from classfund.functions.validation import flag_ok, parsed_amount, parsed_count, parsed_flag

AMOUNT_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789. -e$,", max_size=22))
FLAG_TEXT = st.one_of(st.none(), st.builds(lambda w, l, r: " " * l + w + " " * r,
                                           st.sampled_from(["true", "True", "TRUE", "yes", "YES", "1", "false",
                                                            "FALSE", "no", "No", "0", "", "maybe", "y", "t"]),
                                           st.integers(0, 2), st.integers(0, 2)))
COUNT_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789x -", max_size=12))
DATE_TEXT = st.one_of(st.none(), st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
                                           st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                                           st.sampled_from(["-", "/", ""])))


def amount_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t) or len(t.split(".")[0].lstrip("0")) > 16:
        return None
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"))


def flag_rule(text):
    t = None if text is None else text.strip(" ").lower()
    if t in ("true", "yes", "1"):
        return True, True
    if t in ("false", "no", "0"):
        return False, True
    return None, t is None or t == ""


def count_rule(text):
    if text is None or not re.fullmatch(r"[0-9]+", text) or int(text) > 2**31 - 1:
        return None
    return int(text)


def date_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(AMOUNT_TEXT, FLAG_TEXT, COUNT_TEXT, DATE_TEXT), min_size=1, max_size=300))
def test_validation_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, "a string, f string, c string, d string")
    got = df.select(parsed_amount("a"), parsed_flag("f"), flag_ok("f"), parsed_count("c"),
                    strict_iso_date("d")).collect()
    for (a, f, c, d), r in zip(rows, got):
        assert r[0] == amount_rule(a), a
        assert (r[1], r[2]) == flag_rule(f), f
        assert r[3] == count_rule(c), c
        assert r[4] == date_rule(d), d
