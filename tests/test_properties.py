"""Property checks against brute-force Python versions."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dqloop.functions.values import as_date, as_number, normalize

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_normalize(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("", "NULL", "null") else t


def py_number(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    try:
        d = Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= 38 else None


def py_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


values = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?[ ]?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.sampled_from(["", "NULL", "null", " NULL ", "Null", "abc", "1e3", "-0", "1,299.00", "\t1", "12.", "-0.5"]),
    st.text(alphabet=" 0123456789.-+ae\t", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=60))
def test_value_parsing_matches_python(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(normalize("v").alias("n"), as_number(normalize("v")).alias("x"), as_date(normalize("v")).alias("d")).collect()
    for v, r in zip(vals, got):
        n = py_normalize(v)
        assert r.n == n
        assert r.x == py_number(n)
        assert r.d == py_date(n)


field = st.text(alphabet='ab ,"x1-', max_size=6)


def encode(fields):
    out = []
    for f in fields:
        if any(c in f for c in ',"') or f != f.strip(" "):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)
