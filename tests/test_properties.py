"""Column functions against plain-Python references on generated inputs."""

from __future__ import annotations

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from panelwise.functions import scalar


def python_round_ratio(a: int, b: int, digits: int):
    if b == 0:
        return None
    q = Fraction(a, b) * 10 ** digits
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10 ** digits


def python_parse_money(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"\d+\.?\d*|\.\d+", kept):
        return None
    return float(kept)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=200))
def test_round_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(scalar.round_ratio("a", "b", 4)).collect()]
    assert got == [python_round_ratio(a, b, 4) for a, b in pairs]


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,$€ -na/", max_size=12),
    st.decimals(min_value=0, max_value=10**6, places=2).map(lambda d: f"${d:,}"),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(money_text, min_size=1, max_size=200))
def test_parse_money_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(scalar.parse_money("v")).collect()]
    assert got == [python_parse_money(t) for t in texts]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, width=64), min_size=1, max_size=100))
def test_decimal_comma_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(scalar.decimal_comma("v")).collect()]
    for v, t in zip(values, texts):
        assert "E" not in t and "." not in t
        assert float(t.replace(",", ".")) == v
