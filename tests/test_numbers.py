"""The exact rounding rules against Python's rational arithmetic."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from kpiforge.functions.numbers import complement_label, growth_label, percent_label


def _half_away(x: Fraction) -> Fraction:
    """Round to hundredths, ties away from zero."""
    scaled = x * 100
    n = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Fraction(n if scaled >= 0 else -n, 100)


def _label(x: Fraction) -> str:
    text = format(Decimal(x.numerator) / Decimal(x.denominator), ".2f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return ("0" if text in ("-0", "") else text) + "%"


CENTS = st.integers(min_value=-10**9, max_value=10**9)
COUNTS = st.integers(min_value=0, max_value=10**7)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=40))
def test_growth_label_matches_rational_rounding(spark, pairs):
    rows = [(Decimal(c) / 100, Decimal(p) / 100) for c, p in pairs]
    df = spark.createDataFrame(rows, "cur decimal(28,4), prev decimal(28,4)")
    got = [r[0] for r in df.select(growth_label("cur", "prev")).collect()]
    for (c, p), g in zip(pairs, got):
        if p == 0:
            assert g is None
        else:
            assert g == _label(_half_away(Fraction(100 * (c - p), p)))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(COUNTS, COUNTS), min_size=1, max_size=40))
def test_retention_and_churn_labels(spark, pairs):
    df = spark.createDataFrame(pairs, "k long, base long")
    got = df.select(percent_label("k", "base"), complement_label("k", "base")).collect()
    for (k, base), (ret, churn) in zip(pairs, got):
        if base == 0:
            assert ret is None and churn is None
        else:
            r = _half_away(Fraction(100 * k, base))
            assert ret == _label(r)
            assert churn == _label(100 - r)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 200000)], "n long, d long")
    assert [r[0] for r in df.select(percent_label("n", "d")).collect()] == ["12.5%", "-12.5%", "0%"]
    halves = spark.createDataFrame([(Decimal("1.005"), Decimal("100"))], "n decimal(18,4), d decimal(18,4)")
    assert halves.select(percent_label("n", "d")).first()[0] == "1.01%"
