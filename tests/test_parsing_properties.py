"""Property test: the strict Spark parsers against a plain-Python statement of the same rules."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.operators.clean import cast_columns

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def expected(text, type_name):
    if text is None:
        return None
    t = text.strip(" ")
    if type_name in INT_RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        lo, hi = INT_RANGES[type_name]
        return v if lo <= v <= hi else None
    if type_name == "double":
        return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t) else None
    if type_name == "boolean":
        return {"true": True, "false": False}.get(t.lower())
    if type_name == "date":
        if re.fullmatch(r"[0-9]{4}", t):
            return datetime.date(int(t), 1, 1) if int(t) >= 1 else None
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
        if not m:
            return None
        try:
            return datetime.date(*map(int, m.groups()))
        except ValueError:
            return None
    raise ValueError(type_name)


numberish = st.builds(
    lambda sign, digits, frac, exp, pad: f"{pad}{sign}{digits}{frac}{exp}{pad}",
    st.sampled_from(["", "+", "-", "--"]),
    st.text("0123456789", min_size=0, max_size=21),
    st.sampled_from(["", ".", ".5", ".25", ".x"]),
    st.sampled_from(["", "e3", "E-2", "e", "e+400", "d"]),
    st.sampled_from(["", " ", "  ", "\t", "\n"]),
)
dateish = st.builds(
    lambda y, m, d, sep, pad: f"{pad}{y}{sep}{m}{sep}{d}{pad}" if sep else f"{pad}{y}{pad}",
    st.integers(1000, 2999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["-", "/", ""]),
    st.sampled_from(["", " ", "\t"]),
)
boolish = st.sampled_from(["true", "FALSE", " True ", "yes", "0", "1", "t", "", "tRuE", "false\n"])
texts = st.one_of(numberish, dateish, boolish, st.text(max_size=8), st.none())


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_parsers_follow_the_rules(spark, values):
    types = {"i": "int", "b": "bigint", "d": "double", "dt": "date", "bo": "boolean"}
    rows = [tuple(v for _ in types) for v in values]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in types))
    got = cast_columns(df, types).collect()
    for v, row in zip(values, got):
        for c, t in types.items():
            assert row[c] == expected(v, t), (repr(v), t, row[c])
