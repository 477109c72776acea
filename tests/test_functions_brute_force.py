"""Column helpers against plain-Python versions of the same rules, on generated strings (nulls included)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from quarry.functions.masking import mask_email, mask_id

ALPHABET = st.sampled_from(list("ab1234567890@ -.,\nxyzÉé+_") + ["é", "中"])
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=20))


def py_mask_id(v):
    if v is None:
        return None
    digits = "".join(ch for ch in v if "0" <= ch <= "9")
    return "*" * (len(digits) - 4) + digits[-4:] if len(digits) > 4 else digits


def py_mask_email(v):
    if v is None or "@" not in v:
        return v
    parts = v.split("@")
    local, domain = parts[0], parts[1]
    if len(local) <= 2:
        return v
    return local[:2] + "*" * (len(local) - 2) + "@" + domain


def py_person(v):
    if v is None:
        return (None, None, None)
    f = v.split(",")
    name = f[0]
    city = f[2] if len(f) > 2 else None
    age = None
    if len(f) > 1:
        a = f[1].strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", a) and -2**31 <= int(a) < 2**31:
            age = int(a)
    return (name, age, city)


def run(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *exprs).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_masks_match_plain_python(spark, values):
    got = run(spark, values, mask_id("v"), mask_email("v"))
    assert got == [(py_mask_id(v), py_mask_email(v)) for v in values]
