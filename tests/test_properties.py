"""Laws of the keyed dedup and Type 1 / Type 2 operators on random small inputs with
NULLs, repeated rows and repeated keys (all made up by the generator)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators import current_versions, discarded_by_key, keep_first_by_key, scd_type1, scd_type2

SCHEMA = "k1 int, k2 string, a int, b string"
value = st.one_of(st.none(), st.integers(0, 2))
text = st.one_of(st.none(), st.sampled_from(["x", "y"]))
rows = st.lists(st.tuples(value, text, value, text), max_size=25)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(data=rows)
def test_dedup_laws(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    kept = keep_first_by_key(df, ["k1", "k2"], ["a", "b"])
    keys = Counter((r.k1, r.k2) for r in kept.collect())
    assert all(n == 1 for n in keys.values())
    assert set(keys) == {(r[0], r[1]) for r in data}
    assert _bag(keep_first_by_key(kept, ["k1", "k2"], ["a", "b"])) == _bag(kept)
    lost = discarded_by_key(df, ["k1", "k2"], ["a", "b"])
    assert _bag(kept) + _bag(lost) == Counter(data)


changes = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4), st.integers(0, 3), value, text), max_size=25)


@SETTINGS
@given(data=changes)
def test_scd_laws(spark, data):
    # (key, sequence, tie-breaker, a, b); rows with equal (key, sequence, tie-breaker) are
    # dropped so that every result is determined.
    seen, unique = set(), []
    for k, s, t, a, b in data:
        if (k, s, t) not in seen:
            seen.add((k, s, t))
            unique.append((k, s, t, a, b))
    df = spark.createDataFrame(unique, "k int, s int, t int, a int, b string")
    history = scd_type2(df, ["k"], "s", ["a", "b"], ["t"])
    chunked = scd_type2(df, ["k"], "s", ["a", "b"], ["t"], chunk_by=lambda c: (c / 2).cast("int"))
    assert _bag(history) == _bag(chunked)
    latest = scd_type1(df, ["k"], "s", ["a", "b"], ["t"])
    assert _bag(current_versions(history).select("k", "a", "b")) == _bag(latest)
    for key, versions in _group(history.collect()).items():
        starts = sorted(v["__START_AT"] for v in versions)
        ends = sorted((v["__END_AT"] for v in versions if v["__END_AT"] is not None))
        assert ends == starts[1:]
        assert sum(v["__END_AT"] is None for v in versions) == 1


def _group(versions):
    out = {}
    for v in versions:
        out.setdefault(v.k, []).append(v)
    return out
