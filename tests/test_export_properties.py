"""Properties of the fan-out export on generated rows, odd values included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fanout.sinks.export import UnsafeSlugError, export_by_key
from fanout.sources.export_reader import read_export

SCHEMA = "i int, v string, g string, h string"
EDGE = "".join(chr(c) for c in range(0x21))

texts = st.one_of(st.none(), st.sampled_from(["", " x ", "a,b", 'q"q', "l1\nl2", "cr\r\nlf", "\\N", "é中", "\ttab"]),
                  st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=6))
keys = st.sampled_from(["A", "B b", "C"])
dirs = st.one_of(st.none(), st.sampled_from(["", "h1", "x/y", "k=v", " sp "]))
rows = st.lists(st.tuples(st.integers(0, 9), texts, keys, dirs), max_size=12)


def _expected(rows):
    out = []
    for i, v, g, h in rows:
        t = None if v is None else (v.strip(EDGE) or None)
        out.append((i, t, g, None if h in (None, "") else h))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_export_reads_back_plain_losses_only_and_is_idempotent(spark, scratch, data):
    root = f"{scratch}/root-{abs(hash(repr(data)))}"
    df = spark.createDataFrame(data, SCHEMA)
    try:
        export_by_key(df, root, "g", ["g", "h"])
    except UnsafeSlugError:
        raise AssertionError("generated keys are all safe")
    once = sorted((tuple(r) for r in read_export(spark, root, SCHEMA).collect()), key=repr)
    export_by_key(df, root, "g", ["g", "h"])
    twice = sorted((tuple(r) for r in read_export(spark, root, SCHEMA).collect()), key=repr)
    assert once == twice == _expected(data)
