"""Bucket inventory: live versions, data files, decoding and unfinished slug directories."""

import datetime
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st

from fanout.sources.listing import incomplete_exports, listing_manifest

SCHEMA = ("name string, bucket string, size bigint, generation bigint, metageneration bigint, "
          "content_type string, storage_class string, md5_hash string, time_created timestamp, updated timestamp")
T0 = datetime.datetime(2025, 1, 1)


def _row(name, size=10, generation=1, meta=1, day=0):
    t = T0 + datetime.timedelta(days=day)
    return (name, "bkt", size, generation, meta, "text/csv", "STANDARD", "h", t, t)


# Invented object names covering each kind of path in an export bucket.
ROWS = [
    _row("exp/karnataka/State=Karnataka/City=Bangalore/part-1.csv", 5, 1),
    _row("exp/karnataka/State=Karnataka/City=Bangalore/part-1.csv", 7, 2, day=3),
    _row("exp/karnataka/State=Karnataka/City=Bangalore/part-1.csv", 7, 2, day=3),
    _row("exp/karnataka/State=Karnataka/City=Bangalore/part-2.csv", 1, 1, day=1),
    _row("exp/karnataka/_SUCCESS", 0),
    _row("exp/karnataka/"),
    _row("exp/unknown/State=Unknown/City=__HIVE_DEFAULT_PARTITION__/part-3.csv", 4),
    _row("exp/unknown/State=Unknown/City=Hubli%2FDharwad/part-4.csv", 3),
    _row("exp/unknown/State=Unknown/City=A+B%3DC/part-5.csv", 2),
    _row("exp/unknown/_temporary/0/part-9.csv", 2),
    _row("exp/unknown/State=Unknown/City=X/.part-4.csv.crc", 1),
    _row("staging/exp/goa/State=Goa/City=Goa/part-6.csv", 6),
    _row("staging/exp/goa/_SUCCESS", 0),
    _row("test_output/part-0.csv", 1),
    _row("exp/_temporary/x/State=A/City=B/part-7.csv", 1),
]


def test_listing_manifest(spark):
    df = listing_manifest(spark.createDataFrame(ROWS, SCHEMA))
    got = {(r.root, r.slug, r.State, r.City): (r.n_files, r.n_bytes, r.last_updated) for r in df.collect()}
    assert got == {
        ("exp", "karnataka", "Karnataka", "Bangalore"): (2, 8, T0 + datetime.timedelta(days=3)),
        ("exp", "unknown", "Unknown", None): (1, 4, T0),
        ("exp", "unknown", "Unknown", "Hubli/Dharwad"): (1, 3, T0),
        ("exp", "unknown", "Unknown", "A+B=C"): (1, 2, T0),
        ("staging/exp", "goa", "Goa", "Goa"): (1, 6, T0),
    }


def test_incomplete_exports(spark):
    df = incomplete_exports(spark.createDataFrame(ROWS, SCHEMA), ["exp", "staging/exp"])
    got = {(r.root, r.slug): tuple(r)[2:] for r in df.collect()}
    assert got[("exp", "karnataka")] == (2, True, 0, True)
    assert got[("exp", "unknown")] == (3, False, 1, False)
    assert got[("staging/exp", "goa")] == (1, True, 0, True)
    assert got[("exp", "_temporary")] == (0, False, 0, False)


def test_listing_manifest_brute_force_on_inventory(spark, tables_root):
    from fanout.sources.tables import table
    listing = table(spark, f"{tables_root}/odd", "object_listing")
    rows = [tuple(r) for r in listing.collect()]
    live = {}
    for r in set(rows):
        name, gen, meta, upd = r[0], r[3], r[4], r[9]
        if name not in live or (gen, meta, upd) > live[name][0]:
            live[name] = ((gen, meta, upd), r)
    expected = {}
    for name, (_, r) in live.items():
        parts = name.split("/")
        if len(parts) < 5 or any(p.startswith("_") for p in parts):
            continue
        root, slug, s, c, f = "/".join(parts[:-4]), parts[-4], parts[-3], parts[-2], parts[-1]
        if not root or not s.startswith("State=") or not c.startswith("City=") or not f or f[0] in "_.":
            continue
        dec = [None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for v in (s[6:], c[5:])]
        k = (root, slug, dec[0], dec[1])
        n, b, u = expected.get(k, (0, 0, None))
        expected[k] = (n + 1, b + r[2], max(u, r[9]) if u else r[9])
    got = {(r.root, r.slug, r.State, r.City): (r.n_files, r.n_bytes, r.last_updated)
           for r in listing_manifest(listing).collect()}
    assert got == expected


def _live(rows):
    live = {}
    for r in set(rows):
        key = (r[3], r[4], r[9])
        if r[0] not in live or key > live[r[0]][0]:
            live[r[0]] = (key, r)
    return {name: r for name, (_, r) in live.items()}


def _brute_incomplete(rows, roots):
    out = {}
    for name in _live(rows):
        root = next((r for r in sorted(roots, key=len, reverse=True) if name.startswith(r + "/")), None)
        if root is None:
            continue
        rest_all = name[len(root) + 1:]
        if "/" not in rest_all:
            continue
        slug, rest = rest_all.split("/", 1)
        if not slug:
            continue
        n_data, success, n_tmp = out.get((root, slug), (0, False, 0))
        parts = rest.split("/")
        is_data = (len(parts) == 3 and parts[0].startswith("State=") and parts[1].startswith("City=")
                   and parts[2] != "" and parts[2][0] not in "_.")
        out[(root, slug)] = (n_data + is_data, success or rest == "_SUCCESS", n_tmp + rest.startswith("_temporary/"))
    return {k: (d, s, t, s and t == 0 and d > 0) for k, (d, s, t) in out.items()}


def test_incomplete_exports_brute_force_on_inventory(spark, tables_root):
    from fanout.sources.tables import table
    listing = table(spark, f"{tables_root}/odd", "object_listing")
    roots = ["restaurant_exports", "staging/restaurant_exports"]
    got = {(r.root, r.slug): tuple(r)[2:] for r in incomplete_exports(listing, roots).collect()}
    assert got == _brute_incomplete([tuple(r) for r in listing.collect()], roots)


segments = st.sampled_from(["exp", "staging", "karnataka", "_temporary", "0", "State=Goa", "State=A%2FB",
                            "City=__HIVE_DEFAULT_PARTITION__", "City=X%3DY", "City=Goa", "part-1.csv",
                            ".part-1.csv.crc", "_SUCCESS", ""])
names = st.lists(segments, min_size=1, max_size=7).map("/".join)


@settings(max_examples=10, deadline=None)
@given(picked=st.lists(st.tuples(names, st.integers(1, 3), st.integers(1, 2)), max_size=25))
def test_inventory_jobs_agree_with_brute_force_on_generated_names(spark, picked):
    rows = [_row(n, size=g * 10 + m, generation=g, meta=m, day=g) for n, g, m in picked]
    df = spark.createDataFrame(rows, SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
    roots = ["exp", "staging/exp"]
    got = {(r.root, r.slug): tuple(r)[2:] for r in incomplete_exports(df, roots).collect()}
    assert got == _brute_incomplete(rows, roots)
    expected = {}
    for name, r in _live(rows).items():
        parts = name.split("/")
        if len(parts) < 5 or any(p.startswith("_") for p in parts):
            continue
        root, slug, s, c, f = "/".join(parts[:-4]), parts[-4], parts[-3], parts[-2], parts[-1]
        if not root or not s.startswith("State=") or not c.startswith("City=") or not f or f[0] in "_.":
            continue
        dec = [None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for v in (s[6:], c[5:])]
        k = (root, slug, dec[0], dec[1])
        n, b, u = expected.get(k, (0, 0, None))
        expected[k] = (n + 1, b + r[2], max(u, r[9]) if u else r[9])
    got = {(r.root, r.slug, r.State, r.City): (r.n_files, r.n_bytes, r.last_updated)
           for r in listing_manifest(df).collect()}
    assert got == expected
