"""Export guards and profiles on hand-built values."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fanout.functions.rules import BUILTIN_STATE_RULES
from fanout.operators.lookup import rule_hits, rule_lookup, rule_shadowing
from fanout.operators.profile import csv_losses, near_misses, slug_guard, unmapped_values

# City spellings as they might be typed; made up for the test.
CITIES = ["Bangalore", "bangalore", "BANGALORE", " Pune", "Chennai\t", "Bengalūru", "", None, "\nGoa ",
          "Atlantis", "Atlantis", "Siliguri"]


def _cities(spark):
    return spark.createDataFrame([(i, c) for i, c in enumerate(CITIES)], "res_id bigint, city string")


def test_near_misses(spark):
    got = {r.city: (r.rule_city, r.state, r.n_rows) for r in near_misses(_cities(spark), "city", BUILTIN_STATE_RULES).collect()}
    assert got == {
        "bangalore": ("Bangalore", "Karnataka", 1),
        "BANGALORE": ("Bangalore", "Karnataka", 1),
        " Pune": ("Pune", "Maharashtra", 1),
        "Chennai\t": ("Chennai", "Tamil Nadu", 1),
        "\nGoa ": ("Goa", "Goa", 1),
    }


def test_unmapped_values_keep_null_and_empty_apart(spark):
    got = {r.city: (r.n_rows, r.n_restaurants)
           for r in unmapped_values(_cities(spark), "city", BUILTIN_STATE_RULES, "res_id").collect()}
    assert got[None] == (1, 1) and got[""] == (1, 1) and got["Atlantis"] == (2, 2)
    assert "Bangalore" not in got and "Siliguri" not in got
    assert sum(n for n, _ in got.values()) == len(CITIES) - 2


def test_slug_guard(spark):
    keys = ["Bangalore", "bangalore", "_hidden", ".dot", "a/b", "", None, "Goa", "x%y", "Tab\there", "B_C", "b c"]
    df = spark.createDataFrame([(k,) for k in keys], "city string")
    got = {r.key: (r.slug, r.problem) for r in slug_guard(df, "city").collect()}
    assert got == {
        "Bangalore": ("bangalore", "collision"),
        "bangalore": ("bangalore", "collision"),
        "_hidden": ("_hidden", "hidden"),
        ".dot": (".dot", "hidden"),
        "a/b": ("a/b", "escape"),
        "": ("", "empty"),
        None: (None, "null"),
        "x%y": ("x%y", "escape"),
        "Tab\there": ("tab\there", "escape"),
        "B_C": ("b_c", "collision"),
        "b c": ("b_c", "collision"),
    }


def test_csv_losses(spark):
    rows = [(1, " a", "", "x"), (2, "b\t", "ok", ""), (3, "", "\x01c", None), (4, None, "d", "y")]
    df = spark.createDataFrame(rows, "res_id bigint, name string, address string, city string")
    got = {(r.column, r.kind): r.n_rows for r in csv_losses(df, ["res_id", "name", "address"], ["city"]).collect()}
    assert got == {("name", "edge_space"): 2, ("name", "empty"): 1, ("address", "empty"): 1,
                   ("address", "edge_space"): 1, ("city", "empty"): 1}


def test_rule_diagnostics(spark):
    rules = spark.createDataFrame(
        [(10, "a", "X"), (20, "b", "Y"), (30, "a", "Z"), (40, "a", "X"), (50, None, "N"), (60, "c", "Y")],
        "priority int, city string, state string")
    lookup = {r.city: tuple(r)[1:] for r in rule_lookup(rules).collect()}
    assert lookup == {"a": ("X", 10, 3, True), "b": ("Y", 20, 1, False), "c": ("Y", 60, 1, False)}
    dead = {r.priority: (r.shadowed_by, r.same_state) for r in rule_shadowing(rules).collect()}
    assert dead == {30: (10, False), 40: (10, True), 50: (None, None)}
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("q",), (None,)], "city string")
    hits = {r.priority: r.hits for r in rule_hits(df, "city", rules).collect()}
    assert hits == {10: 2, 20: 1, 30: 0, 40: 0, 50: 0, 60: 0, None: 2}


def test_repeated_rows(spark):
    from fanout.operators.profile import repeated_rows
    rows = [("K", 1, "a"), ("K", 1, "a"), ("K", 1, "b"), ("K", 2, None), ("K", 2, None), ("K", None, "x"),
            ("K", None, "y"), ("T", 3, "c")]
    df = spark.createDataFrame(rows, "s string, id int, v string")
    got = {r.s: tuple(r)[1:] for r in repeated_rows(df, "s", "id", ["id", "v"]).collect()}
    # K: 7 rows, 5 distinct, 2 repeats; id 1 has two versions, null ids are not counted.
    assert got == {"K": (7, 5, 2, 1), "T": (1, 1, 0, 0)}


def _python_guard(keys):
    escaped = set("\"#%'*/:=?\\[]^{}")
    slugs = {k: None if k is None else k.replace(" ", "_").lower() for k in set(keys)}
    per_slug = {}
    for k, s in slugs.items():
        if s is not None:
            per_slug[s] = per_slug.get(s, 0) + 1
    out = {}
    for k, s in slugs.items():
        if k is None:
            problem = "null"
        elif s == "":
            problem = "empty"
        elif s[0] in "_.":
            problem = "hidden"
        elif any(ord(c) < 0x20 or ord(c) == 0x7F or c in escaped for c in s):
            problem = "escape"
        elif per_slug[s] > 1:
            problem = "collision"
        else:
            continue
        out[k] = (s, problem)
    return out


guard_keys = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB _.-/%=\t\x7féÉ", max_size=4)), max_size=15)


@settings(max_examples=15, deadline=None)
@given(keys=guard_keys)
def test_slug_guard_matches_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "city string")
    got = {r.key: (r.slug, r.problem) for r in slug_guard(df, "city").collect()}
    assert got == _python_guard(keys)


near_values = st.lists(st.one_of(st.none(), st.sampled_from(
    ["Bangalore", "bangalore", " GOA", "Goa\n", "\tPune ", "Pune", "Mysore\r", "x", "", "Bengalūru", "DELHI"])),
    max_size=12)


@settings(max_examples=10, deadline=None)
@given(values=near_values)
def test_near_misses_match_python(spark, values):
    decided = {}
    for label, cities in BUILTIN_STATE_RULES:
        for c in cities:
            decided.setdefault(c, label)
    folded = {}
    for c, label in decided.items():
        folded.setdefault(c.strip(" \t\n\r\f\v").lower(), (c, label))
    expected = {}
    for v in values:
        if v is None or v in decided:
            continue
        hit = folded.get(v.strip(" \t\n\r\f\v").lower())
        if hit:
            expected[v] = (hit[0], hit[1], expected.get(v, (None, None, 0))[2] + 1)
    df = spark.createDataFrame([(v,) for v in values], "city string")
    got = {r.city: (r.rule_city, r.state, r.n_rows) for r in near_misses(df, "city", BUILTIN_STATE_RULES).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["", " a", "a ", "\ta", "a", "\x01", "é "])),
                               st.one_of(st.none(), st.sampled_from(["", "x", " x"]))), max_size=10))
def test_csv_losses_match_python(spark, rows):
    df = spark.createDataFrame(rows, "name string, city string")
    got = {(r.column, r.kind): r.n_rows for r in csv_losses(df, ["name"], ["city"]).collect()}
    expected = {}
    for name, city in rows:
        if name is not None and name and (ord(name[0]) <= 0x20 or ord(name[-1]) <= 0x20):
            expected[("name", "edge_space")] = expected.get(("name", "edge_space"), 0) + 1
        if name == "":
            expected[("name", "empty")] = expected.get(("name", "empty"), 0) + 1
        if city == "":
            expected[("city", "empty")] = expected.get(("city", "empty"), 0) + 1
    assert got == expected
