"""City-to-state mapping: exact first-match rules, as an expression and as a table join."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fanout.functions.mapping import map_values, map_values_ordered
from fanout.functions.rules import BUILTIN_STATE_RULES, first_match, rule_rows
from fanout.functions.slug import slug
from fanout.operators.lookup import map_by_table, rules_frame

CASES = [
    ("Bangalore", "Karnataka", "karnataka"),
    ("Raipur", "Chhattisgarh", "chhattisgarh"),
    ("Noida", "Uttar Pradesh", "uttar_pradesh"),
    ("Agra", "Uttar Pradesh", "uttar_pradesh"),
    ("Siliguri", "West Bengal", "west_bengal"),
    ("Srinagar", "Jammu and Kashmir", "jammu_and_kashmir"),
    ("Tirupati", "Tamil Nadu", "tamil_nadu"),
    ("Meerut", "Uttarakhand", "uttarakhand"),
    ("Mohali", "Chandigarh", "chandigarh"),
    ("mumbai", "Unknown", "unknown"),
    (" Pune", "Unknown", "unknown"),
    ("Atlantis", "Unknown", "unknown"),
    ("", "Unknown", "unknown"),
    (None, "Unknown", "unknown"),
]


def test_builtin_rule_set_shape():
    assert len(BUILTIN_STATE_RULES) == 29
    assert sum(len(c) for _, c in BUILTIN_STATE_RULES) == 92
    assert len(first_match(BUILTIN_STATE_RULES)) == 91
    assert len({label for label, _ in BUILTIN_STATE_RULES}) == 25


def test_mapping_cases_in_both_forms(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "i int, City string")
    expr = df.select("i", map_values("City").alias("State"), map_values_ordered("City").alias("Ordered"))
    table = map_by_table(df, "City", rules_frame(spark, BUILTIN_STATE_RULES), "State")
    by_expr = {r.i: (r.State, r.Ordered) for r in expr.collect()}
    by_table = {r.i: r.State for r in table.collect()}
    slugs = {r.i: r.s for r in df.select("i", slug(map_values("City")).alias("s")).collect()}
    for i, (_, state, slug_value) in enumerate(CASES):
        assert by_expr[i] == (state, state)
        assert by_table[i] == state
        assert slugs[i] == slug_value
    assert table.count() == len(CASES)


def test_first_rule_wins_on_overlap(spark):
    rules = [("X", ("a", "b")), ("Y", ("b", "c"))]
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "v string")
    got = dict(df.select("v", map_values("v", rules, "Z").alias("m")).collect())
    assert got == {"a": "X", "b": "X", "c": "Y", "d": "Z"}
    joined = dict(map_by_table(df, "v", rules_frame(spark, rules), "m", "Z").collect())
    assert joined == got


def test_repeated_rows_stay_repeated(spark):
    df = spark.createDataFrame([("Agra",), ("Agra",), ("Siliguri",)], "City string")
    table = map_by_table(df, "City", rules_frame(spark, BUILTIN_STATE_RULES), "State")
    assert sorted(r.State for r in table.collect()) == ["Uttar Pradesh", "Uttar Pradesh", "West Bengal"]


def test_rule_with_null_city_matches_nothing(spark):
    rules = spark.createDataFrame([(1, None, "Nowhere"), (2, "a", "A")], "priority int, city string, state string")
    df = spark.createDataFrame([(None,), ("a",)], "c string")
    assert sorted(map_by_table(df, "c", rules, "s").collect(), key=str) == sorted(
        [(None, "Unknown"), ("a", "A")], key=str)


values = st.sampled_from(["a", "b", "c", "A", " a", "d", ""])
rule_sets = st.lists(st.tuples(st.sampled_from(["X", "Y", "Z"]), st.lists(values, min_size=1, max_size=3)),
                     min_size=0, max_size=5)


@settings(max_examples=15, deadline=None)
@given(rules=rule_sets, rows=st.lists(st.one_of(st.none(), values), max_size=8))
def test_expression_and_table_forms_agree(spark, rules, rows):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, v string")
    rules_df = spark.createDataFrame(rule_rows(rules), "priority int, city string, state string")
    expr = {r.i: r.m for r in df.select("i", map_values("v", rules).alias("m")).collect()}
    ordered = {r.i: r.m for r in df.select("i", map_values_ordered("v", rules).alias("m")).collect()}
    table = {r.i: r.m for r in map_by_table(df, "v", rules_df, "m").collect()}
    assert expr == ordered == table
    assert len(table) == len(rows)


def test_expression_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("Agra",)], "City string").select(map_values("City").alias("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
