"""Reconciliation flags deleted files and altered values; rerun summaries count whole rows."""

import glob
import os

from fanout.functions.rules import BUILTIN_STATE_RULES
from fanout.operators.reconcile import change_summary, reconcile
from fanout.plans.restaurants import EXPORT_COLUMNS, classify, read_restaurant_export, run_export

SOURCE = "res_id bigint, name string, establishment string, address string, city string, locality string, " \
         "cuisines string, timings string, rating_text string"
# Invented restaurant rows for the test, with duplicates and a null city.
ROWS = [
    (1, "Cafe One", "Cafe", "1 Road", "Bangalore", "MG Road", "Cafe", "9-5", "Good"),
    (1, "Cafe One", "Cafe", "1 Road", "Bangalore", "MG Road", "Cafe", "9-5", "Good"),
    (2, "Dosa Hut", "Quick Bites", "2 Road", "Mysore", "Centre", "South Indian", "8-8", "Average"),
    (3, "Tea Stop", None, "3 Road", "Chennai", "T Nagar", "Tea", None, "Poor"),
    (4, "Nowhere", "Bar", "4 Road", None, None, "Bar", "6-1", None),
]


def _export(spark, scratch):
    src = spark.createDataFrame(ROWS, SOURCE)
    root = f"{scratch}/root"
    run_export(src, BUILTIN_STATE_RULES, root)
    return classify(src), root


def _by_state(df):
    return {r.State: (r.expected_rows, r.actual_rows, r.is_match) for r in df.collect()}


def test_intact_export_matches(spark, scratch):
    expected, root = _export(spark, scratch)
    got = _by_state(reconcile(expected, read_restaurant_export(spark, root), "State", list(EXPORT_COLUMNS)))
    assert got == {"Karnataka": (3, 3, True), "Tamil Nadu": (1, 1, True), "Unknown": (1, 1, True)}


def test_deleted_file_is_flagged(spark, scratch):
    expected, root = _export(spark, scratch)
    victim = glob.glob(f"{root}/karnataka/State=Karnataka/City=Mysore/part-*.csv")[0]
    os.remove(victim)
    got = _by_state(reconcile(expected, read_restaurant_export(spark, root), "State", list(EXPORT_COLUMNS)))
    assert got["Karnataka"] == (3, 2, False)
    assert got["Tamil Nadu"] == (1, 1, True)


def test_altered_value_is_flagged(spark, scratch):
    expected, root = _export(spark, scratch)
    path = glob.glob(f"{root}/tamil_nadu/State=Tamil Nadu/City=Chennai/part-*.csv")[0]
    text = open(path, encoding="utf-8").read()
    open(path, "w", encoding="utf-8").write(text.replace("Poor", "Good"))
    # The local file system keeps a checksum beside each file; an edited object has none.
    crc = os.path.join(os.path.dirname(path), "." + os.path.basename(path) + ".crc")
    os.remove(crc)
    got = _by_state(reconcile(expected, read_restaurant_export(spark, root), "State", list(EXPORT_COLUMNS)))
    assert got["Tamil Nadu"] == (1, 1, False)
    assert got["Karnataka"] == (3, 3, True)


def test_swapped_nulls_do_not_collide(spark):
    a = spark.createDataFrame([("k", "x", None)], "k string, a string, b string")
    b = spark.createDataFrame([("k", None, "x")], "k string, a string, b string")
    assert reconcile(a, b, "k").collect()[0].is_match is False


def test_change_summary_brute_force(spark):
    before = spark.createDataFrame([("s", 1), ("s", 1), ("s", 2), ("t", 5), ("u", None)], "k string, v int")
    after = spark.createDataFrame([("s", 1), ("s", 3), ("s", 3), ("u", None), ("u", None)], "k string, v int")
    got = {r.k: tuple(r)[1:] for r in change_summary(before, after, "k", ["k", "v"]).collect()}
    # s: kept one (1); removed (1, 2); added (3, 3). t: untouched. u: kept one null row, added one.
    assert got == {"s": (3, 3, 1, 2, 2), "t": (1, 1, 1, 0, 0), "u": (1, 2, 1, 0, 1)}


def test_split_after_rerun(spark):
    from fanout.operators.reconcile import split_after_rerun
    before = spark.createDataFrame([(1, "a"), (1, "k"), (2, "k"), (3, "a"), (None, "k")], "id int, slug string")
    after = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (None, "a")], "id int, slug string")
    # Slug a and b are replaced, k is kept: ids 1 and 2 keep an old row in k and get new rows.
    got = {r.id: (r.kept_slugs, r.replaced_slugs) for r in split_after_rerun(before, after, "slug", "id").collect()}
    assert got == {1: ("k", "a"), 2: ("k", "a,b")}


def test_verify_export_in_both_dialects(spark, scratch):
    from fanout.functions.rules import BUILTIN_STATE_RULES
    from fanout.plans.restaurants import verify_export
    # Invented rows with edge spaces, empty strings and the text \N.
    rows = ROWS + [(5, " Pad ", "", "\\N", "Goa", "", "Cafe", " 9-5", "")]
    src = spark.createDataFrame(rows, SOURCE)
    for dialect in ("plain", "strict"):
        root = f"{scratch}/{dialect}"
        run_export(src, BUILTIN_STATE_RULES, root, dialect=dialect)
        report = verify_export(src, BUILTIN_STATE_RULES, root, dialect)
        assert {r.State: r.is_match for r in report.collect()} == {
            "Karnataka": True, "Tamil Nadu": True, "Unknown": True, "Goa": True}
