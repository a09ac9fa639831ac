"""Proposed labels, misspellings and list items against plain versions."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from fanout.operators.profile import carriers_per_item
from fanout.operators.proposals import label_proposals, misspellings


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abÄé😀 ") for _ in range(draw.randrange(1, 7)))
    values, known = [word() for _ in range(150)] + ["x" * 5000, None, "", "\tab", "AB"], [word() for _ in range(60)] + [None, "ab"]
    fold = lambda text: text.strip("".join(map(chr, range(33)))).lower()
    texts = {fold(k) for k in known if k}
    expected = {(v, k, _edits(fold(v), fold(k))) for v in values if v and fold(v) and fold(v) not in texts
                for k in known if k and fold(k)}
    got = misspellings(spark.createDataFrame([(v,) for v in values], "v string"), spark.createDataFrame([(k,) for k in known], "k string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {e for e in expected if e[2] in (1, 2)}
    assert misspellings(got.select("value").limit(0), got.select("known").limit(0)).count() == 0


def test_proposals_count_each_row_once(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["a", "b", "", None, "x", "y"]), draw.choice([1, 2, 3, None])) for _ in range(300)] + [("lone", 9)]
    label = {"x": "X", "y": "Y"}
    expected, numbers = {}, defaultdict(set)
    for value, number in rows:
        if value and value not in label and number:
            numbers[value].add(number)
    for value, shared in numbers.items():
        for k, name in label.items():
            if support := sum(v == k and n in shared for v, n in rows):
                expected[value, name] = sum(v == value for v, _ in rows), support
    df = spark.createDataFrame(rows, "city string, number int")
    df = df.withColumn("state", F.when(F.col("city") == "x", "X").when(F.col("city") == "y", "Y").otherwise("none"))
    got = label_proposals(df, "city", "state", "number", "none").collect()
    assert {(r.city, r.state): (r.n_rows, r.n_support) for r in got} == expected and len(got) == len(expected)


def test_list_items_count_each_carrier_once(spark):
    rows = [("S", 1, "a, b,\ta ,,A"), ("S", 1, "b"), ("S", 2, "a"), ("T", 1, "a"), ("S", None, "a"), ("S", 3, None), ("S", 4, " , ")]
    got = carriers_per_item(spark.createDataFrame(rows, "g string, id int, list string"), "g", "list", "id").collect()
    assert sorted(map(tuple, got)) == [("S", "A", 1), ("S", "a", 2), ("S", "b", 1), ("T", "a", 1)]
