"""History of versions: late, repeated and reordered extracts give the same table."""

import itertools
import random

from fanout.operators.history import build_history, extend_history, observations

SCHEMA = "id int, v string, at int"


def _plain(rows):
    """Versions with the runs of their record's stamps at which they hold."""
    found = set()
    for record in {r[0] for r in rows}:
        stamps = sorted({r[2] for r in rows if r[0] == record})
        for value in {r[1] for r in rows if r[0] == record}:
            holds = [(record, value, stamp) in rows for stamp in stamps]
            for is_held, places in itertools.groupby(range(len(stamps)), key=lambda i: holds[i]):
                places = list(places)
                if is_held:
                    after = stamps[places[-1] + 1] if places[-1] + 1 < len(stamps) else None
                    found.add((record, value, stamps[places[0]], after))
    return found


def test_extracts_in_any_order_give_the_same_history(spark):
    draw = random.Random(9)
    rows = [(draw.choice([1, 2, 3, None]), draw.choice(["a", "b", None]), draw.choice([10, 20, 30, 40, 50, None])) for _ in range(60)]
    extracts = [rows[:20], rows[20:45], rows[45:], rows[:10]]
    expected = _plain({r for r in rows if r[0] is not None and r[2] is not None})
    for order in (extracts, extracts[::-1]):
        history, undated = None, 0
        for extract in order:
            observed, rest = observations(spark.createDataFrame(extract, SCHEMA), "id", "at")
            undated += rest.count()
            history = build_history(observed, "id") if history is None else extend_history(history, observed, "id")
        got = [(r.id, r.v, r.valid_from, r.valid_to) for r in history.collect()]
        assert len(got) == len(expected) and set(got) == expected
        assert undated == sum(r[0] is None or r[2] is None for extract in extracts for r in extract)
