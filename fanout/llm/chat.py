"""Chat transcripts with their roles repaired at the least cost, and rendered for training.

A legal chat is an optional system turn, then user and assistant turns by turns,
ending with the assistant. Dynamic programming over the last role finds the
cheapest way there: merge a turn into the one before, give it another role, or
insert an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.sources.tables import table

ROLES = ("system", "user", "assistant")
MERGE, INSERT, RELABEL = 1, 2, 3
#: Roles inserted between one role and the next; a role that can't follow is missing.
INSERTED = {
    None: {"system": (), "user": (), "assistant": ("user",)},
    "system": {"user": (), "assistant": ("user",), None: ("user", "assistant")},
    "user": {"assistant": (), "user": ("assistant",), None: ("assistant",)},
    "assistant": {"user": (), "assistant": ("user",), None: ()},
}


def repair(roles: Sequence[str | None]) -> tuple[int, list[tuple[str, tuple[str, ...], bool]], tuple[str, ...]]:
    """Cost, then role, roles inserted before it and whether it joins the previous turn for each turn, then the end.

    Among equally cheap repairs, merging goes before a turn of its own, and
    roles earlier in ROLES before later ones. Roles are compared without case or
    outer white space; an unknown or missing one always costs a new label.
    """
    costs: dict[str | None, int] = {None: 0}
    steps: list[dict[str, tuple[str | None, tuple[str, ...], bool]]] = []
    for role in roles:
        given, best, step = (role or "").strip().lower(), {}, {}
        for new in ROLES:
            for old, cost in costs.items():
                ways = [(MERGE, (), True)] if old == new else []
                if new in INSERTED[old]:
                    ways.append((INSERT * len(INSERTED[old][new]), INSERTED[old][new], False))
                for extra, inserted, merged in ways:
                    total = cost + extra + RELABEL * (new != given)
                    if total < best.get(new, total + 1):
                        best[new], step[new] = total, (old, inserted, merged)
        costs = best
        steps.append(step)
    if not steps:
        return 0, [], ()
    last = min(costs, key=lambda r: costs[r] + INSERT * len(INSERTED[r][None]))
    cost, ending, turns, role = costs[last] + INSERT * len(INSERTED[last][None]), INSERTED[last][None], [], last
    for step in reversed(steps):
        old, inserted, merged = step[role]
        turns.append((role, inserted, merged))
        role = old
    return cost, turns[::-1], ending


def render(roles: Sequence[str], texts: Sequence[str]) -> str:
    """The turns as one string. A start or end mark inside a text gets a space, so it can't pose as one."""
    return "".join(f"<|im_start|>{role}\n{text.replace('<|im_', '<| im_')}<|im_end|>\n" for role, text in zip(roles, texts))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: ``conv_id, cost, roles, text``.

    Turns are taken in order of ``turn``, null first, then of role and text, so
    ties and repeated rows have a fixed order. Null texts are empty; merged texts
    are joined by a line break. Rows without ``conv_id`` form one conversation. A
    conversation becomes one value, so it has to fit into memory.
    """
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chat in batch.column("turns").to_pylist():
                cost, steps, ending = repair([t["role"] for t in chat])
                roles, texts = [], []
                for turn, (role, inserted, merged) in zip(chat, steps):
                    if merged:
                        texts[-1] = "\n".join(filter(None, (texts[-1], turn["text"])))
                    else:
                        roles += [*inserted, role]
                        texts += [*[""] * len(inserted), turn["text"] or ""]
                roles += ending
                texts += [""] * len(ending)
                rows.append((cost, roles, render(roles, texts)))
            cost, roles, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(cost, pa.int64()), pa.array(roles, pa.list_(pa.string())),
                 pa.array(texts, pa.string())], ["conv_id", "cost", "roles", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {kind}, cost bigint, roles array<string>, text string")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations of a table folder, repaired and rendered."""
    return format_chats(table(spark, tables_dir, "conversations"))
