"""Byte-pair merges, Merkle trees and prefix tries against plain versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fanout.llm import prefix_trie as tries
from fanout.llm.byte_pairs import BytePairs, token_ids, token_round_trips, token_text
from fanout.llm.merkle import folded_root, row_digest, with_proofs
from fanout.llm.tokens import broadcast_tokenizer, default_tokenizer_file
from tests.helpers import plan_text


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_merges_equal_the_tokenizers_library():
    draw, file = random.Random(1), default_tokenizer_file()
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        pairs = BytePairs(definition.read())
    # Made-up strings: a special token inside text, runs of one letter, a long word and mixed scripts.
    texts = ["", None, "a", "a" * 999, "x<|endoftext|> y\n\n", "<|endoftext|>", "\r\nq é　ü 12", "don't 's  x\t z",
             "".join(draw.choice("abcdefghij") for _ in range(5000)), "漢字かな交じり文" * 50]
    texts += ["".join(draw.choice(" \n'ast1Aé中😀̀") for _ in range(draw.randrange(40))) for _ in range(1000)]
    for some in (texts, texts[::-1]):  # the second time all words are known
        ids, bounds = pairs.encode(some)
        for text, first, last in zip(some, bounds, bounds[1:]):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert ids[first:last].tolist() == expected
            assert pairs.decode(ids[first:last], np.array([0, last - first])) == [library.decode(expected, skip_special_tokens=False)]
    assert pairs.decode(np.array([-1, 10**6, 64]), np.array([0, 2, 3])) == ["", library.decode([64])]


def test_token_columns_round_trip(spark):
    vocabulary = broadcast_tokenizer(spark, default_tokenizer_file())
    rows = spark.createDataFrame([(1, "a b\nc", "x"), (2, None, "y"), (2, None, "y"), (3, "", None)], "id int, text string, ids string")
    got = rows.select("id", token_ids("text", vocabulary).alias("tokens"), "ids").select(
        "id", F.size("tokens"), token_text("tokens", vocabulary)).collect()
    assert sorted(map(tuple, got)) == [(1, 4, "a b\nc"), (2, 0, ""), (2, 0, ""), (3, 0, "")]
    assert rows.limit(0).select(token_ids("text", vocabulary)).count() == 0


def test_round_trips_take_one_python_worker_a_task(spark):
    vocabulary = broadcast_tokenizer(spark, default_tokenizer_file())
    texts = ["a b\nc", None, "", "é <|endoftext|> x" * 9, "long text " * 150_000, "end"]  # the long one is a block of its own
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    done = token_round_trips(rows, vocabulary)
    expected = rows.select("doc_id", token_ids("text", vocabulary).alias("ids")).select("*", token_text("ids", vocabulary))
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, expected.collect()))
    assert plan_text(done).count("InArrow") == 1 and "EvalPython" not in plan_text(done)


def _tree(nodes, arity):
    """Root of the nodes, and every leaf's (before, after) steps up to it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                step = "".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)
                for leaf in members[i]:
                    paths[leaf].append(step)
        nodes, members = [_digest(*(nodes[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3])
def test_merkle_paths_lead_to_the_root(spark, arity):
    sizes = {None: 2, "": 1, "a": 28, "b": 3, "é": 10}
    rows = [(group, i // 2 if i else None, f"{group}{i}", "old") for group, size in sizes.items() for i in range(size)]
    rows += rows[-1:]  # a repeated row
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "part string, id int, text string, root string").withColumn("leaf", row_digest("part", "id", "text"))
    got = with_proofs(df, "part", ["id"], "leaf", arity)
    assert got.columns == ["part", "id", "text", "leaf", "subroot", "root", "path"]
    by_group = defaultdict(list)
    for row in got.collect():
        encoded = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.part, row.id, row.text))
        assert row.leaf == _digest(encoded)
        by_group[row.part].append(row)
    groups = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((r for r in by_group[g]), key=lambda r: (r.id is not None, r.id or 0, r.leaf)) for g in groups}
    trees = {g: _tree([r.leaf for r in leaves[g]], arity) for g in groups}
    root, above = _tree([trees[g][0] for g in groups], arity)
    for group, upper in zip(groups, above):
        for row, path in zip(leaves[group], trees[group][1]):
            assert (row.subroot, row.root) == (trees[group][0], root)
            if [r.leaf for r in leaves[group]].count(row.leaf) == 1:
                assert [tuple(step) for step in row.path] == path + upper
    altered = F.when(F.col("text") == "a7", F.lit("0" * 64)).otherwise(F.col("leaf"))
    failed = got.filter(folded_root(altered, "path") != F.col("root"))
    assert [r.text for r in failed.collect()] == ["a7"]
    assert with_proofs(df.limit(0), "part", ["id"], "leaf").count() == 0


def _plain_trie(chats):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(ids), len(node)): (min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
                                    sorted(i for i in ids if len(chats[i]) == len(node))) for node, ids in members.items()}


@pytest.mark.parametrize("per_range", [30, 100_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, per_range):
    monkeypatch.setattr(tries, "TURNS_PER_RANGE", per_range)
    draw = random.Random(3)
    # Chats made up for the test: short ones, copies of one, and long ones that part late.
    chats = {i: tuple((draw.choice(["user", ""]), draw.choice(["", "a", "bcd"])) for _ in range(draw.randrange(5))) for i in range(60)}
    chats |= {i: (("user", "hi"), ("assistant", "yo")) for i in range(60, 90)}
    chats |= {i: tuple(("user", "x" * (n % 3)) for n in range(40)) + (("user", str(i % 3)),) * (i % 4) for i in range(90, 98)}
    rows = [(i, n if n else None, role or None, text or None, 1) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", 1))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, range int")
    trie = tries.prefix_trie(turns, spark.createDataFrame([(i,) for i in chats], "conv_id long"))
    expected = _plain_trie(chats)
    ends = defaultdict(list)
    for row in sorted(trie.endings.collect(), key=lambda r: r.part):
        ends[row.conv_id, row.depth] += row.conv_ids
    nodes = trie.nodes.collect()
    assert len(nodes) == len(expected)
    for n in nodes:
        assert (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved, ends[n.conv_id, n.depth]) == expected[n.conv_id, n.depth]
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in tries.ending_digests(trie.endings).collect()}
    assert digests == {node: _digest(",".join(map(str, ids))) for node, ids in ends.items() if ids}


def test_empty_table_has_no_trie(spark):
    trie = tries.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == trie.endings.count() == tries.ending_digests(trie.endings).count() == 0
