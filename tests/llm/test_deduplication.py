"""SimHash groups, repeated lines and repeated bytes against plain versions of each rule."""

import re
from collections import Counter

import numpy as np
import xxhash

from fanout.llm.repeats import without_repeats
from fanout.llm.simhash import _codewords, near_duplicate_groups, without_near_duplicates
from fanout.llm.suffix_array import permuted_common_prefixes, suffix_array
from fanout.llm.suffix_dedup import without_repeated_bytes

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
# Invented texts: copies, near copies, empty, null, repetitive and very long ones.
TEXTS = [LONG, LONG, LONG.replace("w7 ", "x "), LONG.upper(), "", None, "one two", "one two", "a b " * 300,
         " \t\n", "é ü " * 40, " ".join(reversed(WORDS)), LONG + " tail", "z" * 5000, " ".join(WORDS * 60)]
SCHEMA = "doc_id bigint, text string, fingerprint string, key string, removed int"


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "extra", None, i) for i, t in enumerate(texts)], SCHEMA)


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_those_of_an_all_pairs_search(spark):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(_docs(spark)).collect()}
    prints = [_plain_fingerprint(t) for t in TEXTS]
    smallest = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    smallest[i] = min(smallest[i], smallest[j])
    assert got == {i: (prints[i], smallest[i]) for i in range(len(TEXTS))}
    kept = without_near_duplicates(_docs(spark))
    assert kept.columns == _docs(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest))


def test_segments_two_bits_apart_share_a_codeword():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 23, 3000, dtype=np.uint32)
    flips = np.bitwise_or.reduce(np.uint32(1) << random.integers(0, 23, (2, 3000), dtype=np.uint32), axis=0)
    near = [set() for _ in values], [set() for _ in values]
    for sets, segments in zip(near, (values, values ^ flips)):
        for row, word in zip(*_codewords(segments)):
            sets[row].add(word)
    assert all(a & b for a, b in zip(*near))


def test_repeated_lines_stay_in_their_first_document(spark):
    line, other = "this line has more than five words", "another line that is quite long too"
    texts = [f"{line}\nshort\n{other}", f"short\n{line.upper()}\nend", None, "", f"{other}\n{other}", f"new {line}\n{line}"]
    rows = {r.doc_id: r for r in without_repeats(_docs(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "short\nend", None, "", "", f"new {line}\n"]
    for i, text in enumerate(texts):
        rebuilt, at = [], 0
        for span in rows[i].removed:
            rebuilt.append(text[at:span.start])
            at = span.start + span.length
        assert text is None or "".join([*rebuilt, text[at:]]) == rows[i].text


def test_columns_named_like_those_of_the_operator_are_kept(spark):
    docs = _docs(spark, ["a line of some length"] * 2).selectExpr("doc_id", "text", "1 AS repeated", "2 AS Repeated_in", "3 AS digest", "4 AS id")
    rows = without_repeats(docs).drop("removed").collect()
    assert sorted(map(tuple, rows)) == [(0, "a line of some length", 1, 2, 3, 4), (1, "", 1, 2, 3, 4)]


def test_shared_passages_are_removed_wherever_their_lines_break(spark):
    passage = [f"p{i}" for i in range(60)]
    own = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    texts = [f"{own[0]} {' '.join(passage)} {own[1]}",
             f"{own[2]} {' '.join(passage[:25])}\n{' '.join(passage[25:])}, {own[3]}\nlast", "word " * 500, "word " * 700]
    rows = {r.doc_id: r.text for r in without_repeats(_docs(spark, texts)).collect()}
    left = rows[1].split()
    assert rows[0] == texts[0] and rows[1].endswith("\nlast")
    assert sum(w.strip(",") in passage for w in left) < 30
    assert [w for w in left if w[0] in "cd"] == f"{own[2]} {own[3]}".split()
    assert len(rows[2].split()) + len(rows[3].split()) < 100


def test_repeated_lines_of_few_words_are_removed(spark):
    lines = "Related articles", "版权所有，保留所有权利。"
    texts = ["one\n" + "\n".join(lines), "\n".join(lines) + "\ntwo"]
    assert sorted(r.text for r in without_repeats(_docs(spark, texts)).collect()) == sorted([texts[0], "two"])


def test_suffix_array_and_common_prefixes():
    random = np.random.default_rng(2)
    for symbols in (1, 2, 4):
        for size in (0, 1, 2, 3, 7, 30, 200):
            text = random.integers(0, symbols, size).astype(np.uint8)
            order = suffix_array(text)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:].tolist())
            if size:
                before, common = permuted_common_prefixes(text, order)
                for a, b in zip(order, order[1:]):
                    length = 0
                    while max(a, b) + length < size and text[a + length] == text[b + length]:
                        length += 1
                    assert (before[b], common[b]) == (a, length)


def test_every_repeated_string_of_bytes_is_removed(spark):
    length, data = 40, [(t or "").encode() for t in TEXTS]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: bytes(r.kept) for r in without_repeated_bytes(_docs(spark), length).collect()}
    for number, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        assert got[number] == bytes(b for b, g in zip(d, gone) if not g)


def test_empty_tables(spark):
    empty = _docs(spark).limit(0)
    assert near_duplicate_groups(empty).count() == 0
    assert without_repeats(empty).count() == 0
    assert without_repeated_bytes(empty).count() == 0
