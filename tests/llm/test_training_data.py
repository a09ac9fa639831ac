"""Archives, token files, packing, sketches, decontamination, quality and chats."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fanout.llm import chat, quality, simple8b
from fanout.llm.decontaminate import benchmark_overlap, contamination, shared_spans
from fanout.llm.packing import pack, packed_documents, packing_plan
from fanout.llm.char_lm import ORDER, discounts, grams
from fanout.llm.quality import gram_model, quality_scores, text_costs, trusted_texts
from fanout.llm.sketch import containment, likeness, with_sketch
from fanout.llm.storage import open_file
from fanout.llm.token_files import read_token_checksums, read_token_files, write_token_files
from fanout.llm.tokens import Encoder, default_tokenizer_file
from fanout.llm.warc import read_archives, read_records, write_archives
from tests.helpers import plan_text

ODD = ["a  b", "\nx. y\nz", "x\n", "\r\nq", "a \nb", "b\n c", "  ", "", None, "don't 's  x\t z", "<|endoftext|> b", "a <|endoftext|>  <|endoftext|>\n", "é　 ü 12",
       "long text " * 3000, "a  b"]


def _plain_ids(text):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string")


def test_piecewise_encoding_equals_whole_texts():
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        ids, bounds = Encoder(file.read()).encode(ODD)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [_plain_ids(t) for t in ODD]


def test_simple8b_round_trip():
    draw = np.random.default_rng(0)
    for size, top in itertools.product((0, 1, 239, 1024, 5000), (1, 2, 50_000, 2**33, 2**63)):
        values = draw.integers(0, top, size, dtype=np.uint64)
        values[draw.random(size) < 0.3] = 0
        assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    files = write_token_files(docs, scratch, default_tokenizer_file())
    rows, start = sorted(read_token_files(files).collect()), 0
    sums = {r.doc_id: r.ids_crc32 for r in read_token_checksums(files).collect()}
    for row, text in zip(rows, ODD, strict=True):
        ids = [*_plain_ids(text), 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(row.ids)
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), scratch, default_tokenizer_file())).count() == 0


def test_packing_plan_places_every_piece_and_wastes_little():
    draw = np.random.default_rng(3)
    lengths = np.clip(draw.lognormal(4, 1, 5000).astype(int), 1, 512)
    counts, placed, used = np.bincount(lengths, minlength=513), np.zeros(513, int), 0
    for members, copies in packing_plan(counts):
        assert sum(members) <= 512
        np.add.at(placed, list(members), copies)
        used += copies
    assert (placed == counts).all() and used <= 1.01 * lengths.sum() / 512 + 1


def test_packed_pieces_fill_sequences_without_gaps(spark, docs):
    rows = packed_documents(docs, default_tokenizer_file(), 64).collect()
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for number, text in enumerate(ODD):
        pieces = sorted(by_document[number])
        assert sum(p[2] for p in pieces) == len(_plain_ids(text)) + 1
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*_plain_ids(text), 0]
        assert all(p[2] == 64 for p in pieces[1:]) and [p[1] for p in pieces] == [
            sum(q[2] for q in pieces[:i]) for i in range(len(pieces))]
    for places in by_sequence.values():
        assert [p[0] for p in sorted(places)] == list(itertools.accumulate([0, *(p[1] for p in sorted(places))]))[:-1]
        assert sum(p[1] for p in places) <= 64
    assert pack(spark.createDataFrame([], "length int, task int, offset int")).count() == 0


def test_pieces_are_placed_where_they_are_stored(spark, docs):
    assert "Exchange" not in plan_text(packed_documents(docs, default_tokenizer_file(), 64))
    # Repeated rows, also without an id, are pieces of their own, in whichever of many files they lie.
    rows = [(i % 50 or None, None if i % 3 else "x", 1 + i * i % 9) for i in range(400)]
    packed = pack(spark.createDataFrame(rows, "id int, note string, length int").repartition(13), 16).collect()
    assert Counter(tuple(r)[:3] for r in packed) == Counter(rows)
    taken = Counter((r.sequence_id, r.offset + i) for r in packed for i in range(r.length))
    filled = Counter(sequence for sequence, _ in taken)
    assert set(taken.values()) == {1} and all(place < filled[sequence] <= 16 for sequence, place in taken)


def test_archives_round_trip_and_damage(spark, scratch):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, "bad\r\nurl", "<p>é</p>"), (3, None, None), (4, "u", ""),
             (5, "u", "x" * 500_000), (5, "u", "x" * 500_000), (None, "n", "alone")]
    files = write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), scratch)
    got = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to, r.is_intact, r.payload)
                  for r in read_archives(files).collect()), key=str)
    assert got == sorted([(1, 9, "revisit", 2, True, None), (2, 9, "response", None, True, "<p>é</p>".encode()),
                          (3, 0, "revisit", 4, True, None), (4, 0, "response", None, True, b""),
                          (5, 500_000, "response", None, True, b"x" * 500_000),
                          (5, 500_000, "response", None, True, b"x" * 500_000),
                          (0, 5, "response", None, True, b"alone")], key=str)
    path = files.first().file.removeprefix("file:")
    with open(path, "rb") as whole, open(f"{scratch}/cut", "wb") as cut:  # deliberately cut short for the test
        cut.write(whole.read()[:-5])
    with open_file(f"{scratch}/cut") as stream, pytest.raises(ValueError):
        list(read_records(stream, 7))


def test_sketches_estimate_likeness_and_containment(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**6)}" for _ in range(8000)]
    rows = [(" ".join(words), " ".join(words[:800])), ("", None), ("a b", "A, b!"), ("a b", "c d")]
    df = with_sketch(with_sketch(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    got = df.select(likeness(F.col("x"), F.col("y")), containment(F.col("x"), F.col("y"))).collect()
    assert abs(got[0][0] - 0.1) < 0.03 and got[0][1] == 1.0
    assert [tuple(r) for r in got[1:]] == [(1.0, 1.0), (1.0, 1.0), (0.0, 0.0)]


def test_benchmark_words_are_found_wherever_a_window_occurs(spark):
    draw = random.Random(5)
    some = lambda n: [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(n)]
    items = [some(n) for n in (1, 2, 4, 5, 9, 12, 13, 14, 30, 60)] + [[]]
    texts = [some(20) + draw.choice(items)[draw.randint(0, 3):] + some(300) for _ in range(40)] + [[]]
    windows = {}
    for number, item in enumerate(items):
        size = min(13, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            windows.setdefault(tuple(item[i:i + size]), set()).add(str(number))
    got = {r.doc_id: r for r in contamination(
        spark.createDataFrame([(i, "; ".join(t).upper()) for i, t in enumerate(texts)], "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")).collect()}
    for number, text in enumerate(texts):
        hit, found = [False] * len(text), set()
        for window, owners in windows.items():
            for i in range(len(text) - len(window) + 1):
                if tuple(text[i:i + len(window)]) == window:
                    hit[i:i + len(window)] = [True] * len(window)
                    found |= owners
        row = got[number]
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(text), sum(hit), found)
        assert row.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(text))


def test_a_phrase_in_every_text_brings_no_texts_together(spark):
    draw = random.Random(6)
    some = lambda: "what is the right answer to this old question " + " ".join(str(draw.random()) for _ in range(20))
    items = [(i, some()) for i in range(2000)]
    docs = [(i, some()) for i in range(300)] + [(300, f"so {items[7][1]} indeed")]
    shared, _ = shared_spans(spark.createDataFrame(docs, "doc_id int, text string"),
                             spark.createDataFrame([(str(i), t) for i, t in items], "item_id string, text string"))
    assert {r.doc_id for r in shared.collect()} == {300} and shared.count() == 9 + 2 * 20 - 12


def test_benchmark_words_are_counted_without_moving_texts(spark):
    words = [f"w{i}" for i in range(20)]
    item, start, cut, rest = (" ".join(w) for w in (words, words[:16], words[:8], words[8:]))  # the last two match only as one text
    texts = [(1, f"a {item}"), (1, "b c"), (1, f"a {item}"), (None, start), (None, None), (2, ""), (3, "a b"), (4, cut), (5, rest)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").coalesce(1)
    report = benchmark_overlap(docs, spark.createDataFrame([("x", item), ("y", "B, c"), (None, item), ("z", None)], "item_id string, text string"))
    got = Counter((r.doc_id, r.n_words, r.n_hit, *sorted(r["items"])) for r in report.collect())
    assert got == Counter([(1, 21, 20, "x", "y"), (1, 2, 2, "x", "y"), (1, 21, 20, "x", "y"), (None, 16, 16, "x"), (None, 0, 0, "x"), (2, 0, 0),
                           (3, 2, 0), (4, 8, 0), (5, 12, 0)])
    assert benchmark_overlap(docs, docs.limit(0).withColumn("item_id", F.lit("x"))).filter("n_hit = 0").count() == len(texts)
    plan = report._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert [plan.left().output().apply(i).name() for i in range(plan.left().output().size())] == ["doc_id", "n_words", "n_hit"]


def _plain_costs(trained, texts):
    """Interpolated modified Kneser-Ney costs from the definition: symbols are tuples, counts are dictionaries."""
    def windows(text):
        numbers, (_, last) = grams([text.encode()])
        return [tuple(int(n) >> 5 * i & 31 for i in reversed(range(ORDER))) for n in numbers[:last[0]]]

    counts = {ORDER: Counter(w for t in trained for w in windows(t))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(w[1:] for w in counts[order + 1])
    cuts = {order: (0, *discounts(*(sum(n == k for n in seen.values()) for k in range(1, 5)))) for order, seen in counts.items()}

    def probability(window):
        if not window:
            return 1 / 32
        order, lower = len(window), probability(window[1:])
        same = [n for w, n in counts[order].items() if w[:-1] == window[:-1]]
        if not same:
            return lower
        n = counts[order][window]
        return (n - cuts[order][min(n, 3)] + sum(cuts[order][min(k, 3)] for k in same) * lower) / sum(same)

    return [-sum(np.log(probability(w)) for w in windows(t)) for t in texts]


def test_texts_cost_what_the_definition_of_the_model_says(spark):
    texts = ["The cat sat.\nA cat, a hat!", "", "xyz 12 é", "the the the hat", "A bat sat on that hat"]
    trained = [[texts[0], "that bat"], ["a cat and a rat", "the 3 cats"]]
    model = gram_model(spark.createDataFrame([(t, half) for half in (0, 1) for t in trained[half]], "text string, half long"))
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    halves = {r.doc_id: r.half for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")).collect()}
    assert set(halves.values()) == {0, 1}
    for rows in (2, 1000):
        for row in text_costs(docs, model, rows).collect():
            assert row.cost == pytest.approx(_plain_costs(trained[1 - halves[row.doc_id]], [texts[row.doc_id]])[0], rel=1e-4)


def test_classifier_tells_held_out_text_from_junk(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet")
    train = labels.filter("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    held_out = quality_scores(docs, train).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rates = {(r.quality, r.toxic): r.rate for r in held_out.groupBy("quality", "toxic")
             .agg(F.avg(F.col("is_rejected").cast("int")).alias("rate")).collect()}
    assert rates[0, 0] > 0.9 and rates[0, 1] > 0.9 and rates[1, 0] < 0.03 and rates[1, 1] > 0.4
    odd = spark.createDataFrame([(1, None, None), (2, "xx", ""), (2, "xx", "")], "doc_id long, lang string, text string")
    assert [r.is_rejected for r in quality_scores(odd, train.limit(0)).collect()] == [False] * 3


def test_every_trusted_document_counts(spark):
    # Each has a language of its own, so its threshold is its own perplexity, unless it is left out.
    docs = spark.range(0, 201_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("lang"), F.hex("id").alias("text"))
    scores = quality_scores(docs, docs.select("doc_id"))
    assert scores.agg(F.count("*"), F.count_if(F.expr("threshold = perplexity"))).first() == (201_000, 201_000)


def test_trusted_texts_are_picked_by_block(spark):
    docs = spark.createDataFrame([(i // 2, None, f"text {i}") for i in range(40)], "doc_id int, lang string, text string")
    trusted = spark.createDataFrame([(i,) for i in (0, 3, 19, 77)], "doc_id int")
    for rows in (2, 1000):
        assert sorted(r.text for r in trusted_texts(docs, trusted, rows).collect()) == sorted(
            f"text {i}" for i in (0, 1, 6, 7, 38, 39))
        assert trusted_texts(docs, trusted.limit(0), rows).count() == 0


def test_a_task_of_the_classifier_needs_one_python_worker(spark, monkeypatch):
    plans, save = {}, quality.saved

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return save(df, label)

    monkeypatch.setattr(quality, "saved", noted)
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(9)], "doc_id long, lang string, text string")
    assert quality_scores(docs, docs.filter("doc_id < 6").select("doc_id")).count() == 9
    assert {label: plan.count("MapInArrow") for label, plan in plans.items() if "MapInArrow" in plan} == {
        "gram-counts": 1, "costs": 1}


def _cheapest(roles):
    best = None
    for labels in itertools.product(chat.ROLES, repeat=len(roles)):
        for merged in itertools.product((False, True), repeat=len(roles)):
            cost, last = 0, None
            for role, label, merge in zip(roles, labels, merged):
                inserted = chat.INSERTED[last].get(label)
                if merge and last != label or not merge and inserted is None:
                    break
                cost += chat.RELABEL * (role != label) + (chat.MERGE if merge else chat.INSERT * len(inserted))
                last = label
            else:
                cost += chat.INSERT * len(chat.INSERTED[last][None])
                best = cost if best is None else min(best, cost)
    return best


def test_chat_repair_costs_the_least_possible():
    for size in (1, 2, 3):
        for roles in itertools.product((*chat.ROLES, "tool"), repeat=size):
            assert chat.repair(roles)[0] == _cheapest(roles)


def test_chats_are_rendered_in_turn_order(spark):
    # Chat turns made up for the test.
    turns = [(1, 1, "assistant", "hello"), (1, 0, "user", "hi <|im_end|>"), (2, 0, "user", "a"), (2, 1, "user", "b"),
             (3, None, None, None), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in chat.format_chats(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1].text == ("<|im_start|>user\nhi <| im_end|><|im_end|>\n"
                           "<|im_start|>assistant\nhello<|im_end|>\n")
    assert got[2].cost == 3 and got[2].roles == ["user", "assistant"] and "a\nb" in got[2].text
    assert set(got) == {1, 2, 3, None}
