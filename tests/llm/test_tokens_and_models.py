"""Token output by round trips, mixing by its sums, URL rules by regular expressions,
and the quality classifier by held-out labels."""

import os
import random
import re
import tempfile
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractlens.llm.mixing import fill_budget, mix_documents, take_mix
from tractlens.llm.packing import hilbert_keys, join_pieces, pack_documents, word_vocabulary
from tractlens.llm.quality_classifier import (document_scores, features, score_quality, some_of,
                                              train_quality_model)
from tractlens.llm.token_files import (byte_vocabulary, pack_numbers, read_token_files,
                                       unpack_numbers, write_token_files)
from tractlens.llm.tokens import TextEncoder, id_type
from tractlens.llm.url_filter import RuleAutomaton, UrlRule, judge_urls

TEXTS = ["", "  a  b ", "\n\nx \n y", "café  ñ", "<|endoftext|> a b", "é ́a b", "'s it's 12 3 '",
         "\t a", "A\r\n B  ", "x <|startoftext|>y", "日本 語 テ", "!! !! !!x", "a\x1cb \x1c c", "it 's",
         "ªº µm ÀÉ ß İI", "x. .. a.b. $", "a\0b c\0 d", "...", " . a", "Line.\nNext line\n", "a\n b"]


@pytest.mark.parametrize("vocabulary", [word_vocabulary, byte_vocabulary])
def test_ids_equal_the_tokenizers_own(spark, sf001, vocabulary):
    texts = TEXTS + [r["text"] for r in
                     spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    own = Tokenizer.from_file(vocabulary())
    for _ in range(2):  # the second time, all words are known
        found = TextEncoder.of(vocabulary()).encode_all(pa.array([None, *texts]), 7).to_pylist()
        for text, ids in zip(["", *texts], found, strict=True):
            ids = np.frombuffer(ids, id_type(vocabulary())).tolist()
            assert ids == own.encode(text, add_special_tokens=False).ids + [7], text


def test_ids_of_texts_from_awkward_characters():
    """Made-up strings of marks, accents, odd white space and letters that change length."""
    pick = random.Random(5)
    characters = [*"   \n\taBé1.,!?", "'s", "\u0301", "中", "🎉", "\u00a0", "İ", "ß"]
    texts = ["".join(pick.choices(characters, k=pick.randint(0, 30))) for _ in range(5000)]
    for path in (word_vocabulary(), byte_vocabulary()):
        encoder = TextEncoder(path)
        assert encoder.encode_all(pa.array(texts), 7).to_pylist() == [
            encoder.encode(t) + np.array([7], encoder.kind).tobytes() for t in texts]


def test_a_workers_next_task_goes_on_with_the_parts_it_knows(spark, monkeypatch):
    path = word_vocabulary()

    def known(batches):
        for batch in batches:
            before = len(TextEncoder.of(path).seen)
            TextEncoder.of(path).encode_all(pa.array(["some words of a text"]), 7)
            yield pa.RecordBatch.from_arrays([pa.array([os.getpid()]), pa.array([before])],
                                             ["pid", "known"])

    seen = {}
    for _ in range(10):  # more tasks than workers
        row = spark.range(1).coalesce(1).mapInArrow(known, "pid long, known long").collect()[0]
        seen.setdefault(row["pid"], []).append(row["known"])
    assert all(later > 0 for tasks in seen.values() for later in tasks[1:])
    assert any(len(tasks) > 1 for tasks in seen.values())

    # Past its limit, the encoder forgets all parts but those of the texts at hand.
    monkeypatch.setattr("tractlens.llm.tokens.KEPT_BYTES", 1000)
    encoder = TextEncoder(path)
    for n in range(5):
        encoder.encode_all(pa.array([" ".join(f"w{n}x{i}" for i in range(100))]), 7)
        assert len(encoder.seen) < 250 and encoder.kept_bytes > 1000


@pytest.mark.parametrize("vocabulary", [word_vocabulary, byte_vocabulary])
def test_a_worker_remembers_half_a_million_words(vocabulary):
    encoder = TextEncoder(vocabulary())
    for start in range(0, 500_000, 100_000):
        text = " ".join(f"w{n}" for n in range(start, start + 100_000))
        encoder.encode_all(pa.array([text]), 7)
    assert len(encoder.seen) >= 500_000


def plain_ids(docs, vocabulary, end):
    own = Tokenizer.from_file(vocabulary)
    return [(r["doc_id"], own.encode(r["text"] or "", add_special_tokens=False).ids + [end])
            for r in docs.select("doc_id", "text").collect()]


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_packed_sequences_hold_every_token_once(odd_docs, no_docs):
    pieces = pack_documents(odd_docs, word_vocabulary()).drop("doc_tokens")
    rows = pieces.collect()
    sequences, docs = {}, []
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert len(ids) == r["length"] and r["offset"] == len(
            sequences.setdefault(r["sequence_id"], []))
        sequences[r["sequence_id"]] += ids
    assert all(len(s) <= 2048 and len(s).bit_count() == 1 for s in sequences.values())
    for r in sorted(rows, key=lambda r: (str(r["doc_id"]), r["start"])):
        docs.append((r["doc_id"], r["start"], np.frombuffer(r["ids"], np.uint32).tolist()))
    want = plain_ids(odd_docs, word_vocabulary(), 1)
    assert sorted(i for _, _, ids in docs for i in ids) == sorted(i for _, ids in want for i in ids)
    for name in (1, 8, 9, 15):
        assert [i for d, _, ids in docs if d == name for i in ids] == dict(want)[name]
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], np.uint32).tolist()
              for r in join_pieces(pieces).collect()}
    assert joined == sequences
    assert pack_documents(no_docs, word_vocabulary()).count() == 0


def test_numbers_of_all_lengths_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 1001):
        numbers = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        control, data = pack_numbers(numbers)
        assert len(control) == -(-n // 4)
        assert (unpack_numbers(control, data, n) == numbers).all()


def test_token_files_give_back_every_document(spark, odd_docs, no_docs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_files(odd_docs, f"{folder}/odd", byte_vocabulary(), block_ids=1000)
    rows = read_token_files(spark, f"{folder}/odd").orderBy("start").collect()
    got = [(r["doc_id"], np.frombuffer(r["ids"], np.uint32).tolist()) for r in rows]
    assert sorted(got, key=str) == sorted(plain_ids(odd_docs, byte_vocabulary(), 2), key=str)
    names = [d or 0 for d, _ in got]
    assert names == sorted(names)
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    write_token_files(no_docs, f"{folder}/none", byte_vocabulary())
    assert read_token_files(spark, f"{folder}/none").count() == 0


def test_budget_is_filled_as_far_as_sizes_allow():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes = rng.choice(np.arange(0, 40), rng.integers(1, 7), replace=False)
        counts = rng.integers(1, 5, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        left = budget - (sizes * taken).sum()
        assert 0 <= left <= max(sizes)
    assert fill_budget(np.array([3, 5, 1]), np.array([10, 10, 10]), 47) @ [3, 5, 1] == 47


def test_small_budgets_are_filled_as_well_as_any_choice_could():
    rng = np.random.default_rng(4)
    for _ in range(40):
        sizes = rng.choice(np.arange(3, 60), 4, replace=False)
        counts = rng.integers(1, 4, 4)
        budget = int(rng.integers(1, (sizes * counts).sum() + 1))
        sums = (int(np.dot(c, sizes)) for c in product(*(range(n + 1) for n in counts)))
        assert fill_budget(sizes, counts, budget) @ sizes == max(s for s in sums if s <= budget)


def test_budget_with_very_long_texts_takes_little_memory():
    short = np.arange(1, 3000)
    for sizes, near in ((np.append(short, [10_000_000, 3_000_001]), 0),
                        (np.array([10_000_000, 7_000_000, 4_000_000]), 4_000_000)):
        counts = np.full(len(sizes), 3)
        budget = int((sizes * counts).sum() * 0.7)
        tracemalloc.start()
        taken = fill_budget(sizes, counts, budget)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (taken >= 0).all() and (taken <= counts).all() and peak < 20e6
        assert 0 <= budget - taken @ sizes <= near


def test_mix_meets_its_targets(spark, odd_docs, no_docs, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    mixed = mix_documents(docs)
    rows = mixed.groupBy("row.source").agg(
        F.first("source_size").alias("all"), F.first("target").alias("target"),
        F.sum("size").alias("sizes"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).orderBy("source").collect()
    total = sum(r["all"] for r in rows)
    assert abs(sum(r["target"] for r in rows) - 1.5 * total) < 1e-6 * total
    rates = [r["target"] / w for r, w in zip(rows, [3, 1, 2] * len(rows))]
    for r, rate in zip(rows, rates):
        assert r["sizes"] == r["all"] and r["most"] <= 2 and abs(r["taken"] - r["target"]) <= 5
        assert abs(r["target"] - 2 * r["all"]) < 1e-6 or abs(rate - max(rates)) < 1e-6
    again = mix_documents(docs.repartition(7))
    key = F.bit_xor(F.xxhash64("row.doc_id", "copies"))
    assert mixed.agg(key).first() == again.agg(key).first()

    odd = mix_documents(odd_docs)
    assert odd.count() == odd_docs.count() and odd.agg(F.max("copies")).first()[0] <= 2
    taken = take_mix(odd_docs)
    assert taken.columns == odd_docs.columns and taken.count() == odd.agg(F.sum("copies")).first()[0]
    assert mix_documents(no_docs).count() == take_mix(no_docs).count() == 0


def test_rules_fit_as_regular_expressions_do():
    rng = np.random.default_rng(3)
    rules = [UrlRule("block", "".join(rng.choice(list("ab*."), rng.integers(1, 5))),
                     "/" + "".join(rng.choice(list("ab*/é"), rng.integers(0, 5))))
             for _ in range(60)]
    urls = ["".join(rng.choice(list("ab./éü"), rng.integers(0, 14))) for _ in range(400)]
    got = RuleAutomaton(tuple(rules)).fits(urls)

    def pattern(rule):
        host = re.escape(rule.host).replace(r"\*", "[^/]*")
        return re.compile(rf"(?s)(?:[^/]*\.)?{host}{re.escape(rule.path).replace(r'\*', '.*')}")

    want = np.array([[bool(pattern(r).match(u)) for r in rules] for u in urls])
    assert (got == want).all() and want.any()


def test_one_very_long_url_among_many_takes_little_memory():
    urls = ["a.b/x"] * 10_000 + ["a.b/" + "c" * 200_000 + "x"]
    tracemalloc.start()
    got = RuleAutomaton((UrlRule("block", "b", "/*x"), UrlRule("block", "b", "/c"))).fits(urls)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[:, 0].all() and got[:, 1].tolist() == [False] * 10_000 + [True]
    assert peak < 100e6


def test_longest_rule_decides(spark):
    urls = {
        "https://a.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org.com/de/": ("notexample.org.com", "/de/", "com/de/", "block"),
        "http://x.net/org/": ("x.net", "/org/", None, "allow"),
        "http://x.net/a/login": ("x.net", "/a/login", None, "block"),
        "x.org/es/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "a://b/" + "c" * 5000: ("b", "/" + "c" * 5000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, path string")
    rows = judge_urls(pages).select("row.url", "host", "path", "rule", "verdict").collect()
    assert {r["url"]: tuple(r)[1:] for r in rows} == urls
    assert judge_urls(pages.limit(0)).count() == 0


def test_long_texts_give_a_bounded_share_of_their_features():
    found = features(" ".join(f"w{i}" for i in range(300_000)).encode())
    some = some_of(found, 1000)
    assert len(found) > 200_000 and len(set(some)) == 1000 and set(some) <= set(found)
    assert (some == some_of(found, 1000)).all() and some.max() > found.max() * 0.95
    assert some_of(some, 1000) is some


def test_classifier_scores_held_out_documents(spark, sf01, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = document_scores(spark, sf01)
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null")
    right, n = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                        F.count("*")).first()
    assert n > 50 and right >= 0.9
    learned = train_quality_model(odd_docs, spark.createDataFrame(
        [(1, 1), (2, 1), (10, 0), (10, 1), (4, 0), (5, None), (None, 1), (7, 3), (14, 0)],
        "doc_id long, quality int"))
    for model in (learned, train_quality_model(no_docs, labels.limit(0))):
        rows = score_quality(odd_docs, model).collect()
        assert len(rows) == odd_docs.count()
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert score_quality(no_docs, learned).count() == 0


def test_pipeline_stages_take_odd_and_empty_documents(spark, odd_docs, no_docs):
    from corpus_pipeline import STAGES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for start in (odd_docs, no_docs):
        docs = start
        for i, (name, stage) in enumerate(STAGES):
            for given in {id(docs): docs, id(start): start}.values():
                path = os.path.join(folder, f"{id(start)}-{i}-{given is start}")
                stage(spark, given, folder).write.parquet(path)
            docs = spark.read.parquet(os.path.join(folder, f"{id(start)}-{i}-{docs is start}"))
            assert i == len(STAGES) - 1 or docs.columns == start.columns
        assert (docs.count() > 0) == (start is odd_docs)


def test_every_range_of_lengths_gives_its_share():
    sizes = np.arange(20, 1220, 3)  # one document of each length
    budget = int(sizes.sum() * 0.86)
    taken = fill_budget(sizes, np.ones(len(sizes), np.int64), budget)
    assert (sizes * taken).sum() == budget
    assert all(abs(part.mean() - 0.86) < 0.06 for part in np.split(taken, 4))
