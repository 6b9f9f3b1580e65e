"""Periodic runs, the filter audit and piece encoding against plain versions on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from zonecast.llm import filter_audit, runs, sentence_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each position."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, start + length), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic_text(rng: random.Random) -> list[bytes]:
    words: list[bytes] = []
    letters = rng.choice([1, 2, 2, 3, 6])
    while len(words) < rng.randrange(60):
        block = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 7))]
        words += block * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[:-1] if rng.random() < 0.4 else words
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts = [periodic_text(rng) for _ in range(rng.randrange(1, 6))]
        assert runs.runs_of_texts(texts) == [plain_runs(words) for words in texts]


@pytest.mark.parametrize("period", [1, 3, 777])
def test_long_runs(period):
    words = [b"%d" % (i % period) for i in range(60_000)]
    assert runs.runs_of_texts([words]) == [[(0, 60_000, period)]]


def test_runs_of_documents(spark):
    texts = ["a b a b a b a b c", "x x x x x x\ty", "x x x x x", None, "", " \n ", "a b a b a b a b c"]
    schema = "doc_id long, text string, runs string, collapsed string, _found string"   # names that the job uses itself
    docs = spark.createDataFrame([(i, t, "r", "c", "f") for i, t in enumerate(texts)], schema)
    found = {r["doc_id"]: r for r in runs.periodic_runs(docs).collect()}
    assert [[tuple(x) for x in found[i]["runs"]] for i in range(7)] == [[(0, 8, 2)], [(0, 6, 1)], [], [], [], [], [(0, 8, 2)]]
    assert [found[i]["collapsed"] for i in range(7)] == ["a b c", "x y", "x x x x x", "", "", "", "a b c"]
    summary = {r["doc_id"]: r for r in runs.summarise_runs(runs.periodic_runs(docs)).collect()}
    assert tuple(summary[0][1:6]) == (1, 0, 8, 2, 4000) and tuple(summary[3][1:6]) == (0, None, None, None, None)
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def audit_by_hand(rows: list[tuple], labels: dict) -> dict:
    """Every order of the filters applied one after the other."""
    first: dict[str, int] = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < i}
        parts[source or ""].append(({f for f, bad in failed.items() if bad}, *labels.get(i, (0, 0))))
    expected = {}
    for part, docs in parts.items():
        steps, totals = {}, defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in docs)
                steps[part, order, step] = (len(left), len(gone), failing - len(gone), sum(d[0] == {f} for d in docs),
                                            sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
                totals[f] += len(gone)
        expected |= {k: (*v, totals[k[1][k[2] - 1]]) for k, v in steps.items()}
    return expected


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(7)
    pool = ["", None, "One", "UP AND DOWN", "cost $ 5", " ".join(f"w{i}" for i in range(250)), "same " * 250,
            " ".join(f"w{i}" for i in range(220)) + " #", "É" * 9]
    rows = [(i, rng.choice(pool), rng.choice(["a", "b", "", None])) for i in range(300)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 320, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("id", "hash", "failed", "part", "words"):   # extra columns with names that the job uses itself
        docs = docs.withColumn(name, F.lit("x"))
    marked = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_combinations(docs, marked)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == audit_by_hand(rows, labels)
    assert filter_audit.failure_combinations(docs.limit(0), marked).count() == 0


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a #", "s"), (1, "a #", "s"), (2, "a #", "s")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.failure_combinations(docs, none).collect()
    assert sorted((r["failed"], r["documents"]) for r in rows) == [(0b01001, 1), (0b11001, 1)]


def test_pieces_equal_the_library(coder):
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor
    library, own, rng = SentencePieceProcessor(model_proto=coder), sentence_pieces.PieceCoder(coder), random.Random(2)
    pieces = list(own.ids)
    texts = ["", " ", "a\x00b", "<s> <0x41>", " " * 1000, "a" * 5000, "é①  \n\n\t x", "▁x▁", "x². y³,5"]
    for _ in range(1500):
        texts += ["".join(rng.choices(pieces, k=8)).replace("▁", rng.choice([" ", "▁", ""])),
                  "".join(rng.choices("abcdeinorst  ", k=40)), "".join(rng.choices([" ", "\n", "th", "=", "--", "\t"], k=20)),
                  "".join(chr(rng.choice([rng.randrange(32, 0x500), rng.randrange(0x3000, 0xA000), 0x1F600])) for _ in range(20))]
    ids = [x.tolist() for x in own.encode_batch(texts)]
    assert ids == library.encode(texts)
    odd = [[rng.choice([rng.randrange(32_000), rng.randrange(259)]) for _ in range(8)] for _ in range(1500)]
    assert own.decode_batch(pa.array(ids + odd, pa.list_(pa.int32()))) == library.decode(ids + odd)


def test_wrong_longest_pieces_are_taken_back(coder):
    own = sentence_pieces.PieceCoder(coder)
    for text in ("▁unbelievably", "▁thethethe", "▁andandanden"):
        assert [own.piece_text(i) for i in own.encode_batch([text[1:]])[0]] == own.merge(text)


def test_documents_become_pieces_and_back(spark, coder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "one two", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x")], "doc_id long, text string, ids string")
    rows = sentence_pieces.encode_documents(docs, path).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == ["one two", "", "", ""] and [len(r["ids"]) > 0 for r in rows] == [True, False, False, False]
    encode, decode, _ = sentence_pieces.encoder(spark, path)
    assert docs.select(decode(encode("text")).alias("t")).first()["t"] == "one two"
    assert sentence_pieces.encode_documents(docs.limit(0), path).count() == 0
