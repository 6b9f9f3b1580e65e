"""Text operators against plain Python versions on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zonecast.llm import (
    bpe, components, language_model, mixing, near_duplicates, neighbours, pages, pii, quality, sharding, tokens, trie,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string"


def made_up_texts(n: int = 60, seed: int = 3) -> list[str | None]:
    """Random sentences, some copied or changed slightly, with an empty, a blank and a null text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(25, 120))) for _ in range(n)]
    texts[5] = texts[3]
    texts[6] = texts[3] + " w1"
    texts[7] = texts[3].upper()
    return [*texts, None, "", " \n\t ", "one", "é ü " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4], len(t or ""), "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], rows[3]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_flow_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(20):
        supply = [rng.randrange(4) for _ in range(3)]
        total = sum(supply)
        capacity = sharding.equal_capacities(total, 2)
        price = {(i, j): rng.randrange(5) for i in range(3) for j in range(2)}
        flow = sharding.min_cost_flow(supply, capacity, lambda i, j: price[i, j])
        sent = [sum(v for (a, _), v in flow.items() if a == i) for i in range(3)]
        units = [i for i, s in enumerate(supply) for _ in range(s)]
        best = min(sum(price[u, 0 if k in first else 1] for k, u in enumerate(units))
                   for first in map(set, combinations(range(total), capacity[0])))
        assert sent == supply
        assert sum(price[k] * v for k, v in flow.items()) == best
    with pytest.raises(ValueError):
        sharding.min_cost_flow([5], [4])


def test_equal_prices_need_no_search():
    rng = random.Random(6)
    for _ in range(200):
        supply = [rng.randrange(9) for _ in range(rng.randrange(1, 6))]
        capacity = sharding.equal_capacities(sum(supply) + rng.randrange(3), rng.randrange(1, 7))
        general, direct = sharding.min_cost_flow(supply, capacity), sharding.fewest_moves(supply, capacity)
        for flow in (general, direct):
            assert [sum(v for (a, _), v in flow.items() if a == i) for i in range(len(supply))] == supply
            assert all(sum(v for (_, b), v in flow.items() if b == j) <= c for j, c in enumerate(capacity))
        assert sum(v for (a, b), v in direct.items() if a != b) == sum(v for (a, b), v in general.items() if a != b)
    many = sharding.fewest_moves([rng.randrange(10**9) for _ in range(20_000)], [10**9] * 20_000)
    assert len(many) < 60_000


def test_resharding_places_every_row_once(spark, docs, empty):
    def sized(table):
        return table.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                            (F.col("doc_id") % 2).cast("int").alias("old_shard"), F.lit("kept").alias("shard_name"))
    placed = sharding.reshard(sized(docs), 2, lambda total: sharding.equal_capacities(total, 3)).collect()
    assert sorted(r["doc_id"] for r in placed) == sorted(r["doc_id"] for r in docs.collect())
    for shard in range(3):
        rows = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - sum(r["size"] for r in placed) / 3) < 400
    stays = sum(r["size"] for r in placed if r["shard"] == r["old_shard"])
    assert stays > 0.6 * sum(r["size"] for r in placed)
    assert sharding.reshard(sized(empty), 2, lambda total: sharding.equal_capacities(total, 3)).count() == 0


def test_only_changed_shards_are_rewritten(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "x" * 10) for i in range(30)], "doc_id long, text string")
    rows = docs.select("doc_id", F.lit(18).cast("long").alias("size"), (F.col("doc_id") % 3).cast("int").alias("old_shard"))
    placed = sharding.reshard(rows, 3, lambda total: [180, 90, 180, 90])
    listing = {r["shard"]: r for r in sharding.rewrite_shards(docs, placed, {i: f"old/{i}" for i in range(3)},
                                                              os.path.join(scratch_dir, "shards")).collect()}
    assert [listing[i]["rewritten"] for i in range(4)] == [False, True, False, True]
    assert listing[0]["path"] == "old/0"
    assert sum(spark.read.parquet(listing[i]["path"]).count() for i in (1, 3)) == 10


def test_documents_are_read_back_from_their_new_shards(spark, docs, scratch_dir, monkeypatch):
    root, written = os.path.join(scratch_dir, "repeated"), []
    docs.write.parquet(f"{root}/documents.parquet")   # has repeated ids

    def rewrite(*args, original=sharding.rewrite_shards, **options):
        written.append(args[3])
        return original(*args, **options)
    monkeypatch.setattr(sharding, "rewrite_shards", rewrite)
    rows = sharding.shard_documents(spark, root, 2, 3).collect()
    files = spark.read.parquet(written[0]).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in files) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert sorted((r["shard"], r["slot"], r["doc_id"]) for r in files) == sorted((r["shard"], r["slot"], r["doc_id"]) for r in rows)


def test_fingerprint_groups_match_brute_force(docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r["fp"]: r["fp"] for r in rows}
    for _ in range(len(group)):
        for a, b in combinations(group, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    low = {}
    for r in rows:
        low[group[r["fp"]]] = min(low.get(group[r["fp"]], r["doc_id"]), r["doc_id"])
    assert all(r["component_id"] == low[group[r["fp"]]] for r in rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(low.values())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("limit", [2, 4096])
def test_crowded_variants_are_indexed_again(spark, limit):
    rng = random.Random(2)
    fps = {0x1234567890ABCDEF}
    while len(fps) < 150:   # a chain of fingerprints, each a few bits from an earlier one
        fps.add(rng.choice(sorted(fps)) ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 6))))
    table = spark.createDataFrame([(f,) for f in sorted(fps)], "fp long")
    roots = {r["node"]: r["root"] for r in
             components.component_roots(near_duplicates.close_fingerprints(table, limit=limit)).collect()}
    group = {f: f for f in fps}
    for _ in range(len(fps)):
        before = dict(group)
        for a, b in combinations(sorted(fps), 2):
            if (a ^ b).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert {f: roots.get(f, f) for f in fps} == group


def test_personal_data_positions_and_redaction(spark, empty):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = ("é mail a.b@x.example.com or b@c.d@e.f, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25, "
            "phone +1 (555) 010-9999 4111111111111111, account DE89370400440532013000, social security 123-45-6789, "
            "part 987-65-4321")
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000), (5, "a" * 50_000 + "@")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]]
             for r in pii.find_spans(rows).collect()}
    assert found == {2: [], 3: [], 4: [], 5: [], 1: [
        ("email", "a.b@x.example.com"), ("email", "b@c.d"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"),
        ("bare_phone", "+1 (555) 010-9999"), ("bare_card", "4111111111111111"), ("iban", "DE89370400440532013000"),
        ("id_number", "123-45-6789")]}
    clean = {r["doc_id"]: r["text"] for r in pii.redact(rows).collect()}
    assert clean[2] is None and clean[3] == "" and clean[4] == "9" * 50_000
    assert clean[1].startswith("é mail <EMAIL> or <EMAIL>@e.f, card <CARD>, host 10.0.0.256 and <IP>, phone <BARE_PHONE> ")
    assert pii.find_spans(empty).count() == 0


def test_numbers_next_to_other_digits_are_redacted(spark):
    # Made-up numbers; the card numbers only pass their checksum.
    texts = {"card 4111 1111 1111 1111 12/27.": "card <BARE_CARD> 12/27.",
             "on 2024 4111-1111-1111-1111 12/27": "on 2024 <BARE_CARD> 12/27",
             "card 3782 822463 10005 12/27": "card <BARE_CARD> 12/27",
             "call +1 415 555 0100 2024-05-01": "call <BARE_PHONE> 2024-05-01",
             "call +44 20 7946 0958 2024-05-01 10": "call <BARE_PHONE> 2024-05-01 10",
             "call +43 660 123 45 67 01.05.2024 10": "call <BARE_PHONE> 01.05.2024 10",
             "years 1990 1991 1992 1993 1994 1995 2001 2002 2003 2004": "years 1990 1991 1992 1993 1994 1995 2001 2002 2003 2004"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in pii.redact(rows).orderBy("doc_id").collect()] == list(texts.values())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_trie_finds_exactly_its_ngrams(tmp_path, order):
    rng = np.random.default_rng(order)
    grams = np.unique(rng.integers(0, 30, (500, order)).astype(np.uint64) << np.uint64(40), axis=0)
    codes = rng.integers(1, 65_535, len(grams)).astype(np.uint16)
    asked = np.concatenate([grams, rng.integers(0, 40, (500, order)).astype(np.uint64) << np.uint64(40)])
    known = {tuple(g): c for g, c in zip(grams.tolist(), codes.tolist())}
    found = trie.NgramTrie(str(tmp_path), grams, codes)[asked]
    assert found.tolist() == [known.get(tuple(g), 0) for g in asked.tolist()]


@pytest.mark.parametrize("small", [False, True])
def test_language_model_matches_direct_counts(docs, empty, monkeypatch, small):
    if small:   # many blocks and shards, frequent words spread over several
        for name, value in (("BLOCK_TOKENS", 500), ("SHARD_TOKENS", 700), ("FREQUENT", 60)):
            monkeypatch.setattr(language_model, name, value)
    held = F.col("doc_id") % 5 == 2
    rows = language_model.score_texts(docs, held).collect()
    texts = {r["doc_id"]: ["<s>", *(r["text"] or "").lower().split(), "</s>"] for r in docs.collect()}
    single, pair = Counter(), Counter()
    for r in docs.collect():
        if r["doc_id"] % 5 != 2:
            single.update(texts[r["doc_id"]][1:])
            pair.update(zip(texts[r["doc_id"]], texts[r["doc_id"]][1:]))
    total, context = sum(single.values()), {**single, "<s>": single["</s>"]}
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r["doc_id"]]
        p = {w: (single[w] + 1) / (total + len(single) + 1) for w in text}
        score = 0.0
        for v, w in zip(text, text[1:]):
            weight = min(0.5, 0.05 * math.log2(context.get(v, 0) + 1))
            score += math.log10((weight * pair[v, w] / context[v] if context.get(v) else 0) + (1 - weight) * p[w])
        assert (r["n_tokens"], r["train_tokens"]) == (len(text) - 1, total)
        assert r["n_known"] == sum(single[w] > 0 for w in text[1:])
        assert math.isclose(r["base_score"], sum(math.log10(p[w]) for w in text[1:]), abs_tol=1e-9)
        assert math.isclose(r["score"], score, abs_tol=2e-4 * len(text))
    assert language_model.score_texts(empty, held).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_documents(docs, block_tokens=8).collect()
    assert len(rows) == docs.count()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    left, target, free = 1.5 * sum(sizes.values()), {}, {"a": 3, "b": 1, "c": 2, None: 3}
    while True:   # share out what is left, stop sources at twice their size, repeat
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w > 2 * sizes[s]]
        if not full:
            target |= {s: level * w for s, w in free.items()}
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
            del free[s]
    for r in rows:
        assert math.isclose(r["target"], target[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - target[s]) <= 8 for s in sizes)
    again = mixing.mix_documents(docs.repartition(5), block_tokens=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mixed_corpus(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0 and mixing.mixed_corpus(empty).count() == 0


@pytest.mark.parametrize("step", [None, 1])
def test_every_part_of_the_mix_holds_the_sources_in_proportion(spark, monkeypatch, step):
    if step:   # points that all fall into the first source's share, as if there were no schedule
        monkeypatch.setattr(mixing, "STEP", step)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=8)), rng.choice("xyz")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = [r["source"] for r in mixing.mixed_corpus(docs, block_tokens=8).collect()]
    tenth = len(mix) // 10
    worst = max(abs(mix[i:i + tenth].count(s) / tenth - mix.count(s) / len(mix)) for i in range(0, 10 * tenth, tenth) for s in "xyz")
    assert worst > 0.3 if step else worst < 0.05


def test_columns_may_have_any_name(spark, docs, scratch_dir):
    for name in ("_id", "_hash", "_copies", "_source", "shard", "slot", "_row", "id", "hash", "doc", "size"):
        docs = docs.withColumn(name, F.lit("own"))
    docs.write.parquet(f"{scratch_dir}/clashing/documents.parquet")
    assert sharding.shard_documents(spark, f"{scratch_dir}/clashing").count() == docs.count()
    result = corpus_pipeline.run(spark, f"{scratch_dir}/clashing")
    assert result.count() > 0 and result.where("decoded is null").count() == 0
    for job in (near_duplicates.drop_near_duplicates, mixing.mixed_corpus, quality.keep_good):
        kept = job(docs)
        assert kept.columns == docs.columns and kept.select("_hash", "slot", "doc").distinct().count() == 1


def test_neighbours_match_exact_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 32)) * rng.uniform(0.5, 2, (400, 1))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 32), (502, [float("nan")] * 32), (503, [None] * 32), (504, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0 or vec_id > 499"), k=10).orderBy("query_id", "rank").collect()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:10]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == best.tolist()
    assert {r["query_id"] for r in found} == set(range(0, 400, 20))
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_token_totals_for_every_limit(spark, docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    lengths = tokens.encoded_lengths(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    own = [r["n_tokens"] for r in lengths.collect()]
    report = tokens.limits_report(tokens.length_histogram(lengths))
    for r in report.collect():
        limit = r["context_limit"]
        assert r["documents_within"] == sum(n <= limit for n in own)
        assert r["tokens_within"] == sum(n for n in own if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in own)
        assert (r["total_documents"], r["total_tokens"]) == (len(own), sum(own))
    assert tokens.length_quantile(report, 0.5) == sorted(own)[math.ceil(len(own) / 2) - 1]
    nothing = tokens.limits_report(tokens.length_histogram(empty.withColumn("n_tokens", F.lit(1))))
    assert nothing.count() == 0 and tokens.length_quantile(nothing, 0.5) is None


def test_quality_measures_and_order(docs, empty):
    for text in [*made_up_texts(), "a b c d e f g h i a b c d e f g h x", "x\nx\n\n \nx y\nx y", "# $ %|&<>"]:
        words = (text or "").split()
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = {g for g, n in Counter(grams).items() if n > 1}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        t = quality.Text(text)
        assert t.n_repeat_words == len({i + k for i, g in enumerate(grams) if g in often for k in range(8)})
        assert (t.n_words, t.word_chars, t.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert t.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    measured = [{"rule": r.name, "seconds": 1.0, "rejected": i / 10} for i, r in enumerate(quality.RULES)]
    assert [r.name for r in quality.order_rules(quality.RULES, measured)] == [r.name for r in reversed(quality.RULES)]
    kept = quality.keep_good(docs)
    expected = [r["doc_id"] for r in docs.collect() if not any(x.rejects(quality.Text(r["text"])) for x in quality.RULES)]
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)
    assert quality.keep_good(empty).count() == 0


@pytest.mark.parametrize("text", [
    "* Bring a warm coat and two pairs of socks\n* Pack some bread, cheese and fruit for lunch\n"
    "* Fill every bottle before leaving the last village\n* Tell the warden which path you want to take",
    "\n".join(f"Fresh {x} from the valley $3" for x in ("apples", "pears", "plums", "figs", "grapes", "limes")),
    "| Fruit | Kilos | Price |\n|---|---:|---:|\n" + "\n".join(f"| {x} | 1{i} | $2.{i}0 |" for i, x in enumerate(
        ("apples", "pears", "plums", "figs", "grapes", "limes"))),
    "## Terms\n\nA **lease** runs for one year & ends in May. The **tenant** pays a **deposit** of 5% first, and the "
    "**owner** returns it after the **final visit**.",
])
def test_clean_markup_is_kept(text):
    assert [r.name for r in quality.RULES if r.rejects(quality.Text(text))] == []


@pytest.mark.parametrize("text", [   # made-up junk
    " ".join(f"word{c}### other{c}$$$ more{c}***" for c in "abcdefghij"),
    " | ".join(f"link{c}" for c in "abcdefghijklmnopqrstuvwxyz"),
])
def test_symbol_junk_is_rejected(text):
    assert "symbols" in [r.name for r in quality.RULES if r.rejects(quality.Text(text))]


def test_page_text_is_the_article(spark):
    body = "".join(f"<p>Paragraph {i} holds a good number of words, <b>bold ones</b> &amp; others.<br>" for i in range(6))
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
        <nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
        <main><article><h1>Title</h1>{body}<p>Short.</p><ul><li>one<li>two</ul>
        <div id="comments"><p>First comment of a reader, which is quite long as well.</p></div></article></main>
        <aside>More</aside><form><input>Search</form><footer>&copy; 2020</footer></body></html>"""
    expected = ["Title", *(f"Paragraph {i} holds a good number of words, bold ones & others." for i in range(6)),
                "Short.", "one", "two"]
    assert pages.main_text(page) == "\n\n".join(expected)
    rows = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "just text", "old")], "page_id long, html string, text string")
    assert [r["text"] for r in pages.extract_main_text(rows).orderBy("page_id").collect()] == ["", "", "just text"]


LONG = [f"Paragraph {i} tells at some length what happened on the day, and who was there to see it." for i in range(8)]
BODY = "".join(f"<p>{x}</p>" for x in LONG)
MENU = "<ul class=menu><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>"
TALK = "<div id=comments>" + "".join(f"<p>Reader {i} has a lot to say about this as well, and says it twice.</p>" for i in range(20)) + "</div>"


@pytest.mark.parametrize("page", [
    f"<form id=page>{MENU}<div><h1>Title</h1>{BODY}</div><div class=sidebar><p>More</p></div></form>",
    f"{MENU}<div class=has-sidebar><div><h1>Title</h1>{BODY}</div><div class=sidebar><p>More</p></div></div>",
    f"{MENU}<main><article class='post category-reviews'><h1>Title</h1>{BODY}</article></main>",
    f"{MENU}<main><h1>Title</h1><p>{LONG[0]}</p><p>{LONG[1]}</p><section>{''.join(f'<p>{x}</p>' for x in LONG[2:])}</section></main>",
    f"{MENU}<div><h1>Title</h1><p>{LONG[0]}</p><ul>{''.join(f'<li>{x}</li>' for x in LONG[1:])}</ul></div><div>Imprint</div>",
    f"{MENU}<div><h1>Title</h1><div>{BODY}</div></div>{TALK}",
    f"<form>{MENU}<div class=no-comments><h1>Title</h1><div>{BODY}</div>{TALK}</div></form>",
])
def test_page_text_is_whole_in_any_layout(page):
    assert pages.main_text(f"<html><body>{page}</body></html>").split("\n\n") == ["Title", *LONG]


def test_encoding_equals_the_library(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    odd = ["".join(chr(rng.choice([rng.randrange(1, 256), rng.randrange(0x100, 0x3000), 0x1F600])) for _ in range(200))
           for _ in range(20)]
    texts = [*odd, "ab" * 3000, "Don't <|endoftext|>STOP <|startoftext|>", "ΟΔΟΣ İ é é", ""]
    with open(path, encoding="utf-8") as f:
        own = bpe.WordBpe(f.read())
    assert [x.tolist() for x in own.encode_batch(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for r in bpe.encode_documents(docs, path).join(docs.distinct(), "doc_id").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_corpus_has_ids_and_decoded_text(spark):
    docs = spark.createDataFrame([(1, "one two", "a")], "doc_id long, text string, source string")
    row = corpus_pipeline.encoded_documents(spark, docs, "").first()
    assert row["n_tokens"] == len(row["ids"]) and "one" in row["decoded"] and "two" in row["decoded"]


def test_merges_follow_rank_then_position():
    ranks = {("a", "a"): 0, ("aa", "a"): 1, ("b", "aa"): 2}
    assert bpe.merge_pairs(list("baaaaa"), ranks) == ["baa", "aaa"]   # aa, aa, then aa+a, then b+aa
    assert bpe.merge_pairs(["b"], ranks) == ["b"] and bpe.merge_pairs([], ranks) == []
