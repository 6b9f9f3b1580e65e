"""Scores texts with an interpolated bigram model held in Elias-Fano tries.

The probability of a word after another is

    p(w | v) = weight(c(v)) * c(v w) / c(v) + (1 - weight(c(v))) * (c(w) + 1) / (N + V + 1)

where the weight of the context grows with its count.  The corpus and its counts are
spread over the cluster throughout: documents are packed into blocks, each block asks for
the probabilities of its own bigrams and the counts of its own words, and nothing but the
answers comes back.  Bigrams are dealt to shards by their first word; the successors of
very frequent words are dealt over several.  A shard adds up the training counts of all
blocks, builds a trie of smoothed probabilities and looks up what was asked.  Every word
of a text comes first in one bigram, so the shards also know all word counts.

Words are told apart by 64-bit hashes, successors of the same word by 48 bits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table, stage
from zonecast.llm.trie import NgramTrie, dequantise, quantise
from zonecast.session import ship_package

BLOCK_TOKENS = 2_000_000    # tokens after which a block of documents is closed
SHARD_TOKENS = 2_000_000    # tokens of the corpus per shard of bigrams
FREQUENT = 1_000_000        # count from which a word's successors are spread over several shards
START, END = 1, 2           # stand for the start and the end of a text among word hashes

BLOCK = ("block long, ids array<long>, held_out array<boolean>, lengths array<int>, tokens binary, "
         "words array<string>, counts array<int>, n_train long, n_tokens long")


def context_weight(count: np.ndarray) -> np.ndarray:
    """Weight of the bigram part after a context of this training count; none after an unseen one."""
    return np.minimum(0.5, 0.05 * np.log2(count + 1.0))


def word_hashes(words: list[str]) -> np.ndarray:
    import xxhash
    return np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in words), np.uint64, len(words))


def pack48(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack48(packed: bytes) -> np.ndarray:
    return np.pad(np.frombuffer(packed, np.uint8).reshape(-1, 6), ((0, 0), (2, 0))).view("<u8").ravel()


def pack_documents(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Blocks of documents with their own word lists, word numbers per text and training counts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        ids, held, lengths, numbers, index = [], [], [], [], {}

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(numbers) if numbers else np.empty(0, np.int32)
            train = np.repeat(~np.array(held, bool), lengths)
            counts = np.bincount(tokens[train], minlength=len(index)).astype(np.int32)
            values = [(part << 32) + made, ids, held, lengths, pa.compress(tokens.tobytes(), "zstd", asbytes=True), list(index), counts,
                      held.count(False), len(tokens) + len(ids)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=names)

        names = ["block", "ids", "held_out", "lengths", "tokens", "words", "counts", "n_train", "n_tokens"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(),
                 pa.list_(pa.string()), pa.list_(pa.int32()), pa.int64(), pa.int64()]
        size = 0
        for batch in batches:
            for doc_id, text, out in zip(*[batch[c] for c in ("id", "text", "held_out")]):
                words = (text.as_py() or "").encode().lower().split()
                numbers.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
                ids.append(doc_id.as_py())
                held.append(bool(out.as_py()))
                lengths.append(len(words))
                size += len(words) + 1
                if size >= BLOCK_TOKENS:
                    yield close()
                    made, size = made + 1, 0
                    ids, held, lengths, numbers, index = [], [], [], [], {}
        if ids:
            yield close()

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
            .mapInArrow(pack, BLOCK))


class Bigrams:
    """Distinct bigrams of a block in the order of their shards, and where each token's bigram is among them."""

    def __init__(self, row: dict, n_shards: int, frequent: dict[int, int]):
        lengths, words = np.asarray(row["lengths"], np.int64), list(row["words"])
        tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * int(lengths.sum()), "zstd", asbytes=True), np.int32)
        n_words = len(words)
        ends = np.cumsum(lengths + 1)
        self.starts = ends - lengths - 1                  # first token of each text
        self.followers = np.full(int(ends[-1]), n_words + 1, np.int32)   # word n_words + 1 is END
        is_word = np.ones(len(self.followers), bool)
        is_word[ends - 1] = False
        self.followers[is_word] = tokens
        before = np.roll(self.followers, 1).astype(np.int64)
        before[self.starts] = n_words                     # word n_words is START
        pairs, number = np.unique(before * (n_words + 2) + self.followers, return_inverse=True)
        del before, tokens, is_word
        hashes = np.append(word_hashes(words), np.array([START, END], np.uint64))
        context = (pairs // (n_words + 2)).astype(np.int32)
        first, second = hashes[context], hashes[pairs % (n_words + 2)]
        dealt = first % np.uint64(n_shards)
        if frequent:
            names = np.array(sorted(frequent), np.uint64)
            pieces = np.array([-(-frequent[int(h)] // FREQUENT) for h in names], np.uint64)
            at = np.minimum(np.searchsorted(names, first), len(names) - 1)
            spread = (first + (second >> np.uint64(16)) % pieces[at]) % np.uint64(n_shards)
            dealt = np.where(names[at] == first, spread, dealt)
        order = np.lexsort((second, first, dealt))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.number = place[number]                       # bigram of each token
        self.shard, self.first, self.second = dealt[order].astype(np.int64), first[order], second[order]
        self.context = context[order]                     # word number of each bigram's first word
        # bigrams at which a new context or shard begins
        self.runs = np.flatnonzero(np.concatenate([[True], (self.first[1:] != self.first[:-1])
                                                   | (self.shard[1:] != self.shard[:-1])]))


def frequent_words(blocks: DataFrame) -> dict[int, int]:
    """Training counts above FREQUENT by word hash; at most one word for each FREQUENT tokens of the corpus.

    Such a word has at least its mean count in some block, so all others are left out before counting.
    """
    size = blocks.agg(F.count("*").alias("blocks"), F.sum("n_train").alias("texts")).first()
    if not size["blocks"]:
        return {}
    entries = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*")
    often = entries.where(F.col("counts") >= FREQUENT / size["blocks"]).select("words").distinct()
    found = (entries.join(often, "words").groupBy("words").agg(F.sum("counts").alias("n"))
             .where(F.col("n") > FREQUENT).collect())
    counts = dict(zip(word_hashes([r["words"] for r in found]).tolist(), (r["n"] for r in found)))
    return counts | ({START: size["texts"]} if size["texts"] > FREQUENT else {})


def bigram_answers(blocks: DataFrame, n_shards: int, frequent: dict[int, int]) -> DataFrame:
    """What the shards know of each block's bigrams: (block, shard, codes, counts, n_seen).

    ``codes`` are the coded probabilities in the block's order, ``counts`` the training
    counts of their contexts, ``n_seen`` the shard's number of less frequent words seen in
    training, on the shard's first row only.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("block", "tokens", "lengths", "words", "held_out")}
                own = Bigrams(row, n_shards, frequent)
                train = np.repeat(~np.array(row["held_out"], bool), np.asarray(row["lengths"], np.int64) + 1)
                counts = np.bincount(own.number[train], minlength=len(own.shard)).astype(np.int32)
                edges = np.flatnonzero(np.diff(own.shard, prepend=-1, append=-1))
                for a, b in zip(edges, edges[1:]):
                    runs = own.runs[np.searchsorted(own.runs, a):np.searchsorted(own.runs, b)]
                    values = [own.first[runs].tobytes(), np.diff(np.append(runs, b)).astype(np.int32).tobytes(),
                              pack48(own.second[a:b]), counts[a:b].tobytes()]
                    yield pa.record_batch([pa.array([int(own.shard[a])]), pa.array([row["block"]]),
                                           *[pa.array([v], pa.binary()) for v in values]],
                                          names=["shard", "block", "contexts", "runs", "followers", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        contexts = [np.frombuffer(x, np.uint64) for x in asked["contexts"]]
        first = np.concatenate([np.repeat(c, np.frombuffer(r, np.int32)) for c, r in zip(contexts, asked["runs"])])
        ngrams = np.stack([first, np.concatenate([unpack48(x) for x in asked["followers"]])], axis=1)
        counts = np.concatenate([np.frombuffer(x, np.int32) for x in asked["counts"]]).astype(np.int64)
        seen = np.flatnonzero(counts)
        order = seen[np.lexsort((ngrams[seen, 1], ngrams[seen, 0]))]
        kept = ngrams[order]
        starts = np.flatnonzero(np.concatenate([[True], (kept[1:] != kept[:-1]).any(axis=1)])[:len(kept)])
        kept, total = kept[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
        known, back = np.unique(kept[:, 0], return_inverse=True)
        of_context = np.bincount(back, weights=total, minlength=len(known)).astype(np.int64)
        spread = np.flatnonzero(np.isin(known, np.array(sorted(frequent), np.uint64)))
        of_context[spread] = [frequent[int(h)] for h in known[spread]]   # only part of their successors are here
        p = context_weight(of_context[back]) * total / of_context[back]
        with tempfile.TemporaryDirectory() as folder:
            codes = NgramTrie(folder, kept, quantise(p))[ngrams]
        parts = np.split(codes, np.cumsum([len(x) // 6 for x in asked["followers"]])[:-1])

        every = {0: 0} | frequent | dict(zip(known.tolist(), of_context.tolist()))
        names = np.array(sorted(every), np.uint64)
        amounts = np.array([every[h] for h in names.tolist()], np.int64)

        def context_counts(asked_for: np.ndarray) -> bytes:
            at = np.minimum(np.searchsorted(names, asked_for), len(names) - 1)
            return np.where(names[at] == asked_for, amounts[at], 0).tobytes()

        n_seen = len(known) - len(spread) - int((known == START).any() and START not in frequent)
        return pd.DataFrame({"block": asked["block"], "shard": asked["shard"], "codes": [c.tobytes() for c in parts],
                             "counts": [context_counts(c) for c in contexts],
                             "n_seen": [n_seen, *[0] * (len(asked) - 1)]})

    asked = blocks.select("block", "tokens", "lengths", "words", "held_out").mapInArrow(
        ask, "shard long, block long, contexts binary, runs binary, followers binary, counts binary")
    return asked.groupBy("shard").applyInPandas(answer, "block long, shard long, codes binary, counts binary, n_seen long")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the rows for which ``held_out`` is not true.

    Returns per input row the id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under single-word counts) and ``score`` (under the bigram model).

    A-Z are lower-cased; a null or empty text is just its end.  Repeated rows and null
    ids keep a row each, an empty table gives an empty result, other columns are not
    looked at.  Without any training row all words are unseen.
    """
    ship_package(docs.sparkSession)
    blocks = stage(pack_documents(docs, id_col, text_col, held_out), "language-model")
    trained = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    size = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_train", "n_tokens", trained)]).first()
    n_end, n_train = size[0], size[0] + size[2]
    n_shards = max(1, size[1] // SHARD_TOKENS)
    frequent = frequent_words(blocks)
    answers = stage(bigram_answers(blocks, n_shards, frequent), "language-model")
    n_words = (answers.agg(F.coalesce(F.sum("n_seen"), F.lit(0))).first()[0] + len(frequent) - (START in frequent)
               + (n_end > 0))

    def score(block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        own = Bigrams(row, n_shards, frequent)
        parts = sorted(row["answers"], key=lambda a: a["shard"])
        count = np.zeros(len(row["words"]) + 2, np.int64)
        count[own.context[own.runs]] = np.concatenate([np.frombuffer(a["counts"], np.int64) for a in parts])
        count[-2:] = n_end
        single = ((count + 1) / (n_train + n_words + 1))[own.followers]
        codes = np.concatenate([np.frombuffer(a["codes"], np.uint16) for a in parts])
        rest = 1 - context_weight(count[own.context])
        both = dequantise(codes)[own.number] + rest[own.number] * single
        return pd.DataFrame({
            "id": pd.array(row["ids"], "Int64"), "held_out": row["held_out"],
            "n_tokens": np.asarray(row["lengths"], np.int64) + 1,
            "n_known": np.add.reduceat((count > 0)[own.followers].astype(np.int64), own.starts), "train_tokens": n_train,
            "base_score": np.add.reduceat(np.log10(single), own.starts),
            "score": np.add.reduceat(np.log10(both), own.starts)})

    answers = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "codes", "counts")).alias("answers"))
    scored = (blocks.select("block", "ids", "held_out", "lengths", "tokens", "words").join(answers, "block")
              .groupBy("block").applyInPandas(
                  score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double"))
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents of the folder, learnt from six sevenths of them chosen by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, root, "documents"), held_out)
