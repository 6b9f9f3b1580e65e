"""Periodic runs: stretches of words that repeat with a fixed period, found from maximal pairs.

Two equal stretches of words at positions i < j form a maximal pair if neither can be
extended.  A pair whose distance is at most a third of its length overlaps itself: the
words from i to the end of the second stretch then repeat with period j - i, and because
the pair is maximal no neighbouring word continues them.  So runs of four repeats or more
are read off the maximal pairs as they are.

Maximal pairs come from the tree of LCP intervals over the sorted suffixes, visited from
the deepest interval up.  Each interval keeps its positions by the word left of them;
only positions with different left words in different children are paired.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import ship_package

RUN_WORDS = 6             # words of the shortest run
REPEATS = 4               # periods that a run must span
WORDS_AT_ONCE = 200_000   # words whose suffixes are sorted together; a longer text is sorted alone
RUNS = "array<struct<start:int,length:int,period:int>>"


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One sequence of numbers for all texts, and where each text starts in it.

    Words are equal only within a text, and a number of its own stands before each
    text and after the last, so that no repeat reaches from one text into the next.
    """
    starts = np.cumsum([1, *[len(words) + 1 for words in texts]])
    ids = np.zeros(starts[-1], np.int64)
    used = 1
    for words, start in zip(texts, starts):
        index: dict[bytes, int] = {}
        ids[start:start + len(words)] = [used + index.setdefault(w, len(index)) for w in words]
        used += len(index) + 1
        ids[start + len(words)] = used - 1
    return ids, starts[:-1]


def sort_suffixes(ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words at every position, and which positions may lie in a run.

    The last ranks order all suffixes.  Stretches that occur once keep their rank, so
    each step sorts only positions whose stretch is repeated.  A position may lie in a
    run if its stretch occurs again within the stretch's own length.
    """
    n = len(ids)
    counts = np.bincount(ids)
    ranks = [(np.cumsum(counts) - counts)[ids].astype(np.int32)]
    repeated = np.flatnonzero(counts[ids] > 1)
    near = np.zeros(n, bool)
    span = 1
    while len(repeated):
        rank = ranks[-1]
        own = rank[repeated].astype(np.int64)
        key = own * n + rank[repeated + span]
        order = np.argsort(key, kind="stable")   # positions of a group stay in ascending order
        repeated, own, key = repeated[order], own[order], key[order]
        place = np.arange(len(key))
        first = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        first_own = np.maximum.accumulate(np.where(np.diff(own, prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[repeated] = own + first - first_own
        ranks.append(rank)
        span *= 2
        same = first[1:] == first[:-1]
        if span >= REPEATS:
            near[repeated[:-1][same & (np.diff(repeated) <= span)]] = True
        repeated = repeated[np.append(same, False) | np.append(False, same)]
    return ranks, near


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from positions ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def pair_up(node: dict[int, list[int]], child: dict[int, list[int]], common: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, distance) of the close maximal pairs between two parts of an interval of ``common`` equal words."""
    for left, positions in child.items():
        for other, candidates in node.items():
            if other == left:
                continue
            for p in positions:
                at = bisect_left(candidates, p)
                for q in candidates[max(at - 1, 0):at + 1]:   # the nearest on either side has the smallest period
                    distance = abs(p - q)
                    if (REPEATS - 1) * distance <= common:
                        start = min(p, q)
                        yield start, start + distance + common, distance


def join_lists(node: dict[int, list[int]], child: dict[int, list[int]]) -> None:
    for left, positions in child.items():
        own = node.setdefault(left, [])
        for p in positions:
            insort(own, p)


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence from :func:`number_words`, by start, then period."""
    ranks, near = sort_suffixes(ids)
    position = np.flatnonzero(near)
    if len(position) < 2:
        return []
    # a run's first period lies in one unbroken stretch of such positions, so each stretch has a tree of its own
    zone = np.cumsum(np.diff(position, prepend=position[0]) > 1)
    order = np.lexsort((ranks[-1][position], zone))
    position, zone = position[order], zone[order]
    common = np.where(zone[1:] == zone[:-1], common_words(ranks, position[:-1], position[1:]), 0)
    shortest = RUN_WORDS - 1
    found: dict[tuple[int, int], int] = {}
    open_nodes: list[tuple[int, dict[int, list[int]], int]] = []   # (equal words, positions by left word, size)

    def join(a: tuple, b: tuple, words: int) -> tuple:
        large, small = (a, b) if a[2] >= b[2] else (b, a)
        for start, end, period in pair_up(large[1], small[1], words):
            if period < found.get((start, end), end):
                found[start, end] = period
        join_lists(large[1], small[1])
        return words, large[1], large[2] + small[2]

    for p, left, words in zip(position.tolist(), ids[position - 1].tolist(), [*common.tolist(), 0]):
        part = (0, {left: [p]}, 1)
        while open_nodes and open_nodes[-1][0] >= words:   # intervals that end here take in what lies below them
            node = open_nodes.pop()
            part = join(node, part, node[0])
        if words >= shortest:
            open_nodes.append((words, part[1], part[2]))
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, with starts counted from its own first word."""
    ids, starts = number_words(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(ids):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    return found


def batches(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Texts in order, with at most WORDS_AT_ONCE words or a single text at a time."""
    batch: list[list[bytes]] = []
    size = 0
    for words in texts:
        if batch and size + len(words) > WORDS_AT_ONCE:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


def periodic_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, runs, collapsed) per input row: all periodic runs of the whole text, and the text without the repeats.

    A run is a stretch of consecutive words with smallest period q that spans at least
    six words and four periods and that no neighbouring word continues; ``runs`` lists
    (start, length, period) by start, then period, with words numbered from 0.
    ``collapsed`` keeps the first period of each run and joins the words by one space.
    Null, empty and blank texts have no runs and collapse to an empty text.  Repeated rows
    keep a row each; other columns are not returned; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for batch in batches((t or "").encode().split() for t in texts.to_pylist()):
            for words, own in zip(batch, runs_of_texts(batch)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(b" ".join(collapse(words, own)).decode())
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return (docs.select(F.col(id_col), find(F.col(text_col)).alias("_found"))
            .select(F.col(id_col), "_found.runs", "_found.collapsed"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """Replace runs and collapsed text by the number of runs, the longest run and SHA-256 digests.

    Of equally long runs the first counts, then that with the smaller period; without a
    run the four columns of the longest run are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .select(*[c for c in found.columns if c not in ("runs", "collapsed")],
                    F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("_longest.start")).cast("long").alias("start"),
                    F.col("_longest.length").cast("long").alias("length"),
                    (-F.col("_longest.period")).cast("long").alias("period"),
                    F.expr("1000L * _longest.length div -_longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256")))
