"""Rule-based document quality filter that runs its rules in the cheapest order.

Every rule can reject a document.  A document is kept if no rule rejects it, so the
order changes only the work.  Cost and rejection rate of each rule are measured on a
sample, and rules run by falling rejections per second until one rejects.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table
from zonecast.session import ship_package

SYMBOLS = b"#*$%&|<>"
# ASCII characters that are neither letters nor white space.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b != 0x20 and not 0x09 <= b <= 0x0D)
# A row of a Markdown table, and symbols with a meaning in clean texts: marks of list items, quotes and headings,
# paired asterisks around a term, prices, percentages and a lone ampersand.
TABLE_ROW = re.compile(rb"^[ \t]*\|(?:[^|\n]+\|)+[ \t\r]*$", re.M)
MARKUP = re.compile(rb"^[ \t]*(?:[*>]|#{1,6})[ \t]|(?<![*\w])(?:\*\*?)(?=[^\s*])([^*\n]+)(?<=[^\s*])\*\*?(?![*\w])"
                    rb"|(?<![$\w])\$(?=[0-9])|(?<=[0-9])%(?!%)|(?<=\s)&(?=\s)", re.M)
WINDOW = 8           # words of a passage that counts as repeated
SAMPLE_DOCS = 500    # documents on which rules are measured


class Text:
    """Measures of one text, each computed on first use."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()   # bytes split at exactly the six ASCII white-space characters

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "surrogatepass"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def outside_tables(self) -> bytes:
        return TABLE_ROW.sub(b"", self.raw) if b"|" in self.raw else self.raw

    @cached_property
    def n_stray_symbols(self) -> int:
        """Symbols that are neither part of a table nor of other markup, a price or a percentage."""
        if not self.n_symbols:
            return 0
        plain = MARKUP.sub(rb"\1", self.outside_tables)
        return len(plain) - len(plain.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more."""
        if self.n_words <= WINDOW:
            return 0
        index: dict[bytes, int] = {}
        runs = np.fromiter((index.setdefault(w, len(index)) for w in self.words), np.int64, self.n_words)
        span = 1
        while span < WINDOW:   # number runs of 2, 4, then 8 words, each as a pair of shorter runs
            pairs = runs[:-span] * np.int64(self.n_words + 1) + runs[span:]
            distinct, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(distinct) == len(pairs):
                return 0
            span *= 2
        edges = np.zeros(self.n_words + 1, np.int64)
        starts = np.flatnonzero(counts[runs] > 1)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        return int(np.count_nonzero(np.cumsum(edges)[:-1]))

    @cached_property
    def n_letterless(self) -> int:
        """Words outside of tables without any letter; bytes above ASCII count as letters."""
        return len(self.outside_tables.split()) - len(self.outside_tables.translate(None, NO_LETTERS).split())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


RULES = (
    Rule("short", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("symbols", lambda t: 100 * t.n_stray_symbols > 10 * t.n_words),
    Rule("repeated_lines", lambda t: 100 * t.n_dup_lines > 50 * len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("letterless", lambda t: 100 * t.n_letterless > 40 * t.n_words),
)


def measure_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                  sample_docs: int = SAMPLE_DOCS) -> list[dict]:
    """Seconds per document and rejection rate of every rule on a random sample of about ``sample_docs`` documents.

    Each rule is timed on fresh texts, so it pays for every measure it needs.
    """
    n = docs.count()
    if n == 0:
        return [{"rule": r.name, "seconds": 0.0, "rejected": 0.0} for r in rules]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(rule.rejects(Text(x)) for x in batch["text"])
                yield pd.DataFrame([(rule.name, time.perf_counter() - began, rejected, len(batch))],
                                   columns=["rule", "seconds", "rejected", "n"])

    found = (docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_docs / n), seed=1)
             .mapInPandas(measure, "rule string, seconds double, rejected long, n long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected"), F.sum("n")).collect())
    by_name = {r[0]: r for r in found}
    return [{"rule": r.name, "seconds": by_name[r.name][1] / by_name[r.name][3],
             "rejected": by_name[r.name][2] / by_name[r.name][3]} if r.name in by_name
            else {"rule": r.name, "seconds": 0.0, "rejected": 0.0} for r in rules]


def order_rules(rules: Sequence[Rule], measured: Sequence[dict]) -> list[Rule]:
    """Rules by falling rejections per second; ties keep their order."""
    gain = {m["rule"]: m["rejected"] / max(m["seconds"], 1e-9) for m in measured}
    return sorted(rules, key=lambda r: -gain[r.name])


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text_col: str = "text",
          ) -> DataFrame:
    """Add ``kept`` and, for each name in ``measures``, that measure of the text as a long.

    A null text counts as empty.  Input columns that have one of the added names are
    replaced, all others stay.  Repeated rows are judged alike; an empty table stays empty.
    Without ``measures`` a document costs no more than the rules up to its first rejection.
    """
    ship_package(docs.sparkSession)
    ordered = order_rules(rules, measure_rules(docs, rules, text_col))
    fields = ", ".join(["kept boolean", *[f"{m} long" for m in measures]])

    @F.pandas_udf(fields)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            rows.append((not any(r.rejects(text) for r in ordered), *[getattr(text, m) for m in measures]))
        return pd.DataFrame(rows, columns=["kept", *measures])

    found = docs.withColumn("_verdict", verdict(F.col(text_col)))
    return found.withColumns({c: F.col("_verdict")[c] for c in ("kept", *measures)}).drop("_verdict")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns, whatever their names.

    A null text counts as empty.  Repeated rows are judged alike; an empty table stays empty.
    """
    marked = docs.withColumn("_text", F.col(text_col))
    return judge(marked.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "_text"), rules,
                 text_col="_text").where("kept").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document of the folder's documents table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge(docs, RULES, measures).select("doc_id", *measures, failed.alias("base_failed"), "kept")
