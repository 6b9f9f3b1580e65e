"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a DataFrame expression.  Matches come from ``regexp_extract_all`` and the
text between them from ``split`` on the same pattern, so the lengths of both add up to
the exact positions, and the text next to a match gives its context.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table

CONTEXT = 40       # characters on either side that are searched for context words
THRESHOLD = 0.5    # score that a span of an additional kind needs
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second digit counts double, its digits summed."""
    digits = F.regexp_extract_all(F.reverse(digits_of(match)), F.lit("."), F.lit(0))

    def weigh(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))
    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number passes mod-97: first four characters last, letters as 10 to 35, remainder 1."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits_of(match)).between(low, high)


class Kind(NamedTuple):
    """One kind of personal data.

    The pattern can only match in texts that contain ``needs``, or that have a match of
    the wider kind ``within``.  With ``first_char``, it consumes only the first character
    of a candidate, which is its group 1, so candidates may overlap.
    """

    name: str
    pattern: str
    needs: str | None
    valid: Callable[[Column], Column]
    score: float
    words: str      # context words that raise the score, as a pattern
    within: str | None = None
    first_char: bool = False


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The patterns match greedily and start at the first character of a run, so each character is looked at a
# bounded number of times even in very long runs of digits or letters.  Looking back after the first
# character instead of before it spares the look at all other characters.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}+", ".",
         lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.7, "address|server|host|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", None,
         lambda m: digit_count(14, 19)(m) & luhn(m), 0.8, "card|visa|credit|payment|expir"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", digit_count(10, 15), 0.7, "phone|call|tel|mobile|fax"),
)
# Additional kinds: bank accounts, identity numbers that context must confirm, and cards and phone
# numbers that stand next to other digits and so escape the wider patterns above.  Cards in groups start with a
# digit that issuers use, so rows of years are none.  Phone numbers end with a whole group of digits, before a date;
# those of the codes +1 and +7 have eleven digits.
DATE = r"(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])"
EXTRA = (
    Kind("iban", r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", None, mod97, 0.9, "iban|bank|account|konto"),
    Kind("id_number", r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$"), 0.4, "ssn|social|security|tax"),
    Kind("bare_card", r"(?<![0-9])(?=([0-9]{14,19}+|(?:[3-6][0-9]|2[2-7])[0-9]{2}"
                      r"(?:(?:[\x20-][0-9]{4}){3}|[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])))[0-9]",
         None, luhn, 0.7, "card|visa|credit|payment|expir", "card", True),
    Kind("bare_phone", r"\+(?:[0-9]{1,3}\x20?\([0-9]{2,4}\)\x20?[0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9])"
                       r"|[17](?:[\x20().-]{0,2}[0-9]){10}(?![0-9])"
                       rf"|[0-9](?:(?!\x20{DATE})[\x20().-]{{0,2}}[0-9]){{9,14}}(?![0-9]))", "+",
         digit_count(10, 15), 0.7, "phone|call|tel|mobile|fax", "phone"),
)


def _spans(text: Column, matches: Column, gaps: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind with their positions and scores."""
    def item(match: Column, i: Column) -> Column:
        before, after = gaps[i], gaps[i + 1]
        near = F.lower(F.concat_ws(" ", F.substring(before, -CONTEXT, CONTEXT), F.substring(after, 1, CONTEXT)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.words), 0.1).when(near.rlike("example|sample|test"), -0.1).otherwise(0.0)
        return F.struct(F.length(before).alias("gap"), F.length(match).alias("len"),
                        (F.lit(1) if kind.first_char else F.length(match)).alias("step"),
                        kind.valid(match).alias("valid"), score.alias("score"))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["len"]).alias("end"),
                                 F.lit(kind.name).alias("kind"), x["score"].alias("score"))).cast(SPAN)
        return F.struct((start + x["step"]).alias("at"),
                        F.when(x["valid"], F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(F.transform(matches, item), start, place)["spans"]).otherwise(none)


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (start, rank, end, kind, score) by start, then order of kinds.

    Positions count code points from 0, the end is exclusive.  Base kinds are found from
    left to right without overlap within a kind, and stay whatever their score; additional
    kinds need a score of THRESHOLD and must not touch a base span.  A null text is
    empty.  Input columns with one of the added names are replaced, all others stay.
    """
    kinds = [*BASE, *EXTRA]
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<string>")

    def extract(kind: Kind) -> Column:
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.first_char)))
        if kind.within:
            return F.when(F.size(f"_match_{kind.within}") > 0, found).otherwise(none)
        return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else found

    out = docs.withColumns({f"_match_{k.name}": extract(k) for k in kinds if not k.within})
    out = out.withColumns({f"_match_{k.name}": extract(k) for k in kinds if k.within})
    out = out.withColumns({f"_gap_{k.name}": F.when(F.size(f"_match_{k.name}") > 0, F.split(text, k.pattern, -1))
                           for k in kinds})
    out = out.withColumns({f"_span_{k.name}": _spans(text, F.col(f"_match_{k.name}"), F.col(f"_gap_{k.name}"), k, i)
                           for i, k in enumerate(kinds)})
    out = out.withColumn("base_spans", F.sort_array(F.concat(*[f"_span_{k.name}" for k in BASE])))
    more = F.filter(F.concat(*[f"_span_{k.name}" for k in EXTRA]),
                    lambda x: (x["score"] >= THRESHOLD) & ~F.exists(
                        "base_spans", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    out = out.withColumn("spans", F.sort_array(F.concat("base_spans", more)))
    return out.drop(*[f"_{part}_{k.name}" for k in kinds for part in ("match", "gap", "span")])


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; overlapping spans become one, named after the first.

    Texts without personal data, nulls included, stay as they are.
    """
    def rebuild(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["at"]
        piece = F.array(F.substring(F.col(text_col), done["at"] + 1, x["start"] - done["at"]),
                        F.concat(F.lit("<"), F.upper(x["kind"]), F.lit(">")))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], piece)).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    marked = find_spans(docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias(text_col)), text_col)
    built = F.when(F.size("spans") > 0, F.aggregate("spans", start, rebuild))
    marked = marked.withColumn("_built", built)
    rest = F.substring(F.col(text_col), F.col("_built.at") + 1, F.length(text_col))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join("_built.parts", ""), rest)).otherwise(F.col(text_col))
    return marked.select(*[(clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document of the folder's documents table."""
    found = find_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind(F.col("base_spans"), k.name)).cast("long").alias(f"n_{k.name}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base_spans")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
