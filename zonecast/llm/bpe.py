"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Each leaf of the tree holds the merge rank of a symbol and its right neighbour, each
inner node the smaller of its two children.  The root is thus the leftmost pair of
lowest rank.  Merging it changes at most three leaves, so a word of n symbols takes
O(n log n) steps however long it is.  Short words are merged many at a time, with one
array row per node of their trees.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import latin_pattern, read_table
from zonecast.session import ship_package

KNOWN_WORDS = 500_000   # words whose ids a task remembers before it starts over
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 20_000
LONG_WORD = 64          # bytes from which words are merged one by one


def merge_pairs(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge the leftmost pair of lowest rank until no adjacent pair has a rank."""
    n = len(symbols)
    if n < 2:
        return symbols
    leaves = 1 << (n - 1).bit_length()
    never = len(ranks) * n
    tree = [never] * (2 * leaves)
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair_rank(i: int) -> int:
        # ties between equal ranks go to the lower position
        rank = ranks.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return never if rank is None else rank * n + i

    def update(i: int, value: int) -> None:
        at = leaves + i
        tree[at] = value
        while at > 1:
            at >>= 1
            left, right = tree[2 * at], tree[2 * at + 1]
            tree[at] = left if left <= right else right

    for i in range(n - 1):
        tree[leaves + i] = pair_rank(i)
    for at in range(leaves - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])
    while tree[1] < never:
        i = tree[1] % n
        gone = after[i]
        symbols[i] += symbols[gone]
        symbols[gone] = ""
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        update(gone, never)
        update(i, pair_rank(i))
        if before[i] >= 0:
            update(before[i], pair_rank(before[i]))
    return [s for s in symbols if s]


def byte_alphabet() -> list[str]:
    """A visible character for each byte: printable Latin-1 bytes stand for themselves, the rest follow from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class PairTable:
    """Merge ranks and results of pairs of token ids, looked up for whole arrays."""

    def __init__(self, vocab: dict[str, int], ranks: dict[tuple[str, str], int]):
        self.base = len(vocab) + 1
        codes = np.array([vocab[a] * self.base + vocab[b] for a, b in ranks], np.int64)
        order = np.argsort(codes)
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, len(ranks)).astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in ranks], np.int32)
        self.never = len(ranks)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank per pair; ``never`` where the pair does not merge or an id is negative."""
        code = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.codes, code)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.ranks[at], self.never)


def merge_many(symbols: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge all words at once: one column of ids per word, padded with -1 to a power of two rows.

    Works as :func:`merge_pairs` does for each column; merged-away symbols become -1.
    """
    n, words = symbols.shape
    sym = np.vstack([symbols, np.full((1, words), -1, symbols.dtype)])   # row n stands for "no neighbour"
    after = np.repeat(np.arange(1, n + 2, dtype=np.int32)[:, None], words, axis=1)
    before = np.repeat(np.arange(-1, n, dtype=np.int32)[:, None], words, axis=1)
    before[0] = n
    never = pairs.never * n
    tree = np.full((2 * n, words), never, np.int32)
    place = np.arange(n, dtype=np.int32)[:, None]

    def leaf(rank: np.ndarray, i: np.ndarray) -> np.ndarray:
        return np.where(rank < pairs.never, rank * n + i, never)

    tree[n:] = leaf(pairs.rank(sym[:-1], sym[1:]), place)
    for at in range(n - 1, 0, -1):
        np.minimum(tree[2 * at], tree[2 * at + 1], out=tree[at])
    w = np.flatnonzero(tree[1] < never)
    while len(w):
        rank, i = np.divmod(tree[1, w], n)
        gone = after[i, w]
        beyond, ahead = after[gone, w], before[i, w]
        sym[i, w] = pairs.merged[rank]
        sym[gone, w] = -1
        after[i, w] = beyond
        before[beyond, w] = i
        tree[n + gone, w] = never
        tree[n + i, w] = leaf(pairs.rank(sym[i, w], sym[beyond, w]), i)
        known = ahead < n
        tree[n + ahead[known], w[known]] = leaf(pairs.rank(sym[ahead[known], w[known]], sym[i[known], w[known]]),
                                                ahead[known])
        for leaves, own in ((gone, w), (i, w), (ahead[known], w[known])):
            at = n + leaves
            for _ in range(n.bit_length() - 1):
                at = at >> 1
                tree[at, own] = np.minimum(tree[2 * at, own], tree[2 * at + 1, own])
        w = w[tree[1, w] < never]
    return sym[:-1]


class WordBpe(dict):
    """Encoder for a tokenizer file with word-end BPE over bytes.

    As a dictionary it maps words to their ids, kept as the bytes of an int32 array.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.pairs = PairTable(self.vocab, self.ranks)
        self.suffix = model["end_of_word_suffix"] or ""
        self.alphabet = byte_alphabet()
        self.inner = np.array([self.vocab[c] for c in self.alphabet], np.int32)
        self.last = np.array([self.vocab[c + self.suffix] for c in self.alphabet], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.latin_words = re.compile(latin_pattern(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])).findall
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.byte_of = {c: b for b, c in enumerate(self.alphabet)}

    def words(self, text: str) -> list[str]:
        """Normalised words of a text.

        Which characters are letters or digits depends on the Unicode version beyond
        Latin-1, so such texts are cut by the tokenizer file's own rules.
        """
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                cut = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
                return [bytes(map(self.byte_of.__getitem__, w)).decode() for w, _ in cut]
        return self.latin_words(text.lower())

    def learn(self, words: list[str]) -> None:
        """Work out the ids of new words."""
        by_rows: dict[int, list[bytes]] = {}
        for word in words:
            raw = word.encode()
            by_rows.setdefault(1 << (len(raw) - 1).bit_length(), []).append(raw)
        for n, group in by_rows.items():
            if n > LONG_WORD:
                for raw in group:
                    symbols = [self.alphabet[b] for b in raw]
                    symbols[-1] += self.suffix
                    self[raw.decode()] = np.array([self.vocab[s] for s in merge_pairs(symbols, self.ranks)],
                                                  np.int32).tobytes()
                continue
            for at in range(0, len(group), WORDS_AT_ONCE):
                part = group[at:at + WORDS_AT_ONCE]
                raw = np.frombuffer(b"".join([r.ljust(n, b"\0") for r in part]), np.uint8).reshape(-1, n)
                ends = np.fromiter(map(len, part), np.int64, len(part))
                symbols = np.where(np.arange(n) < ends[:, None], self.inner[raw], -1)
                row = np.arange(len(part))
                symbols[row, ends - 1] = self.last[raw[row, ends - 1]]
                merged = merge_many(np.ascontiguousarray(symbols.T), self.pairs).T
                kept = merged >= 0
                ids, upto = merged[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
                start = 0
                for r, end in zip(part, upto):
                    self[r.decode()] = ids[start:end]
                    start = end

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; strings of special tokens get their own ids, a null text has none."""
        parts = [[p if p in self.special else self.words(p)
                  for p in (self.split_special(t) if "<|" in t else (t,))] if t else [] for t in texts]
        if len(self) > KNOWN_WORDS:
            self.clear()
        new: set[str] = set()
        for part in chain.from_iterable(parts):
            if type(part) is list:
                new.update(part)
        self.learn([w for w in new if w not in self])
        return [np.frombuffer(b"".join([np.int32(self.special[p]).tobytes() if type(p) is str else
                                        b"".join(map(self.__getitem__, p)) for p in text]), np.int32) for text in parts]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_batch([text])[0].tolist()

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """The tokens, special ones included, joined by spaces; the file names no decoder to undo word ends."""
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), self.tokens.take(ids.flatten())), " ")


@lru_cache(maxsize=1)
def coder_of(definition: str) -> WordBpe:
    """The coder for a tokenizer file's text; tasks that run in the same Python process share it and its words."""
    return WordBpe(definition)


def encode_texts(definition: str, texts: pa.Array) -> pa.ListArray:
    """The ids of every text of an Arrow column."""
    ids = [x for at in range(0, len(texts), TEXTS_AT_ONCE)
           for x in coder_of(definition).encode_batch(texts.slice(at, TEXTS_AT_ONCE).to_pylist())]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encoder(spark: SparkSession, tokenizer_file: str) -> tuple:
    """Column functions (encode, decode, both) for a tokenizer file: text to ids, ids to text, and text to both as a struct.

    Where ids and decoded text are needed, ``both`` encodes once; Spark would repeat ``encode`` inside ``decode``.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())   # a fixed file of a few MB

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(definition.value, texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return coder_of(definition.value).decode_batch(ids)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(definition.value, texts)
        return pa.StructArray.from_arrays([ids, coder_of(definition.value).decode_batch(ids)], ["ids", "decoded"])

    return encode, decode, both


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded) per input row: the token ids of the whole text and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows keep a
    row each; other columns are not returned; an empty table gives an empty result.
    """
    both = encoder(docs.sparkSession, tokenizer_file)[2]
    return docs.select(F.col(id_col), both(F.col(text_col)).alias("_coded")).select(id_col, "_coded.ids", "_coded.decoded")


def digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and decoded text by their number and SHA-256 digests."""
    def sha(c: Column) -> Column:
        return F.sha2(c, 256)
    return encoded.select(*[c for c in encoded.columns if c not in ("ids", "decoded")],
                          F.size("ids").cast("long").alias("n_tokens"),
                          sha(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          sha(F.col("decoded")).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the encoding of every document of the folder's documents table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return digests(encode_documents(docs, os.path.join(folder, "word_bpe_49k.json")))
