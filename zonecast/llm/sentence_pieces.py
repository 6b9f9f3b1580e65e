"""Exact merge-type subword encoding by backtracking, and decoding, for sentencepiece BPE models.

Merging pairs from the best score down gives one result per text.  A sequence of pieces is
that result exactly if merging any two neighbours on their own gives these two pieces
again.  So the encoder never merges a whole text: it takes the longest piece at each
position, checks it against the piece before, and falls back to shorter pieces or to
earlier positions.  Positions from which no sequence fits are marked in a bitfield, so
each is tried once and a text takes time in proportion to its length.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table
from zonecast.session import ship_package

SPACE = "▁"         # stands for a space in pieces
NUMERALS = r"\d_²³¹¼-¾"   # word characters that stand beside punctuation
KNOWN_WORDS = 500_000    # words whose ids a task remembers before it starts over
KNOWN_PAIRS = 5_000_000  # checked pairs of neighbours, likewise
TEXTS_AT_ONCE = 2_000
NO_PIECE = float("-inf")

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCoder(dict):
    """Encoder and decoder for the bytes of a sentencepiece model of type BPE with byte pieces.

    As a dictionary it maps words to their ids, kept as the bytes of an int32 array.
    A character that is no piece has the number of pieces plus its code point as its id
    until the end, when its bytes take its place.
    """

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_proto=model)
        self.n_pieces = size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("the model has no piece for each byte")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.ids = {self.pieces[i]: i for i in range(size)
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.normalize = library.normalize
        self.adds_space = self.normalize("a").startswith(SPACE)
        self.content = [b""] * size
        self.content[library.unk_id()] = " ⁇ ".encode()
        self.lengths = np.ones(size + 1, np.int64)   # the last entry stands for all single characters
        self.shorter = np.full(size + 1, -1, np.int64)
        self.characters = np.arange(size, size + 0x110000)   # the id of each single character
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.content[i] = piece.replace(SPACE, " ").encode()
            self.lengths[i] = len(piece)
            self.shorter[i] = next((self.piece_id(piece[:n]) for n in range(len(piece) - 1, 0, -1)
                                    if n == 1 or piece[:n] in self.ids), -1)
            if len(piece) > 1:
                self.matcher.add_word(piece, i)
            else:
                self.characters[ord(piece)] = i
        self.matcher.make_automaton()
        for byte, i in byte_ids.items():
            self.content[i] = bytes([byte])
        self.contents = pa.array(self.content, pa.binary())
        # no merge joins characters that are neighbours in no piece, so texts can be cut between them
        neighbours = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.neighbours = np.array(sorted((ord(a) << 32) + ord(b) for a, b in neighbours) + [1 << 62])
        letter = re.compile(rf"[^\W{NUMERALS}]").match
        if any(b == SPACE != a for a, b in neighbours):
            words = "(?s:.+)"
        elif any(bool(letter(a)) != bool(letter(b)) for a, b in neighbours if a != SPACE):
            words = f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        else:
            words = rf"{SPACE}*[^\W{NUMERALS}]+|{SPACE}*(?:[^\w{SPACE}]|[{NUMERALS}])+|{SPACE}+"
        self.words = re.compile(words).findall
        self.forget_pairs()

    def piece_id(self, piece: str) -> int:
        return self.ids[piece] if piece in self.ids else self.n_pieces + ord(piece)

    def piece_text(self, i: int) -> str:
        return self.pieces[i] if i < self.n_pieces else chr(i - self.n_pieces)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored pair of neighbours, the leftmost of equals, until no pair makes a piece."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NO_PIECE:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NO_PIECE)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NO_PIECE)
        return parts

    def forget_pairs(self) -> None:
        self.codes, self.fits = np.array([1 << 62]), np.array([False])   # checked pairs, sorted
        self.new_pairs: dict[int, bool] = {}

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pairs of pieces stay as they are when their characters are merged again; -1 stands for no left piece."""
        base = self.n_pieces + 0x110000
        code = (left + 1) * base + right
        at = np.searchsorted(self.codes, code)
        found = self.fits[at]
        missing = np.flatnonzero(self.codes[at] != code)
        if len(missing):
            codes, place = np.unique(code[missing], return_inverse=True)
            known = []
            for c in codes.tolist():
                fits = self.new_pairs.get(c)
                if fits is None:
                    pair = [self.piece_text(i) for i in (c // base - 1, c % base) if i >= 0]
                    fits = self.new_pairs[c] = self.merge("".join(pair)) == pair
                known.append(fits)
            found[missing] = np.array(known)[place]
        return found

    def keep_pairs(self) -> None:
        """Sort the newly checked pairs in with the others."""
        if len(self.codes) > KNOWN_PAIRS:
            self.forget_pairs()
        codes = np.append(self.codes, np.fromiter(self.new_pairs.keys(), np.int64, len(self.new_pairs)))
        fits = np.append(self.fits, np.fromiter(self.new_pairs.values(), bool, len(self.new_pairs)))
        order = np.argsort(codes, kind="stable")
        self.codes, self.fits = codes[order], fits[order]
        self.new_pairs = {}

    def split(self, text: str, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id of the piece that starts at each character of a text, or -1; stretches are split side by side."""
        n = len(text)
        chosen = np.full(n + 1, -1, np.int64)
        before = np.full(n + 1, -1, np.int64)   # where the piece that ends at a position starts
        failed = np.zeros(n // 8 + 1, np.uint8)
        longest = np.append(self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)], -1)
        matches = np.fromiter(chain.from_iterable(self.matcher.iter(text)), np.int64).reshape(-1, 2)
        longest[matches[:, 0] - self.lengths[matches[:, 1]] + 1] = matches[:, 1]   # the last and longest match stays
        at, last, until = begins.copy(), np.full(len(begins), -1), ends
        piece = longest[at]
        while len(at):
            end = at + self.lengths[np.minimum(piece, self.n_pieces)]
            good = (failed[end >> 3] >> (end & 7).astype(np.uint8) & 1) == 0
            good[good] = self.fit(last[good], piece[good])
            chosen[at[good]], before[end[good]] = piece[good], at[good]
            last = np.where(good, piece, last)
            at = np.where(good, end, at)
            piece = np.where(good, longest[at], self.shorter[np.minimum(piece, self.n_pieces)])
            stuck = np.flatnonzero(piece < 0)
            stuck = stuck[~good[stuck]]
            if len(stuck):   # nothing fits from here after the piece before, so that piece is wrong
                here = at[stuck]
                np.bitwise_or.at(failed, here >> 3, (1 << (here & 7)).astype(np.uint8))
                at[stuck] = back = before[here]
                piece[stuck] = chosen[back]
                chosen[back] = -1
                first = back == begins[stuck]
                last[stuck] = np.where(first, -1, chosen[before[back]])
            left = at < until
            at, piece, last, until, begins = at[left], piece[left], last[left], until[left], begins[left]
        return chosen[:-1]

    def learn(self, words: list[str]) -> None:
        """Work out the ids of new words."""
        text = "\0".join(words) + "\0"
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        word_ends = np.cumsum([len(w) + 1 for w in words]) - 1
        pairs = (chars[:-1] << 32) + chars[1:]
        cut = np.append(True, self.neighbours[np.searchsorted(self.neighbours, pairs)] != pairs)
        cut[word_ends] = cut[word_ends[:-1] + 1] = True
        begins = np.flatnonzero(cut)
        ends = np.append(begins[1:], len(text))
        inside = ~np.isin(begins, word_ends)
        chosen = self.split(text, begins[inside], ends[inside])
        self.keep_pairs()
        start = np.flatnonzero(chosen >= 0)
        ids = chosen[start]
        single = ids >= self.n_pieces
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        count = np.where(single, width[start], 1)
        place = np.repeat(np.cumsum(width)[start] - width[start] - np.cumsum(count) + count, count) + np.arange(count.sum())
        ids = np.where(np.repeat(single, count), self.byte_ids[np.frombuffer(text.encode(), np.uint8)[place]],
                       np.repeat(ids, count)).astype(np.int32).tobytes()
        upto = 4 * np.append(0, np.cumsum(count))[np.searchsorted(start, word_ends)]
        begin = 0
        for word, end in zip(words, upto.tolist()):
            self[word] = ids[begin:end]
            begin = end

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; a null text has none."""
        parts = [self.words(self.normalize(t)) if t else [] for t in texts]
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = {w for part in parts for w in part if w not in self}
        if new:
            self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.__getitem__, part)), np.int32) for part in parts]

    def decode_batch(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; each byte that is not part of a character becomes a replacement character."""
        flat = ids.flatten()
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), self.contents.take(flat)), b"")
        texts = [raw.decode("utf-8", "each_byte") for raw in joined.to_pylist()]
        if not self.adds_space:
            return texts
        flat = flat.to_numpy()
        for i, (start, end) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
            first = next((piece for piece in flat[start:end] if self.content[piece]), None)   # control pieces have no text
            if first is not None and self.pieces[first].startswith(SPACE):
                texts[i] = texts[i][1:]
        return texts


@lru_cache(maxsize=1)
def coder_of(model: bytes) -> PieceCoder:
    """The coder for a model's bytes; tasks that run in the same Python process share it and what it has learned."""
    return PieceCoder(model)


def encode_texts(model: bytes, texts: pa.Array) -> pa.ListArray:
    """The ids of every text of an Arrow column."""
    ids = [x for at in range(0, len(texts), TEXTS_AT_ONCE)
           for x in coder_of(model).encode_batch(texts.slice(at, TEXTS_AT_ONCE).to_pylist())]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def decode_ids(model: bytes, ids: pa.Array) -> pa.StringArray:
    """The text of every list of ids of an Arrow column."""
    return pa.array([text for at in range(0, len(ids), TEXTS_AT_ONCE)
                     for text in coder_of(model).decode_batch(ids.slice(at, TEXTS_AT_ONCE))], pa.string())


def encoder(spark: SparkSession, model_file: str) -> tuple:
    """Column functions (encode, decode, both) for a model file: text to ids, ids to text, and text to both as a struct.

    Where a query needs ids and decoded text, ``both`` encodes once; Spark would repeat
    ``encode`` inside ``decode``.
    """
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())   # a fixed file of under a MB

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(model.value, texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(model.value, ids)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model.value, texts)
        return pa.StructArray.from_arrays([ids, decode_ids(model.value, ids)], ["ids", "decoded"])

    return encode, decode, both


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded) per input row: the piece ids of the whole text and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.  Characters that the
    model lacks become their bytes.  Repeated rows keep a row each; other columns are not
    returned; an empty table gives an empty result.
    """
    both = encoder(docs.sparkSession, model_file)[2]
    return docs.select(F.col(id_col), both(F.col(text_col)).alias("_coded")).select(id_col, "_coded.ids", "_coded.decoded")


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text for every document of the folder's documents table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(folder, "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
