"""A compact n-gram trie with Elias-Fano pointers and quantised probabilities, kept in memory-mapped files."""

from __future__ import annotations

import os

import numpy as np

# Codes for probabilities: 0 is "not there", the others are even steps of the logarithm down to 10**-LOWEST.
STEPS = 65_534
LOWEST = 14.0
WORDS_AT_ONCE = 100_000


def quantise(p: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities in (0, 1]."""
    return (1 + np.clip(np.rint(-np.log10(p) * (STEPS / LOWEST)), 0, STEPS)).astype(np.uint16)


def dequantise(codes: np.ndarray) -> np.ndarray:
    """Probabilities of codes, 0 where nothing was found."""
    return np.where(codes > 0, 10.0 ** (-(codes.astype(np.float64) - 1) * (LOWEST / STEPS)), 0.0)


class EliasFano:
    """A rising sequence of n numbers up to u in about 2 + log2(u / n) bits each.

    The low bits of each number are stored as they are.  The high bits are written in
    unary into one bit string, where the i-th one stands at position high + i.
    """

    def __init__(self, folder: str, name: str, values: np.ndarray | None = None):
        self.path = os.path.join(folder, name)
        if values is not None:
            top = int(values[-1]) if len(values) else 0
            low = max(0, (top // max(1, len(values))).bit_length() - 1)
            high = (values >> low).astype(np.int64) + np.arange(len(values))
            bits = np.zeros((int(high[-1]) // 64 + 1 if len(values) else 1) * 64, np.uint8)
            bits[high] = 1
            bits = bits.reshape(-1, 64)
            before = np.concatenate([[0], np.cumsum(bits.sum(axis=1, dtype=np.int64))])
            kept = (values & ((1 << low) - 1)).astype(np.uint64)
            np.save(f"{self.path}-low.npy", np.packbits((kept[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)))
            np.save(f"{self.path}-high.npy", np.packbits(bits, axis=1))
            np.save(f"{self.path}-rank.npy", before)
            self.low_bits = low
        self.low, self.high, self.rank = (np.load(f"{self.path}-{part}.npy", mmap_mode="r")
                                          for part in ("low", "high", "rank"))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions i."""
        out = np.empty(len(i), np.int64)
        for at in range(0, len(i), WORDS_AT_ONCE):
            part = i[at:at + WORDS_AT_ONCE].astype(np.int64)
            word = np.searchsorted(self.rank, part, side="right") - 1
            ones = np.cumsum(np.unpackbits(self.high[word], axis=1), axis=1, dtype=np.int8)
            position = word * 64 + np.argmax(ones == (part - self.rank[word] + 1)[:, None], axis=1)
            value = (position - part) << self.low_bits
            for bit in range(self.low_bits):
                place = part * self.low_bits + bit
                value |= ((self.low[place >> 3] >> (7 - (place & 7))) & 1).astype(np.int64) << bit
            out[at:at + WORDS_AT_ONCE] = value
        return out


class NgramTrie:
    """Maps n-grams to codes.

    Level k holds the k-th words of all distinct k-grams, grouped by their context and
    sorted within it, and pointers to where each node's successors begin on the next
    level.  Words are numbered within the trie.
    """

    def __init__(self, folder: str, ngrams: np.ndarray, codes: np.ndarray):
        """``ngrams``: distinct rows of word hashes, sorted by column; ``codes``: one per row."""
        n, self.order = ngrams.shape
        self.words = self._store(folder, "words", np.unique(ngrams))
        self.codes = self._store(folder, "codes", codes)
        self.levels, self.pointers = [], []
        starts = np.zeros(1, np.int64)   # rows where the nodes of the level above begin
        for k in range(self.order):
            new = np.ones(n, bool)
            new[1:] = (ngrams[1:, :k + 1] != ngrams[:-1, :k + 1]).any(axis=1)
            nodes = np.flatnonzero(new)
            self.levels.append(self._store(folder, f"level{k}", np.searchsorted(self.words, ngrams[nodes, k]).astype(np.uint32)))
            ends = np.append(np.searchsorted(nodes, starts), len(nodes))
            self.pointers.append(EliasFano(folder, f"pointers{k}", ends))
            starts = nodes

    @staticmethod
    def _store(folder: str, name: str, values: np.ndarray) -> np.ndarray:
        path = os.path.join(folder, f"{name}.npy")
        np.save(path, values)
        return np.load(path, mmap_mode="r")

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        """Codes of the rows, 0 for n-grams that are not there."""
        node = np.zeros(len(ngrams), np.int64)
        found = np.full(len(ngrams), len(self.codes) > 0)
        for k in range(self.order):
            word = np.searchsorted(self.words, ngrams[:, k])
            word = np.minimum(word, len(self.words) - 1)
            found &= self.words[word] == ngrams[:, k]
            parents, back = np.unique(node, return_inverse=True)
            low, end = self.pointers[k][parents][back], self.pointers[k][parents + 1][back]
            high = end.copy()
            level = self.levels[k]
            while (low < high).any():   # binary search among the context's successors
                middle = (low + high) >> 1
                less = (low < high) & (level[np.minimum(middle, len(level) - 1)] < word)
                high = np.where(less | (low >= high), high, middle)
                low = np.where(less, middle + 1, low)
            node = np.minimum(low, len(level) - 1)
            found &= (low < end) & (level[node] == word)
            node = np.where(found, node, 0)
        return np.where(found, self.codes[node], 0).astype(np.uint16)
