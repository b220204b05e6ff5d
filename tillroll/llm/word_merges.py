"""Byte-pair encoding of many short words at once, on whole arrays.

A tokenizer library spends most of its time on each word's bookkeeping. Rare
words are most of what is left to encode once frequent ones are in a table, so
here a batch of them is merged together: each round joins the pair of lowest
rank in every word that still has one.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max

#: Byte-level models write each byte as a character: itself where it shows, else the next one from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [byte for byte in range(256) if byte not in SHOWN]
CHARACTERS = {byte: chr(byte) for byte in SHOWN} | {byte: chr(256 + i) for i, byte in enumerate(HIDDEN)}


class WordMerges:
    """Merge rules of a byte-level BPE model with word ends, given in its JSON form."""

    def __init__(self, model: dict) -> None:
        ids, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.inner, self.last = (np.array([ids[CHARACTERS[byte] + tail] for byte in range(256)], np.int32) for tail in ("", end))
        # Ranks of every two bytes, within a word and at its end.
        self.pairs = np.stack([self._ranks(np.repeat(self.inner, 256), np.tile(after, 256)) for after in (self.inner, self.last)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each word; none may be empty."""
        letters = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes) - 1
        ids = self.inner[letters]
        ids[ends] = self.last[letters[ends]]
        found = np.full(len(letters), -1, np.int32)
        place, word = np.arange(len(letters), dtype=np.int32), np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        # The rank of each symbol with the next one of its word.
        two = letters.astype(np.int32) << 8 | np.append(letters[1:], 0)
        rank = self.pairs[0][two]
        before = ends[sizes > 1] - 1
        rank[before], rank[ends] = self.pairs[1][two[before]], NONE
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = best == NONE
            found[place[finished]] = ids[finished]
            ids, place, word, rank, best = (x[~finished] for x in (ids, place, word, rank, best))
            hits = np.flatnonzero(rank == best)
            # The first of equal pairs in a word; the others follow in later rounds.
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])[: len(hits)]]
            ids[hits] = self.merged[rank[hits]]
            kept = np.ones(len(ids), bool)
            kept[hits + 1] = False
            hits -= np.arange(len(hits))
            ids, place, word, rank = (x[kept] for x in (ids, place, word, rank))
            for left in (hits - 1, hits):
                left = left[(left >= 0) & (left + 1 < len(ids))]
                rank[left] = np.where(word[left] == word[left + 1], self._ranks(ids[left], ids[left + 1]), NONE)
            rank[-1:] = NONE
        tokens = np.add.reduceat(found >= 0, np.append(0, ends[:-1] + 1))
        packed, stops = found[found >= 0].astype("<u4").tobytes(), (np.cumsum(tokens) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]
