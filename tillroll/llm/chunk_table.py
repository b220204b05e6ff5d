"""Token ids of each distinct chunk of text, encoded once and joined by position.

Where a tokenizer never merges across certain places, a text may be cut there
and its ids are those of its chunks in order. Most chunks are words seen
before, so a table from chunk to packed ids saves nearly all encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate, chain, compress, count
from operator import not_
from typing import AnyStr

#: Characters of distinct chunks a table holds before it starts afresh.
MAX_CHARS = 7_000_000


class ChunkTable:
    """``encode`` turns a list of chunks into their ids as little-endian 32-bit bytes."""

    def __init__(self, encode: Callable[[list[AnyStr]], Iterable[bytes]], max_chars: int = MAX_CHARS) -> None:
        self.encode, self.max_chars = encode, max_chars
        self.known: dict[AnyStr, bytes] = {}
        self.chars = 0

    def join(self, documents: list[list[AnyStr]]) -> list[bytes]:
        """The packed ids of each document, given as its chunks in order."""
        if self.chars > self.max_chars:
            self.known.clear()
            self.chars = 0
        every = list(chain.from_iterable(documents))
        found = list(map(self.known.get, every))
        # A chunk without ids looks like a new one, which is rare and does no harm.
        places = list(compress(count(), map(not_, found)))
        new = list({every[i] for i in places})
        self.known.update(zip(new, self.encode(new), strict=True))
        self.chars += sum(map(len, new))
        for i in places:
            found[i] = self.known[every[i]]
        ends = list(accumulate(map(len, documents)))
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]
