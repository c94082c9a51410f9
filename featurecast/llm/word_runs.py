"""Token ids of whole texts from the ids of their runs between white space.

Runs repeat far more than texts do. Vocabularies that drop white space and
never join across it give a text the ids of its runs in order, so a worker
needs to encode each new run once. Runs are looked up for many texts at a
time, and only the new ones go to the encoder, together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: ASCII white space, at which ``bytes.split`` cuts.
SPACE = re.compile(rb"[ \t-\r]")


class RunIds:
    """Ids of texts as bytes, remembering up to ``limit`` runs of at most ``longest`` bytes."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 600_000, longest: int = 64,
                 piece: int = 2_000_000):
        self.encode, self.limit, self.longest, self.piece = encode, limit, longest, piece
        self.known: dict[bytes, bytes] = {}

    def pieces(self, data: bytes) -> Iterator[list[bytes]]:
        """The text's runs, for about ``piece`` bytes at a time."""
        start = 0
        while start < len(data):
            found = SPACE.search(data, start + self.piece)
            end = found.start() if found else len(data)
            yield data[start:end].split()
            start = end

    def _together(self, runs: list[list[bytes]]) -> list[bytes]:
        new = list(set().union(*runs).difference(self.known))
        ids = dict(zip(new, self.encode(new)))
        if len(self.known) + len(new) > self.limit:
            self.known = {r: self.known[r] for r in set().union(*runs).intersection(self.known)}
        self.known |= ids
        out = [b"".join(map(self.known.__getitem__, own)) for own in runs]
        for run in new:
            if len(run) > self.longest:
                del self.known[run]
        return out

    def texts(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; null counts as empty."""
        held, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8")
            if len(data) > self.piece:
                yield from self._together(held)
                held, size = [], 0
                yield b"".join(self._together([runs])[0] for runs in self.pieces(data))
                continue
            held.append(data.split())
            size += len(data)
            if size > self.piece:
                yield from self._together(held)
                held, size = [], 0
        yield from self._together(held)
