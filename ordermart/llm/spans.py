"""Find and hash the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: The ASCII space and the controls 0x09 to 0x0D part words.
BLANK = np.zeros(256, bool)
BLANK[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

#: UTF-8 bytes of text that are worked on together, unless one text is longer.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of some texts: byte ranges in ``data``, 64-bit hashes and the text each belongs to."""

    def __init__(self, texts: list[bytes], blank: np.ndarray = BLANK):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank[raw])).view(np.int8)))
        self.starts, self.ends = edges[0::2], edges[1::2]
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = np.searchsorted(self.starts, offsets)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = self._hashes(raw)

    def _hashes(self, raw: np.ndarray) -> np.ndarray:
        """A word's polynomial over its bytes, taken from running sums."""
        global _powers, _inverses
        if len(_powers) < len(raw):
            n = 1 << int(len(raw)).bit_length()
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            _powers, _inverses = (np.full(n, b, np.uint64) for b in (_BASE, inverse))
            _powers[0] = _inverses[0] = 1
            _powers, _inverses = np.cumprod(_powers), np.cumprod(_inverses)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * _powers[: len(raw)], dtype=np.uint64)))
        return mix((sums[self.ends] - sums[self.starts]) * _inverses[self.starts])

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and which of them lie within one text."""
        count = max(len(self.hashes) - n + 1, 0)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = total * _BASE + self.hashes[i : i + count]
        return mix(total), self.texts[:count] == self.texts[n - 1 : n - 1 + count]


def chunks(texts: Iterable[str | None], encode=None) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, encoded texts) in portions of about ``CHUNK_BYTES``."""
    encode = encode or (lambda t: t.encode("utf-8", "surrogatepass"))
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(encode(text) if text else b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
