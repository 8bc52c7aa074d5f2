"""Static range asymmetric numeral systems over many lanes, vectorised in numpy.

One table of frequencies is shared by all blocks.  Inside a block the ids are
dealt over lanes that are coded side by side: id i belongs to lane i modulo the
number of lanes.  Each block keeps the lanes' states, from which it can be
decoded on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies add up to 2 to this power.
PRECISION = 20
LANES = 4096
#: Lane states stay between 2^31 and 2^63, and move 32 bits at a time.
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_P = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


@dataclass
class FrequencyTable:
    """Scaled frequency and start of each id, and the id at each scaled position."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts by id so that every id that occurs keeps a frequency of at least 1."""
        used = counts > 0
        room = (1 << PRECISION) - int(used.sum())
        if room < 0:
            raise ValueError("more distinct ids than the table can hold")
        frequency = np.zeros(len(counts), np.int64)
        if used.any():
            share = counts[used].astype(float) / float(counts.sum())
            frequency[used] = 1 + np.floor(room * share * (1 - 1e-12)).astype(np.int64)
            frequency[counts.argmax()] += (1 << PRECISION) - frequency.sum()
        return cls.from_frequencies(frequency)

    @classmethod
    def from_frequencies(cls, frequency: np.ndarray) -> FrequencyTable:
        return cls(frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64),
                   np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """Code a block of ids: the lanes' states to start decoding from, and the coded words."""
    frequency, start = table.frequency[ids], table.start[ids]
    states = np.full(min(LANES, len(ids)), _LOWEST)
    words = []
    for at in reversed(range(0, len(ids), LANES)):
        f, s = frequency[at:at + LANES], start[at:at + LANES]
        x = states[:len(f)]
        full = x >= f << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        q = x // f
        states[:len(f)] = (q << _P) + (x - q * f) + s
    coded = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return states.astype("<u8").tobytes(), coded.astype("<u4").tobytes()


def decode(states: bytes, words: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The ``count`` ids of a block as unsigned 32-bit numbers."""
    lanes = np.frombuffer(states, "<u8").astype(np.uint64)
    coded = np.frombuffer(words, "<u4").astype(np.uint64)
    ids = np.empty(count, np.uint32)
    used = 0
    for at in range(0, count, LANES):
        x = lanes[:min(LANES, count - at)]
        place = x & _MASK
        symbol = table.symbol[place]
        x = table.frequency[symbol] * (x >> _P) + place - table.start[symbol]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = x[low] << _WORD | coded[used:used + len(low)]
        used += len(low)
        lanes[:len(x)] = x
        ids[at:at + LANES] = symbol
    return ids
