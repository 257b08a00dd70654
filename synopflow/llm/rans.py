"""Static range asymmetric numeral system over interleaved lanes of integers.

A block's integers are dealt out over lanes, each with a coder state of its own, so
one numpy step codes a value in every lane. All blocks of a file share one table of
frequencies. A block keeps the states and the read position at regular steps, its
checkpoints, so its parts can be decoded apart.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63) between steps
WORD = np.uint64(32)
MAX_LANES = 1024
CHECKPOINT_STEPS = 256
MIN_SCALE_BITS = 16


@dataclass
class Table:
    """Frequencies that sum to ``2 ** scale_bits``, for the values that occur."""

    values: np.ndarray
    frequencies: np.ndarray
    scale_bits: int

    @classmethod
    def of(cls, integers: np.ndarray) -> Table:
        """The table of a non-empty array; every value that occurs has a frequency of 1 or more."""
        values, counts = np.unique(integers, return_counts=True)
        bits = max(MIN_SCALE_BITS, len(values).bit_length() + 2)
        total = 1 << bits
        frequencies = np.maximum(1, counts * total // counts.sum())
        # What rounding left over or took too much is settled with the most frequent values.
        order = np.argsort(-frequencies, kind="stable")
        excess = int(frequencies.sum()) - total
        while excess > 0:
            take = np.minimum(frequencies[order] // 2, excess)
            take = np.diff(np.minimum(np.cumsum(take), excess), prepend=0)
            frequencies[order] -= take
            excess -= int(take.sum())
        frequencies[order[0]] -= excess
        return cls(values, frequencies, bits)

    def __post_init__(self):
        self.starts = (np.cumsum(self.frequencies) - self.frequencies).astype(np.uint64)
        self.frequencies = self.frequencies.astype(np.uint64)


def encode(integers: np.ndarray, table: Table) -> tuple[dict, bytes]:
    """A block's description and its bytes: checkpoints' states, then 32-bit words."""
    n = len(integers)
    lanes = int(np.clip(n // 256, 1, MAX_LANES))
    steps = -(-n // lanes)
    symbols = np.searchsorted(table.values, integers)
    bits, limit = np.uint64(table.scale_bits), LOW >> np.uint64(table.scale_bits) << WORD
    state = np.full(lanes, LOW)
    words: list[np.ndarray] = []
    checkpoints: list[tuple[int, int, np.ndarray]] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        symbol = symbols[step * lanes:(step + 1) * lanes]
        frequency = table.frequencies[symbol]
        x = state[:len(symbol)]  # the last step may not fill all lanes
        full = x >= limit * frequency
        if full.any():
            words.append(x[full].astype("<u4"))
            written += len(words[-1])
            x = np.where(full, x >> WORD, x)
        quotient = x // frequency
        state[:len(symbol)] = (quotient << bits) + (x - quotient * frequency) + table.starts[symbol]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((step, written, state.copy()))
    checkpoints.reverse()
    body = b"".join(s.astype("<u8").tobytes() for _, _, s in checkpoints) + b"".join(w.tobytes() for w in reversed(words))
    block = {"n": n, "lanes": lanes, "bytes": len(body), "crc32": zlib.crc32(body),
             "checkpoints": [[step, written - at] for step, at, _ in checkpoints]}
    return block, body


def decode(block: dict, body: bytes, table: Table, part: int | None = None) -> np.ndarray:
    """The integers of a block, or of the part that begins at one of its checkpoints."""
    if zlib.crc32(body) != block["crc32"]:
        raise ValueError("a block's checksum differs")
    n, lanes, checkpoints = block["n"], block["lanes"], block["checkpoints"]
    steps = -(-n // lanes)
    part, last = (0, steps) if part is None else (part, min(steps, (part + 1) * CHECKPOINT_STEPS))
    first, at = checkpoints[part]
    state = np.frombuffer(body, "<u8", lanes, part * lanes * 8).copy()
    words = np.frombuffer(body, "<u4", offset=len(checkpoints) * lanes * 8).astype(np.uint64)
    bits, mask = np.uint64(table.scale_bits), np.uint64((1 << table.scale_bits) - 1)
    by_slot = np.repeat(np.arange(len(table.values), dtype=np.uint32), table.frequencies.astype(np.int64))
    found = np.empty((last - first) * lanes, np.uint32)
    end = 0
    for step in range(first, last):
        x = state[:min(lanes, n - step * lanes)]
        slot = x & mask
        symbol = by_slot[slot]
        found[end:end + len(x)] = symbol
        end += len(x)
        x = table.frequencies[symbol] * (x >> bits) + slot - table.starts[symbol]
        low = x < LOW
        count = np.count_nonzero(low)
        if count:
            x[low] = (x[low] << WORD) | words[at:at + count]
            at += count
        state[:len(x)] = x
    return table.values[found[:end]]
