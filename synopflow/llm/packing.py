"""Packing token ids into fixed windows by non-negative least squares.

Texts are cut into whole windows and a remainder. For a bounded block of
remainders at a time, combinations of two or three lengths that fill a window
exactly are enumerated, the number of times to use each is solved against the
histogram of lengths, and what rounding leaves over is packed greedily, cut
where a window is full. Tasks work alone, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.llm.token_ids import encoder

END_ID = 1
WINDOW = 2048
# Ids held by a task before it packs them: 2 bytes each for vocabularies up to 65,536.
BLOCK_IDS = 8_000_000
# Triples take their lengths from this many of the most frequent ones.
TRIPLE_LENGTHS = 48
SOLVER_STEPS = 200
SEQUENCES_PER_TASK = 1 << 33


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of present lengths that sum to ``window``, one per row; pairs have a zero."""
    present = np.flatnonzero(histogram)
    low = present[present * 2 <= window]
    pairs = low[histogram[window - low] > 0]
    found = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1)]
    common = present[np.argsort(-histogram[present], kind="stable")[:TRIPLE_LENGTHS]]
    a, b = np.meshgrid(common, common, indexing="ij")
    c = window - a - b
    fits = (a <= b) & (c >= b) & (histogram[np.clip(c, 0, window)] > 0)
    found.append(np.stack([a[fits], b[fits], c[fits]], 1))
    return np.concatenate(found)


def solve_repeats(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used nearest to the histogram in least squares.

    Accelerated projected gradient descent. The counts are then rounded and cut
    back, in order, so that no length is used more often than it occurs.
    """
    target = histogram.astype(float)
    target[0] = 0
    used = combos > 0
    share = np.bincount(combos[used], minlength=len(histogram))
    step = 1 / (3 * max(1, share.max()))
    x = momentum = np.zeros(len(combos))
    for k in range(SOLVER_STEPS):
        amount = np.bincount(combos.ravel(), (momentum[:, None] * used).ravel(), len(histogram))
        gradient = ((amount - target)[combos] * used).sum(1)
        following = np.maximum(0, momentum - step * gradient)
        momentum = following + k / (k + 3) * (following - x)
        x = following
    repeats = np.rint(x).astype(int)
    left = histogram.copy()
    for k in np.flatnonzero(repeats):
        lengths, times = np.unique(combos[k][combos[k] > 0], return_counts=True)
        repeats[k] = min(repeats[k], (left[lengths] // times).min())
        left[lengths] -= repeats[k] * times
    return repeats


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Places for pieces of these lengths (1 to ``window`` - 1), and the ids left over.

    Returns rows (piece, start in the piece, length, sequence, offset) and how many
    ids the last sequence holds; every other sequence is full. A piece may be cut
    in two where a sequence is full.
    """
    histogram = np.bincount(lengths, minlength=window + 1)
    combos = combinations(histogram, window)
    repeats = solve_repeats(combos, histogram) if len(combos) else np.zeros(0, int)
    by_length = np.argsort(lengths, kind="stable")
    next_piece = np.concatenate([[0], np.cumsum(histogram)])[:-1]
    places, sequences = [], 0
    for combo, n in zip(combos[repeats > 0], repeats[repeats > 0]):
        offset = 0
        for length in combo[combo > 0]:
            pieces = by_length[next_piece[length]:next_piece[length] + n]
            next_piece[length] += n
            places.append(np.stack([pieces, np.zeros(n, int), np.full(n, length), sequences + np.arange(n), np.full(n, offset)], 1))
            offset += length
        sequences += n
    taken = np.zeros(len(lengths), bool)
    if places:
        taken[np.concatenate([p[:, 0] for p in places])] = True
    rest = by_length[~taken[by_length]][::-1]
    ends = np.cumsum(lengths[rest])
    starts, total = ends - lengths[rest], int(ends[-1]) if len(rest) else 0
    cut = starts // window != (ends - 1) // window
    first = np.where(cut, window - starts % window, lengths[rest])
    places.append(np.stack([rest, np.zeros(len(rest), int), first, sequences + starts // window, starts % window], 1))
    places.append(np.stack([rest, first, lengths[rest] - first, sequences + ends // window, np.zeros(len(rest), int)], 1)[cut])
    return np.concatenate(places).astype(np.int64), total % window


class _Packer:
    """Packs the ids of one task's texts, a block at a time."""

    def __init__(self, window: int, first_sequence: int, emit_ids: bool):
        self.window, self.sequence, self.emit_ids = window, first_sequence, emit_ids
        self.pieces: list[tuple] = []  # (id, start, ids, ids of the whole text)
        self.full: list[tuple] = []
        self.held = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        self.full += [(doc_id, k, ids[k:k + self.window], len(ids)) for k in range(0, whole, self.window)]
        if whole < len(ids):
            self.pieces.append((doc_id, whole, ids[whole:], len(ids)))
        self.held += len(ids)

    def _row(self, piece: tuple, start: int, length: int, sequence: int, offset: int) -> tuple:
        doc_id, begins, ids, total = piece
        ids = ids[start:start + length].astype("<u4").tobytes()
        row = (doc_id, begins + start, length, zlib.crc32(ids), total, self.sequence + sequence, offset)
        return (*row, ids) if self.emit_ids else row

    def flush(self, last: bool) -> Iterator[tuple]:
        for k, piece in enumerate(self.full):
            yield self._row(piece, 0, self.window, k, 0)
        self.sequence += len(self.full)
        self.full, self.held = [], 0
        if not self.pieces:
            return
        places, over = pack(np.array([len(p[2]) for p in self.pieces]), self.window)
        final = int(places[:, 3].max()) if over else -1
        kept = []
        for k, start, length, sequence, offset in places.tolist():
            if sequence != final:
                yield self._row(self.pieces[k], start, length, sequence, offset)
            else:
                doc_id, begins, ids, total = self.pieces[k]
                kept.append((offset, (doc_id, begins + start, ids[start:start + length], total)))
        self.sequence += int(places[:, 3].max()) + (not over)
        self.pieces = [piece for _, piece in sorted(kept, key=lambda x: x[0])]
        self.held = over
        if last and over:
            yield from self._tail(over)

    def _tail(self, over: int) -> Iterator[tuple]:
        """A task's last ids, in sequences whose lengths are powers of two and need no padding."""
        room = used = 0
        for piece in self.pieces:
            start = 0
            while start < len(piece[2]):
                if used == room:
                    self.sequence += bool(room)
                    room, used = 1 << (over.bit_length() - 1), 0
                    over -= room
                length = min(room - used, len(piece[2]) - start)
                yield self._row(piece, start, length, 0, used)
                used, start = used + length, start + length
        self.pieces = []


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` ids.

    A document is its text's ids and then ``end_id``; null and empty texts are that
    id alone. Each id is in exactly one piece. All sequences are full but a task's
    last few, whose lengths are powers of two. Returns ``id_col``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``, and with
    ``with_ids`` the piece's ``ids`` as little-endian 32-bit integers. Repeated rows
    and ids are packed like others. Sequence ids are unique but have gaps.
    """
    schema = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids binary" * with_ids)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_TASK, with_ids)
        end = np.array([end_id], encode.dtype)
        id_type = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            found = []
            for row in packer.flush(last):
                found.append(row)
                if len(found) == 20_000:
                    yield batch_of(found)
                    found = []
            if found:
                yield batch_of(found)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            ids, *numbers = zip(*found)
            kinds = [pa.int64()] * 6 + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *map(pa.array, numbers, kinds)],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.concatenate([np.frombuffer(encode.encode(text.as_py()), encode.dtype), end]))
                if packer.held >= BLOCK_IDS:
                    yield from rows(False)
        yield from rows(True)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, schema)
