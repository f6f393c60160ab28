"""Removal of passages that several documents share.

A window of consecutive words that also starts in an earlier document (one with a smaller
key) is repeated, and every word it covers is removed.  Nearly all windows of a corpus
occur once, so they are filtered before any of them is shuffled:

1. Every task marks its windows in a count-min sketch that saturates at two, and the
   partition sketches are merged slice by slice.  Colliding windows can only raise a
   count, so no repeated window is lost.
2. A second pass takes the windows whose every cell, or its neighbour, has reached two,
   finds the first document of each by a plain aggregation, and joins it back to them.

The merged sketch has a fixed size.  On a corpus far larger than its cells it lets more
single windows pass to the second step, which sorts them out; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .links import split_by_keys
from .words import covered, mixed, spaced_words, text_slices, window_hashes, word_hashes

WINDOW = 13

#: Rows of the sketch and, as powers of two, cells of a row and of a slice.
SKETCH_ROWS = 2
ROW_BITS = 29
SLICE_BITS = 19

#: As a power of two, neighbouring cells that share a bit of the merged sketch.  It takes
#: SKETCH_ROWS * 2 ** (ROW_BITS - SHARED_BITS - 3) bytes in each task: 64 MB.  Unless the
#: sketch is crowded, few cells have two windows, so fewer single ones pass than with half the cells.
SHARED_BITS = 1

#: Bytes of text that a task takes apart at once, which leaves room for the sketch.
TEXT_BYTES = 1 << 20

#: Windows that a task marks at once.
MARKED = 3_000_000


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space.

    Words are runs without ASCII white space.  Windows are judged on the documents as they
    are, not on what is left of them.  Null texts have no words; texts shorter than a
    window are kept whole.  Repeated rows of one key are one document to each other, so
    neither removes the other's words.  Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    suspected = suspected_repeats(rows, window)
    first = cut_lineage(
        suspected.groupBy("hash", "check")
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .where("first < last")
        .select("hash", "check", "first"),
        "first-documents",
    )
    removed = cut_lineage(
        suspected.join(first, ["hash", "check"])
        .where("key > first")
        .groupBy("key")
        .agg(F.collect_list("start").alias("starts")),
        "repeated-windows",
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            words, bounds = spaced_words(part.column("text"))
            lengths = np.diff(bounds)
            spelled = words.to_pylist()
            kept, n_removed = [], []
            for i, starts in enumerate(part.column("starts")):
                own = spelled[bounds[i] : bounds[i + 1]]
                if starts.is_valid:
                    gone = covered(starts.values.to_numpy(), window, len(own))
                    own = [word for word, out in zip(own, gone.tolist(), strict=True) if not out]
                kept.append(" ".join(own))
                n_removed.append(int(lengths[i]) - len(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(lengths), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                [key, "n_words", "n_removed", "kept"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    whole, touched = split_by_keys(rows, "key", removed)
    every = touched.join(removed, "key", "left").unionByName(whole.withColumn("starts", F.lit(None).cast("array<int>")))
    return every.mapInArrow(cleaned, f"`{key}` {kind}, n_words long, n_removed long, kept string")


def suspected_repeats(rows: DataFrame, window: int) -> DataFrame:
    """All windows of ``text`` that occur twice or more, and few others: ``key``, ``start``
    and 96 bits of hash."""
    packed = rows.sparkSession.sparkContext.broadcast(merged_sketch(rows, window))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = _unpacked(packed.value)
        for part in text_slices(batches, "text", TEXT_BYTES):
            hashes, starts, owner = _windows(part.column("text"), window)
            for row in range(SKETCH_ROWS):
                cells = _cells(hashes, row) >> SHARED_BITS
                seen = (sketch[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
                hashes, starts, owner = hashes[seen], starts[seen], owner[seen]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.view(np.int64)),
                    pa.array((mixed(hashes, SKETCH_ROWS) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    part.column("key").take(pa.array(owner)),
                    pa.array(starts.astype(np.int32)),
                ],
                ["hash", "check", "key", "start"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(found, f"hash long, check int, key {kind}, start int")


def merged_sketch(rows: DataFrame, window: int) -> dict[int, bytes]:
    """For each slice of the sketch with any, the groups of neighbouring cells of which one has
    two windows or more, as compressed bits."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part in text_slices(batches, "text", TEXT_BYTES):
            waiting.append(_windows(part.column("text"), window)[0])
            if sum(map(len, waiting)) >= MARKED:
                yield _partition_sketch(waiting)
                waiting = []
        if waiting:
            yield _partition_sketch(waiting)

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << SLICE_BITS, np.uint8)
        for cells, again in zip(group["cells"], group["again"], strict=True):
            for gaps in (cells, again):
                counts[_opened(gaps)] += 1  # a partition names a cell once in each
            np.minimum(counts, 2, out=counts)
        bits = np.packbits((counts > 1).reshape(-1, 1 << SHARED_BITS).any(axis=1), bitorder="little")
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [zstandard.compress(bits.tobytes(), 1)]}).iloc[
            : int(bits.any())
        ]

    slices = (
        rows.select("text")
        .mapInArrow(marked, "slice int, cells binary, again binary")
        .groupBy("slice")
        .applyInPandas(merged, "slice int, bits binary")
    )
    return {row.slice: bytes(row.bits) for row in slices.collect()}  # bounded by the sketch


def _unpacked(slices: dict[int, bytes]) -> np.ndarray:
    """The bits of each row of the merged sketch."""
    sketch = np.zeros((SKETCH_ROWS << (ROW_BITS - SLICE_BITS), 1 << (SLICE_BITS - SHARED_BITS - 3)), np.uint8)
    for number, bits in slices.items():
        sketch[number] = np.frombuffer(zstandard.decompress(bits), np.uint8)
    return sketch.reshape(SKETCH_ROWS, -1)


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, where each starts in its text, and which text that is."""
    words, bounds = spaced_words(texts)
    hashes, starts = window_hashes(word_hashes(words), bounds, window)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    return hashes, starts - bounds[owner], owner


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (mixed(hashes, row) >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _partition_sketch(parts: list[np.ndarray]) -> pa.RecordBatch:
    """The cells of each slice that the hashes in ``parts`` mark, and those marked again."""
    numbers, columns = [], ([], [])
    for row in range(SKETCH_ROWS):
        cells = np.concatenate([_cells(hashes, row).astype(np.uint32) for hashes in parts])
        cells.sort()
        new = np.diff(cells, prepend=np.uint32(2**32 - 1)) != 0
        again = cells[1:][~new[1:]]
        again = again[np.diff(again, prepend=np.uint32(2**32 - 1)) != 0]
        edges = np.arange(0, (1 << (ROW_BITS - SLICE_BITS)) + 1) << SLICE_BITS
        for column, found in zip(columns, (cells[new], again), strict=True):
            at = np.searchsorted(found, edges)
            column.extend(_closed(found[a:b]) for a, b in zip(at, at[1:], strict=False))
        numbers.extend(range(row << (ROW_BITS - SLICE_BITS), (row + 1) << (ROW_BITS - SLICE_BITS)))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["slice", "cells", "again"]
    )
    return batch.filter(pa.array([len(x) > 0 for x in columns[0]]))


def _closed(cells: np.ndarray) -> bytes:
    """Ascending cells of one slice as compressed gaps."""
    if len(cells) == 0:
        return b""
    within = cells & np.uint32((1 << SLICE_BITS) - 1)
    return zstandard.compress(np.diff(within, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _opened(gaps: bytes) -> np.ndarray:
    if not gaps:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(zstandard.decompress(gaps), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)
