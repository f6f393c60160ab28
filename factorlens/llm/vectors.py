"""Tables of embedding vectors as blocks of integer matrices.

Searches over vectors compare blocks of queries with slices of all rows, each pair of them
in one task.  Blocks and slices have a bounded number of rows, whatever the size of the
tables or the number of equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: About as many queries, and as many rows, meet in one task.
BLOCK = 4096
SLICE = 16384

#: Scores held in memory at once.
SCORES = 1 << 20


def usable(vector: str) -> Column:
    """Whether a vector exists and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def parts(rows: int | Column, most: int) -> Column:
    """Into how many parts of about ``most`` rows so many rows are divided; one at least."""
    rows = rows if isinstance(rows, Column) else F.lit(rows)
    return F.greatest(F.ceil(rows / most), F.lit(1)).cast("int")


def part_of(key: str, count: Column) -> Column:
    """The part, from 0, that a row is in."""
    return F.pmod(F.xxhash64(key), count).cast("int")


def by_key(rows: pa.Table) -> pa.Table:
    """The rows in the order of their keys, each key once."""
    rows = rows.sort_by("row")
    keys = rows["row"].to_numpy()
    return rows.filter(pa.array(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]))


def padded(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, with zeros after the shorter ones."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def integers(vectors: pa.ChunkedArray | pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for every component, as doubles without a fraction."""
    return np.floor(padded(vectors, width).astype(np.float64) * scale)


def row_blocks(rows: int, columns: int) -> Iterator[slice]:
    """Runs of a matrix's rows that hold a bounded number of scores."""
    step = max(1, SCORES // max(1, columns))
    return (slice(start, start + step) for start in range(0, rows, step))


def best(scores: np.ndarray, count: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` highest scores of every row that are above ``least``, one of each row at
    a time, as row and column numbers.  Of equal scores the first column comes first.
    Changes ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        columns = scores.argmax(axis=1)
        found = scores[rows, columns] > least
        if not found.any():
            return
        yield rows[found], columns[found]
        scores[rows, columns] = least
