"""Words of many texts at once, as Arrow and NumPy arrays.

Tasks that need every word of a corpus use these helpers on record batches.  Work is done
on slices of bounded size, so memory does not grow with a partition, and each text is
always processed whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text processed together.  Taking words apart needs some 40 times as much memory.
SLICE_BYTES = 4 << 20

#: Words for comparing texts are runs of letters and digits, with A-Z lower-cased; every
#: character beyond ASCII counts as a letter.  This is what separates them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``most`` bytes of text, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, unchanged, of all texts in a row, and the
    bounds of each text's words: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``.
    A null text has no words."""
    return _without_blanks(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """As ``spaced_words``, for lower-cased runs of letters and digits."""
    return _without_blanks(pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS))


def _without_blanks(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(filled), before[parts.offsets.to_numpy()]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task and run."""
    coded = words.dictionary_encode()
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that has it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words within one text, and where each run starts."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts
    rolled = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        rolled *= _STEP
        rolled += hashes[i : i + len(rolled)]
    return mixed(rolled[starts]), starts


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers; each ``salt`` gives another hash function."""
    x = x ^ np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def covered(starts: np.ndarray, size: np.ndarray | int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``size`` places from one of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0
