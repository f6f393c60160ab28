"""Token ids of documents, packed into rows of one length for training.

Each task tokenises its documents, cuts a document longer than a row into row-sized parts
(no token is lost) and packs the parts with best-fit decreasing: longest first, each into
the fullest row that still has room for it.  A segment tree over the capacities finds that
row in logarithmic time.  Rows are packed within groups of a few million tokens, so a task
needs the same memory for any input, no data is shuffled, and a task that runs again gives
the same rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .words import text_slices

#: How the byte-pair vocabulary expects text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is split off and encoded by itself.  The pattern looks ahead at the end of
#: white space, and far longer runs overflow the stack of the tokeniser.
LONG_SPACE = re.compile(r"(\s{100000})")

GROUP_TOKENS = 4_000_000

ROWS = (
    "tokens binary, segment_ends array<int>, positions binary, doc_ids array<long>, doc_offsets array<long>, "
    "n_tokens int"
)


def packed_tokens(
    documents: DataFrame,
    ranks_file: str | None = None,
    row_length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rows of ``row_length`` token ids, ready to be written as a table of binary matrices.

    * ``tokens``: little-endian 32-bit ids; places past ``n_tokens`` hold the first free id.
    * ``segment_ends``: cumulative lengths of the row's segments, from 0.
    * ``positions``: little-endian 32-bit positions, which restart at 0 in every segment
      and in the padding.
    * ``doc_ids`` and ``doc_offsets``: each segment's document, and which of the document's
      tokens it starts with.

    ``ranks_file`` is a ``.tiktoken`` vocabulary, by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names; the session's driver
    reads it.  Null and empty texts have no tokens and appear in no row; repeated rows are
    packed as often as they occur.  No documents give no rows.
    """
    spark = documents.sparkSession
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        vocabulary = spark.sparkContext.broadcast(lines.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        for part in text_slices(batches, text, 4 << 20):
            for doc, value in zip(part.column(key).to_pylist(), part.column(text).to_pylist(), strict=True):
                if value:
                    ids = [np.array(encoding.encode_ordinary(piece), "<i4") for piece in LONG_SPACE.split(value)]
                    group.append((doc, np.concatenate(ids)))
                    size += len(group[-1][1])
                if size >= GROUP_TOKENS:
                    yield from _rows(group, row_length, len(ranks))
                    group, size = [], 0
        yield from _rows(group, row_length, len(ranks))

    return documents.select(key, text).mapInArrow(packed, ROWS)


class Capacities:
    """How many open rows have each free capacity, with the least sufficient one found by
    walking a segment tree."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the row with the least capacity of ``needed`` or more."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: its range ends where the parent's does
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Pack pieces of at most ``row_length`` into rows; each row lists its pieces."""
    rows: list[list[int]] = []
    open_rows = Capacities(row_length)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        row, free = open_rows.take(size) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > size:
            open_rows.put(row, free - size)
    return rows


def _rows(group: list[tuple[int, np.ndarray]], row_length: int, padding: int) -> Iterator[pa.RecordBatch]:
    pieces = [
        (doc, at, ids[at : at + row_length]) for doc, ids in group for at in range(0, len(ids), row_length)
    ]
    packed = best_fit(np.array([len(ids) for _, _, ids in pieces], np.int64), row_length) if pieces else []
    for at in range(0, len(packed), 1024):
        columns: list[list] = [[] for _ in range(6)]
        for row in packed[at : at + 1024]:
            ends = np.cumsum([0, *(len(pieces[i][2]) for i in row)])
            padded = np.full(row_length, padding, "<i4")
            padded[: ends[-1]] = np.concatenate([pieces[i][2] for i in row])
            restarts = np.append(ends, row_length)
            positions = np.arange(row_length, dtype="<i4") - np.repeat(restarts[:-1], np.diff(restarts)).astype("<i4")
            values = (
                padded.tobytes(), ends.tolist(), positions.tobytes(),
                [pieces[i][0] for i in row], [pieces[i][1] for i in row], int(ends[-1]),
            )
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = [pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
        names = ["tokens", "segment_ends", "positions", "doc_ids", "doc_offsets", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
