"""Quality rules for documents: word counts, repetition, and how far zstandard compresses.

Prose compresses within a narrow band.  Boilerplate, repeated phrases and generated tables
compress much further; encoded or random data hardly at all.  A text is judged by its ratio
of raw to compressed bytes as a whole, within limits that depend on its length (a longer
text repeats more of itself), and by the ratios of its fixed chunks, which expose a long
repetitive part within otherwise sound text.  Upper limits count characters, not bytes: a
script with two or three bytes a letter compresses further without repeating more.

A null text has no words and fails the base rules, as does an empty one.  Rows are judged
one by one: repeated rows get equal results, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from .words import covered, owners, spaced_words, text_slices, window_hashes, word_hashes

#: (bytes up to which the limits hold, least ratio, greatest ratio in characters).  Short
#: texts get no lower limit of weight, since the format's own overhead pulls their ratio
#: down.  The upper limits lie above nearly all of the technical prose in 12 languages they
#: were measured on, which repeats more of itself than other prose does.
RATIO_BANDS = (
    (256, 0.0, 3.0),
    (512, 1.0, 4.0),
    (1_024, 1.2, 4.5),
    (2_048, 1.3, 5.0),
    (4_096, 1.4, 5.0),
    (65_536, 1.5, 5.0),
    (float("inf"), 1.5, 6.0),
)
CHUNK_BYTES = 4_096
CHUNK_RATIOS = (1.4, 5.0)
#: The greatest share of a text's whole chunks that may lie outside ``CHUNK_RATIOS``.
BAD_CHUNKS = 0.25

LEAST_WORDS = 50
MOST_REPEATED = 0.5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, zstd_ratio double, n_chunks long, n_bad_chunks long"
)


def quality_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, counts, compression ratios and whether it is kept."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            found = _measures(part.column(text))
            yield pa.RecordBatch.from_arrays([part.column(key), *found.values()], [key, *found])

    rows = documents.select(key, text)
    return rows.mapInArrow(measured, f"`{key}` {rows.schema[key].dataType.simpleString()}, {MEASURES}")


def good_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield part.filter(_measures(part.column(text))["kept"])

    return documents.mapInArrow(passing, documents.schema)


def _measures(texts: pa.Array) -> dict[str, pa.Array]:
    texts = pc.fill_null(texts, "")
    words, bounds = spaced_words(texts)
    n_words = np.diff(bounds)
    n_repeated = _repeated_words(words, bounds)
    failed = (n_words < LEAST_WORDS) | (n_repeated > MOST_REPEATED * n_words)
    ratio, n_chunks, n_bad, sound = _compression(texts)
    return {
        "n_words": pa.array(n_words),
        "word_chars": pa.array(_sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), bounds)),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").cast("int64"),
        "n_dup_lines": pa.array(_repeated_lines(texts)),
        "n_repeat_words": pa.array(n_repeated),
        "base_failed": pa.array(failed),
        "kept": pa.array(sound & ~failed),
        "zstd_ratio": pa.array(ratio),
        "n_chunks": pa.array(n_chunks),
        "n_bad_chunks": pa.array(n_bad),
    }


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated_words(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words in runs of three that the text has more than once."""
    hashes, starts = window_hashes(word_hashes(words), bounds, 3)
    owner = owners(bounds)
    again = pd.Series(hashes ^ (owner[starts].astype(np.uint64) << np.uint64(40))).duplicated(keep=False).to_numpy()
    return _sums(covered(starts[again], 3, len(words)), bounds)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    parts = pc.split_pattern(texts, "\n")
    lines, bounds = parts.flatten(), parts.offsets.to_numpy()
    found = pd.DataFrame({"text": owners(bounds), "line": lines.dictionary_encode().indices.to_numpy()})
    worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    return _sums(found.duplicated().to_numpy() & worded, bounds)


def _compression(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its ratio, its whole chunks, those outside the limits, and the verdict."""
    packer = zstandard.ZstdCompressor(level=3)
    ratios, chunks, bad = np.zeros(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    widths = sizes / np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)  # bytes a character
    for i, value in enumerate(texts.cast("binary")):
        data = value.as_py()
        ratios[i] = len(data) / len(packer.compress(data))
        if len(data) >= CHUNK_BYTES:
            view = memoryview(data)
            each = [
                CHUNK_BYTES / len(packer.compress(view[at : at + CHUNK_BYTES]))
                for at in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)
            ]
            most = CHUNK_RATIOS[1] * widths[i]
            chunks[i], bad[i] = len(each), sum(not CHUNK_RATIOS[0] <= x <= most for x in each)
    band = np.searchsorted([most for most, _, _ in RATIO_BANDS], sizes)
    low, high = (np.array([x[side] for x in RATIO_BANDS])[band] for side in (1, 2))
    return ratios, chunks, bad, (low <= ratios) & (ratios <= high * widths) & (bad <= BAD_CHUNKS * chunks)
