"""Near-duplicate documents by Order MinHash and banded alignment.

A document is sampled by its runs of five words, each labelled with how often it occurred
before.  Each of several hash functions picks the lowest few runs and keeps them in text
order, so two documents share a sample if the same runs stand in the same order.  This
follows edit similarity, where plain MinHash ignores order.  Documents that share a sample
are aligned word by word within a band, and count as duplicates if at most a fifth of the
words differ.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .links import groups_of_similar, split_by_keys
from .words import mixed, owners, plain_words, text_slices, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8

#: Samples of a document, and runs of words in each.  Of two documents with four fifths of
#: their runs in common, 1 - (1 - 0.8 ** 3) ** 32 share a sample: all but one in 10 billion
#: pairs; with half of their runs in common, 98.6 %.
SAMPLES = 32
SAMPLED = 3

#: Longs of 64 bits that tell, for words hashed to as many places, whether a text has an odd
#: number of them.  An edit changes two bits at most, so texts whose bits differ in more than
#: twice the edits allowed need not be aligned.  That leaves out most documents of up to about
#: a thousand words that only share a common passage, and never a similar pair.
PARITIES = 16


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``class_id``, the least key of its group.

    Texts with equal words (letters and digits, whatever their case and punctuation) are
    copies; others are linked if they share a sample and their similarity, 1 - edits / words
    of the longer, is ``SIMILARITY`` or more, and groups are connected by links.  A document
    without duplicates is its own class, as is a null text or one without words.  Texts of
    fewer than five words have only copies.  Rows with equal keys are one document.

    Copies are always found, and pairs with four fifths of their runs of five words in common
    practically always.  Scattered changes break more runs: in texts of 400 words, 90 % of
    pairs share a sample with a tenth of the words changed, 51 % with 15 % and 21 % with a
    fifth.
    """
    kind = documents.schema[key].dataType.simpleString()
    sampled = cut_lineage(
        documents.select(F.col(key).alias("node"), F.col(text).alias("text")).mapInArrow(
            _sampled, f"node {kind}, same binary, letters string, samples array<long>, parities array<long>"
        ),
        "samples",
    )
    copies = sampled.select("node", "same")
    first = copies.where("same is not null").groupBy("same").agg(F.min("node").alias("first"))
    of_copy = cut_lineage(copies.join(cut_lineage(first, "first-copies"), "same", "left"), "copies")
    of_copy = of_copy.select("node", F.coalesce("first", "node").alias("first"))

    distinct = of_copy.where("node = first").select("node").distinct()
    keys = sampled.select("node", F.explode("samples").alias("key"))
    keys = cut_lineage(keys.join(distinct, "node", "left_semi"), "sample-keys")
    bits = [F.col("parities")[i].alias(f"bits{i}") for i in range(PARITIES)]
    details = sampled.select("node", F.length("letters").alias("size"), *bits)
    unlike = [F.bit_count(F.col(f"l.bits{i}").bitwiseXOR(F.col(f"r.bits{i}"))) for i in range(PARITIES)]
    longer = F.greatest("l.size", "r.size")
    near = (longer - F.least("l.size", "r.size") <= _most_edits(longer)) & (
        reduce(operator.add, unlike) <= 2 * _most_edits(longer)
    )
    groups = groups_of_similar(keys, lambda pairs: _aligned(pairs, sampled.select("node", "letters")), near, details)
    groups = groups.withColumnRenamed("node", "first")
    return of_copy.join(groups, "first", "left").select(F.col("node").alias(key), F.coalesce("group", "first").alias("class_id"))


def _most_edits(words: F.Column) -> F.Column:
    """The edits that similar texts have at most, if the longer has so many words."""
    return F.floor((1 - SIMILARITY) * words + 1e-9).cast("int")


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose words align with few enough edits."""
    pairs = cut_lineage(pairs, "candidates")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    _, needed = split_by_keys(texts, "node", nodes)
    needed = cut_lineage(needed, "candidate-texts")
    both = pairs.join(needed.toDF("a", "left_letters"), "a").join(needed.toDF("b", "right_letters"), "b")
    return (
        both.withColumn("most", _most_edits(F.greatest(F.length("left_letters"), F.length("right_letters"))))
        .where(F.abs(F.length("left_letters") - F.length("right_letters")) <= F.col("most"))
        .where("levenshtein(left_letters, right_letters, most) >= 0")
        .select("a", "b")
    )


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", 4 << 20):
        words, bounds = plain_words(part.column("text"))
        hashes = word_hashes(words)
        runs, starts = window_hashes(hashes, bounds, SHINGLE)
        runs = _labelled(runs, owners(bounds)[starts])
        ends = np.searchsorted(starts, bounds)
        samples = [_order_minhash(runs[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("node"),
                _digests(words, bounds),
                _letters(hashes, bounds),
                pa.array(samples, pa.list_(pa.int64())),
                _parities(hashes, bounds),
            ],
            ["node", "same", "letters", "samples", "parities"],
        )


def _labelled(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The runs' hashes, told apart by how often the document had the same run before."""
    frame = pd.DataFrame({"owner": owner, "run": runs})
    again = frame.duplicated().to_numpy()
    if again.any():
        runs = runs.copy()
        runs[again] += (frame[again].groupby(["owner", "run"]).cumcount().to_numpy().astype(np.uint64) + 1) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return runs


_FUNCTIONS = np.random.default_rng(5).integers(0, 2**64, SAMPLES, np.uint64) | np.uint64(1)


def _order_minhash(runs: np.ndarray) -> np.ndarray:
    """For each hash function, one number for its lowest runs in text order."""
    if len(runs) == 0:
        return np.zeros(0, np.int64)
    samples = []
    for functions in np.array_split(_FUNCTIONS, min(SAMPLES, 1 + len(runs) // 100_000)):  # long texts a few at a time
        ranked = runs * functions[:, None]
        if len(runs) > SAMPLED:
            lowest = np.sort(np.argpartition(ranked, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
            ranked = np.take_along_axis(ranked, lowest, axis=1)
        sample = functions.copy()
        for column in ranked.T:
            sample = (sample ^ (column >> np.uint64(29)) ^ column) * np.uint64(0x9E3779B97F4A7C15)
        samples.append(sample)
    return np.concatenate(samples).view(np.int64)


def _parities(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text, which of ``64 * PARITIES`` places its words fall into an odd number of times."""
    places = 64 * PARITIES
    at = (mixed(hashes) % np.uint64(places)).astype(np.int64) + owners(bounds) * places
    counts = np.zeros((len(bounds) - 1) * places, np.uint8)
    np.add.at(counts, at, 1)  # wraps at 256, which is even
    bits = np.packbits(counts & 1, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(bounds)) * PARITIES, pa.int32()), pa.array(bits))


def _digests(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """128 bits that tell the words of each text from others; null for a text without words."""
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ").cast("binary")
    return pa.array([blake2b(text.as_py(), digest_size=16).digest() if len(text.as_py()) else None for text in texts], pa.binary())


def _letters(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text with one character for every word, so that edits of characters are edits
    of words.  The characters are the 53,248 from U+0800 to U+D7FF, of three bytes each."""
    code = (0x800 + hashes % np.uint64(0xD000)).astype(np.uint32)
    data = np.stack([0xE0 | code >> 12, 0x80 | code >> 6 & 63, 0x80 | code & 63], axis=1).astype(np.uint8)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer((3 * bounds).astype(np.int32)), pa.py_buffer(data))
