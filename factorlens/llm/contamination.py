"""Benchmark decontamination with a positional inverted index.

``word_index`` stores the postings of every word of the corpus: for each block of
documents, the sorted distinct words and, word by word, the ascending positions at which
each stands.  A block is one row, so a frequent word's postings spread over all blocks and
no task gathers them.

``find_items`` looks benchmark items up in that index.  Every window of consecutive item
words starts from the postings of its rarest word, shifted by the word's place in the
window; the remaining lists, next rarest first, are intersected with what is left.
Passages that only resemble an item are found by proximity: most of the rarest words of one
of its stretches standing close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .words import covered, owners, plain_words, text_slices

WINDOW = 10

#: Bytes of text whose postings make one row of the index, and words of benchmark text
#: looked up together.
BLOCK_BYTES = 2 << 20
ITEM_WORDS = 200_000

#: Items are taken in overlapping stretches of ``STRETCH`` words.  An item is near a passage
#: that has ``NEAR_LEAST`` of the ``NEAR_WORDS`` rarest distinct words of a stretch within
#: ``NEAR_SPAN`` words, which leaves room for added ones.
STRETCH = 30
NEAR_WORDS = 5
NEAR_LEAST = 4
NEAR_SPAN = 40

INDEX = "doc_ids array<long>, doc_ends binary, words binary, word_ends binary, postings binary"

#: Postings that are compared with windows at once.
LISTED = 1_000_000


def word_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of all words of ``text``, one row per block of documents.

    Null and empty texts have no postings but are listed.  Other columns are ignored.
    Numbers are stored as arrays of little-endian 32-bit integers.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text, BLOCK_BYTES):
            words, bounds = plain_words(part.column(text))
            coded = words.dictionary_encode()
            terms = np.array(coded.dictionary.to_pylist(), object)
            order = np.argsort(terms) if len(terms) else np.zeros(0, np.int64)
            rank = np.empty(len(terms), np.int32)
            rank[order] = np.arange(len(terms))
            codes = rank[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part.column(key).to_pylist()], pa.list_(pa.int64())),
                    pa.array([_packed(bounds[1:])]),
                    pa.array(["\n".join(terms[order]).encode()]),
                    pa.array([_packed(np.cumsum(np.bincount(codes, minlength=len(terms))))]),
                    pa.array([_packed(np.argsort(codes, kind="stable"))]),
                ],
                ["doc_ids", "doc_ends", "words", "word_ends", "postings"],
            )

    return documents.select(key, text).mapInArrow(indexed, INDEX)


def find_items(index: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per indexed document: its words, hits and matching items.

    ``n_hit`` counts document words inside any occurrence of an item's window of ``WINDOW``
    consecutive words (an item with fewer words is one window; one without words is
    ignored), ``items`` lists the items with such windows and ``near_items`` those found by
    proximity only.  Items with equal text all match; a null item key counts as none.

    The items are looked up in blocks of ``ITEM_WORDS`` words against every row of the
    index, so a task holds one block of each at a time.
    """
    blocks = _item_blocks(items.select(F.col(item_key).cast("string").alias("item"), F.col(text).alias("text")), index)

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _lookup(row)

    found = index.crossJoin(blocks).mapInPandas(
        looked_up, "doc_id long, n_words long, hit_starts array<int>, hit_ends array<int>, items array<string>, near array<string>"
    )
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("hit_starts")).alias("hit_starts"),
        F.flatten(F.collect_list("hit_ends")).alias("hit_ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near_items"),
    )


def contamination(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``find_items`` over a new index of ``documents``, with the number of words hit."""
    index = cut_lineage(word_index(documents, key, text), "word-index")
    return find_items(index, items, item_key, text).select(
        F.col("doc_id").alias(key), "n_words", F.expr(HIT_WORDS).alias("n_hit"), "items", "near_items"
    )


#: The length of the union of the runs in hit_starts and hit_ends.
HIT_WORDS = """
aggregate(
    array_sort(arrays_zip(hit_starts, hit_ends)),
    named_struct('total', 0L, 'upto', 0),
    (sum, run) -> named_struct(
        'total', sum.total + greatest(0, run.hit_ends - greatest(sum.upto, run.hit_starts)),
        'upto', greatest(sum.upto, run.hit_ends)
    ),
    sum -> sum.total
)
"""


def _item_blocks(items: DataFrame, index: DataFrame) -> DataFrame:
    """The items in rows of about ``ITEM_WORDS`` words, with how often the corpus has each of
    their words: one row with empty lists at least."""
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + characters // (6 * ITEM_WORDS)
    grouped = (
        items.where(F.length("text") > 0)
        .groupBy(F.pmod(F.xxhash64("text", "item"), F.lit(count)).alias("block"))
        .agg(F.collect_list(F.struct("item", "text")).alias("found"))
    )
    words = grouped.select("block", F.explode("found.text").alias("text")).mapInArrow(_worded, "block long, word string")
    words = cut_lineage(words.distinct(), "item-words")
    counts = index.select("words", "word_ends").mapInArrow(_counted, "word string, count long")
    counts = counts.join(words.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("count").alias("count"))
    known = words.join(counts, "word").groupBy("block").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    blocks = items.sparkSession.range(count).join(grouped, F.col("id") == F.col("block"), "left").drop("block")
    return cut_lineage(
        blocks.join(known, F.col("id") == F.col("block"), "left")
        .select(
            F.coalesce("found.item", F.array().cast("array<string>")).alias("item_keys"),
            F.coalesce("found.text", F.array().cast("array<string>")).alias("item_texts"),
            F.coalesce("known.word", F.array().cast("array<string>")).alias("known_words"),
            F.coalesce("known.count", F.array().cast("array<long>")).alias("known_counts"),
        ),
        "item-blocks",
    )


def _worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, bounds = plain_words(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("block").take(pa.array(owners(bounds))), words], ["block", "word"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each row of the index, and how often they stand there."""
    for batch in batches:
        for words, ends in zip(batch.column("words"), batch.column("word_ends"), strict=True):
            counts = np.diff(np.frombuffer(ends.as_py(), "<i4").astype(np.int64), prepend=0)
            terms = words.as_py().decode().split("\n")[: len(counts)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(counts)], ["word", "count"])


def _packed(numbers: np.ndarray) -> bytes:
    return numbers.astype("<i4").tobytes()


class Postings:
    """One row of the index, opened for lookups."""

    def __init__(self, row: tuple) -> None:
        self.doc_ids = row.doc_ids
        self.doc_ends = np.frombuffer(row.doc_ends, "<i4").astype(np.int64)
        self.doc_starts = np.append(0, self.doc_ends[:-1])
        self.terms = np.array(bytes(row.words).decode().split("\n"), object)
        self.ends = np.frombuffer(row.word_ends, "<i4").astype(np.int64)
        self.positions = np.frombuffer(row.postings, "<i4").astype(np.int64)
        self.size = len(self.positions)
        self.sizes = np.diff(self.ends, prepend=0)
        # word number and position in one ascending number: one search finds a posting
        self.keys = np.repeat(np.arange(len(self.sizes)) * self.size, self.sizes) + self.positions

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in this block, -1 if it does not occur."""
        if self.size == 0 or len(words) == 0:
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def listed(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of each of ``terms``, and which of the terms each belongs to."""
        sizes = self.sizes[terms]
        which = np.repeat(np.arange(len(terms)), sizes)
        first = np.repeat(self.ends[terms] - sizes - (np.cumsum(sizes) - sizes), sizes)
        return self.positions[first + np.arange(len(which))], which

    def stands_within(self, terms: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether a term stands at any position from ``first`` to ``last``."""
        at = np.minimum(np.searchsorted(self.keys, terms * self.size + first), self.size - 1)
        found = self.keys[at]
        return (found >= terms * self.size + first) & (found <= terms * self.size + last)

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_ends, positions, side="right")


def _lookup(row: tuple) -> pd.DataFrame:
    block = Postings(row)
    words, bounds = plain_words(pa.array(list(row.item_texts), pa.string()))
    spelled = np.array(words.to_pylist(), object)
    numbers = block.numbers(spelled)
    starts, lengths, exact = _phrases(block, numbers, bounds)
    hit = covered(starts, lengths, block.size)
    opens = hit & ~np.append(False, hit[:-1])
    heads = block.doc_starts[block.doc_starts < block.size]
    opens[heads] = hit[heads]  # a run ends with its document
    run_starts = np.flatnonzero(opens)
    doc = block.doc_of(run_starts)
    falls = np.append(np.flatnonzero(~hit), block.size)
    run_ends = np.minimum(falls[np.searchsorted(falls, run_starts)], block.doc_ends[doc])

    counts = dict(zip(row.known_words, row.known_counts, strict=True))
    near = {*_neighbours(block, spelled, numbers, bounds, counts)} - exact
    out = pd.DataFrame({"doc_id": block.doc_ids, "n_words": block.doc_ends - block.doc_starts})
    for name, values in (("hit_starts", run_starts), ("hit_ends", run_ends)):
        out[name] = np.split(values - block.doc_starts[doc], np.searchsorted(doc, np.arange(1, len(out))))
    for name, pairs in (("items", exact), ("near", near)):
        lists: list[list[str]] = [[] for _ in range(len(out))]
        for i, which in pairs:
            if row.item_keys[which] is not None:
                lists[i].append(row.item_keys[which])
        out[name] = lists
    return out


def _phrases(
    block: Postings, numbers: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, set[tuple[int, int]]]:
    """Where windows of the items occur, by start and length, and the pairs of a document and an
    item that has a window there.

    Equal windows are looked up once, and as many at a time as have ``LISTED`` postings of their
    rarest words, so repetitive items and texts need no more memory than others.
    """
    lengths = np.minimum(np.diff(bounds), WINDOW)
    counts = np.where(lengths > 0, np.diff(bounds) - lengths + 1, 0)
    item = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(len(item))
    place = np.arange(WINDOW)
    inside = place < lengths[item][:, None]
    terms = np.where(inside, numbers[np.minimum(first[:, None] + place, max(0, len(numbers) - 1))] if len(numbers) else -1, -1)
    possible = (terms >= 0).sum(1) == lengths[item]
    if not possible.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    windows, which = np.unique(terms[possible], axis=0, return_inverse=True)
    owned, owner = np.unique(np.stack([which.ravel(), item[possible]]), axis=1)
    owned_from = np.searchsorted(owned, np.arange(len(windows) + 1))
    lengths = (windows >= 0).sum(1)

    rarest = np.argsort(np.where(windows >= 0, block.sizes[windows], np.iinfo(np.int64).max), axis=1, kind="stable")
    group = np.cumsum(block.sizes[windows[np.arange(len(windows)), rarest[:, 0]]]) // LISTED
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    found, pairs = [], set()
    for low, high in zip(edges, edges[1:], strict=False):
        starts, window = _occurrences(block, windows[low:high], lengths[low:high], rarest[low:high])
        window += low
        found.append((starts, lengths[window]))
        docs, there = np.unique(np.stack([block.doc_of(starts), window]), axis=1)
        for doc, at in zip(docs.tolist(), there.tolist(), strict=True):
            pairs.update((doc, i) for i in owner[owned_from[at] : owned_from[at + 1]].tolist())
    return *(np.concatenate(column) for column in zip(*found, strict=True)), pairs


def _occurrences(
    block: Postings, windows: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each window occurs, from the postings of its rarest word on, and which it is."""
    positions, window = block.listed(windows[np.arange(len(windows)), order[:, 0]])
    starts = positions - order[window, 0]
    for step in range(WINDOW):
        if step == 0:  # the whole window has to lie in one document
            last = starts + lengths[window] - 1
            alive = (starts >= 0) & (last < block.size) & (block.doc_of(starts) == block.doc_of(last))
        else:
            at = order[window, step]
            wanted = starts + at
            alive = (at >= lengths[window]) | block.stands_within(windows[window, at], wanted, wanted)
        starts, window = starts[alive], window[alive]
    return starts, window


def _neighbours(
    block: Postings, spelled: np.ndarray, numbers: np.ndarray, bounds: np.ndarray, counts: dict[str, int]
) -> Iterator[tuple[int, int]]:
    """Documents and items that have the rarest words of a stretch of the item close together.

    ``counts`` are those of the whole corpus, so the choice is the same in every block.  Words
    that the corpus does not have are passed over.
    """
    for item, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
        for at in range(start, max(start + 1, end - STRETCH // 2), STRETCH // 2):
            stretch = slice(at, min(at + STRETCH, end))
            known = {word: number for word, number in zip(spelled[stretch], numbers[stretch], strict=True) if word in counts}
            rare = sorted(known, key=lambda word: (counts[word], word))[:NEAR_WORDS]
            terms = np.array([known[word] for word in rare if known[word] >= 0], np.int64)
            if len(rare) < NEAR_WORDS or len(terms) < NEAR_LEAST:
                continue
            first, _ = block.listed(terms)
            doc = block.doc_of(first)
            last = np.minimum(first + NEAR_SPAN, block.doc_ends[doc]) - 1
            together = sum(block.stands_within(np.full(len(first), term), first, last).astype(int) for term in terms)
            yield from ((int(i), item) for i in np.unique(doc[together >= NEAR_LEAST]))
