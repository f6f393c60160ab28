"""License notices in documents, found by diagonal voting.

Every run of three words of every document is hashed and joined to the places where a
license template has the same run.  Hits whose distance between document and template
place is equal lie on one diagonal: the template read without a gap.  Diagonals next to
each other belong to one copy with words added or left out and are merged to a span.  Spans
that may be parts of one copy are also tried together.  What covers enough of its template is
verified against the words themselves, and the closest match of a copy counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .links import split_by_keys
from .words import owners, plain_words, text_slices, window_hashes, word_hashes

GRAM = 3

#: Phrases that name a license, and the label each gives.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Further notices: short ones that must stand as written, and license texts of which
#: edited copies count too.
NOTICES = (
    ("all-rights-reserved", "All rights reserved"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("bsd", "under the BSD license"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    (
        "apache-2",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
)

#: Templates with this many words or more may differ from the document's words.
LONG_TEMPLATE = 20
LEAST_GRAMS = 0.4
LEAST_SIMILARITY = 0.8
#: The most words added or left out at one place of an edited copy.  Parts with at least
#: ``PART_GRAMS`` of the template may stand further apart, by this share of its words: as much
#: added text as ``LEAST_SIMILARITY`` permits.
DIAGONAL_GAP = 4
PART_GRAMS = 0.1
PART_GAP = 0.25


def license_spans(
    documents: DataFrame, templates: Sequence[tuple[str, str]], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every place where a template occurs: ``key``, ``template`` (its number), ``label``,
    the document words from ``first_word`` to ``last_word``, and ``similarity`` from 0 to 1.

    A template needs three words or more.  Templates of fewer than ``LONG_TEMPLATE`` words
    match only as they are.  Null and empty texts have no spans; documents with equal keys
    are not told apart, so keys should be unique.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spark = documents.sparkSession
    words, bounds = plain_words(pa.array([body for _, body in templates]))
    hashes, starts = window_hashes(word_hashes(words), bounds, GRAM)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    places = spark.createDataFrame(
        [*zip(hashes.view(np.int64).tolist(), owner.tolist(), (starts - bounds[owner]).tolist(), strict=True)],
        "gram long, template int, place int",
    )
    spelled = words.to_pylist()
    described = spark.createDataFrame(
        [
            (i, label, " ".join(spelled[start:end]), int(end - start))
            for i, ((label, _), start, end) in enumerate(zip(templates, bounds, bounds[1:], strict=False))
        ],
        "template int, label string, wording string, size int",
    )

    copy = ["key", "template", "label", "wording", "size"]
    by_diagonal = Window.partitionBy("key", "template").orderBy("diagonal")
    new_span = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("reach"), F.lit(True))
    spans = (
        _grams(rows)
        .join(F.broadcast(places), "gram")  # as small as the list of templates
        .groupBy("key", "template", (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("hits"), F.min("position").alias("first"), F.max("position").alias("last"))
        .join(F.broadcast(described), "template")
        .withColumn("reach", F.when(F.col("size") >= LONG_TEMPLATE, DIAGONAL_GAP).otherwise(0))
        .withColumn("span", F.sum(new_span.cast("int")).over(by_diagonal))
        .groupBy(*copy, "span")
        .agg(
            F.sum("hits").alias("hits"),
            F.min("first").alias("first_word"),
            (F.max("last") + GRAM - 1).alias("last_word"),
            F.min("diagonal").alias("diagonal"),
            F.max("diagonal").alias("last_diagonal"),
        )
        .where(F.col("hits") >= _least_hits(PART_GRAMS))
    )
    apart = F.col("diagonal") - F.lag("last_diagonal").over(by_diagonal)
    new_copy = F.coalesce(apart > F.when(F.col("size") >= LONG_TEMPLATE, PART_GAP * F.col("size")).otherwise(0), F.lit(True))
    part = F.struct("hits", "first_word", "last_word")
    parts = (
        spans.withColumn("copy", F.sum(new_copy.cast("int")).over(by_diagonal))
        .groupBy(*copy, "copy")
        .agg(
            F.collect_list(part).alias("parts"),
            F.struct(F.sum("hits").alias("hits"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")).alias("all"),
        )
        .select(*copy, "copy", F.inline(F.array_distinct(F.concat("parts", F.array("all")))))
        .where(F.col("hits") >= _least_hits(LEAST_GRAMS))
    )
    found = F.struct("first_word", "last_word", "similarity")
    best = _verified(parts, rows).groupBy("key", "template", "label", "copy").agg(
        F.max_by(found, F.struct("similarity", -F.col("first_word"))).alias("best")
    )
    return best.select(F.col("key").alias(key), "template", "label", "best.*")


def _least_hits(share: float) -> F.Column:
    """The runs of its template that a span needs: this share if it is long, else all."""
    runs = F.col("size") - GRAM + 1
    return F.when(F.col("size") >= LONG_TEMPLATE, share * runs).otherwise(runs)


def license_scan(
    documents: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document with its licenses: ``n_phrases`` counts the places of a phrase,
    ``first_word`` and ``last_word`` are the least and greatest of their starts,
    ``phrase_labels`` and ``labels`` (notices too) are sorted arrays, and ``score`` is the
    closest match.  Documents without a license have no spans: zero, nulls, empty arrays."""
    own = F.col("template") < len(phrases)
    found = (
        license_spans(documents, [*phrases, *notices], key, text)
        .groupBy(key)
        .agg(
            F.count_if(own).alias("n_phrases"),
            F.min(F.when(own, F.col("first_word"))).alias("first_word"),
            F.max(F.when(own, F.col("first_word"))).alias("last_word"),
            F.array_sort(F.collect_set(F.when(own, F.col("label")))).alias("phrase_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    counted = documents.select(key, _word_count(F.col(text)).alias("n_words"))
    return counted.join(found, key, "left").fillna({"n_phrases": 0, "score": 0.0}).withColumns(
        {name: F.coalesce(name, F.array().cast("array<string>")) for name in ("phrase_labels", "labels")}
    )


def _grams(rows: DataFrame) -> DataFrame:
    """Every run of words of every text, hashed, with the number of its first word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            words, bounds = plain_words(part.column("text"))
            grams, starts = window_hashes(word_hashes(words), bounds, GRAM)
            owner = owners(bounds)[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(owner)),
                    pa.array((starts - bounds[owner]).astype(np.int32)),
                    pa.array(grams.view(np.int64)),
                ],
                ["key", "position", "gram"],
            )

    return rows.mapInArrow(hashed, f"key {rows.schema['key'].dataType.simpleString()}, position int, gram long")


#: Upper and lower case alike, a word is a run of these.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _word_count(text: F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _verified(spans: DataFrame, rows: DataFrame) -> DataFrame:
    """The spans whose words, joined by spaces, are close enough to their template's.

    Only texts with spans are shuffled, and each is taken apart once for all of them.
    """
    kinds = {field.name: field.dataType.simpleString() for field in spans.schema.fields}
    span = ",".join(f"{name}:{kinds[name]}" for name in spans.columns if name != "key")
    grouped = cut_lineage(
        spans.groupBy("key").agg(F.collect_list(F.struct(*(c for c in spans.columns if c != "key"))).alias("spans")), "spans"
    )
    _, needed = split_by_keys(rows, "key", grouped.select("key"))
    longest = F.greatest(F.length("there"), F.length("wording"))
    return (
        needed.join(grouped, "key")
        .mapInArrow(_worded_spans, f"key {kinds['key']}, span struct<{span}>, there string")
        .select("key", "span.*", "there")
        .withColumn("similarity", 1 - F.levenshtein("there", "wording") / longest)
        .where(F.col("similarity") >= F.when(F.col("size") >= LONG_TEMPLATE, LEAST_SIMILARITY).otherwise(1.0))
        .select("key", "template", "label", "copy", F.col("first_word").cast("long"), F.col("last_word").cast("long"), "similarity")
    )


def _worded_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every span with the words that stand there."""
    for part in text_slices(batches, "text", 4 << 20):
        words, bounds = plain_words(part.column("text"))
        spelled = words.to_pylist()
        lists = part.column("spans")
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        spans = lists.flatten()
        first, last = (spans.field(name).to_numpy() + bounds[owner] for name in ("first_word", "last_word"))
        there = [" ".join(spelled[a : b + 1]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("key").take(pa.array(owner)), spans, pa.array(there, pa.string())], ["key", "span", "there"]
        )
