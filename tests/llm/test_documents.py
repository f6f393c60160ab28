"""Every operation on documents, against plain Python on rows that the tests build.

All texts here are made up for the tests, except Python's own help texts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from factorlens.llm.contamination import contamination
from factorlens.llm.fuzzy_lines import repeated_lines, without_lines
from factorlens.llm.licenses import NOTICES, license_scan
from factorlens.llm.links import split_by_keys
from factorlens.llm.mixing import mixed_documents, word_count
from factorlens.llm.near_duplicates import near_duplicates
from factorlens.llm.packing import best_fit, packed_tokens
from factorlens.llm.quality import good_documents, quality_report
from factorlens.llm.repeated_passages import _unpacked, without_repeats
from factorlens.llm.toxicity import ToxicityChain
from factorlens.llm.words import text_slices

#: Extra columns named like columns that the operations use themselves.
SCHEMA = "doc_id long, text string, source string, key string, node long, size string, words string"


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(words)]


def texts() -> list[str | None]:
    long = prose(1, 60_000, 50_000)
    shared = prose(2, 70)
    base = prose(3, 200)
    changed = list(base)
    changed[100] = "other"
    return [
        None,
        "",
        "  \n\t ",
        "one",
        " ".join(base),
        " ".join(base).upper(),
        " ".join(changed),
        " ".join(long),
        " ".join([*prose(4, 120), *shared, *prose(5, 80)]),
        " ".join([*shared, *prose(6, 40)]) + "\nUnder the MIT License; under the mit license",
        "so so so so so so so so so so so so so so so " * 10,
        "Apache License, Version 2.0 and cc-by-nc é ünder # $ <b>\n\nsame line\nsame line\n",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["a", "b", None]
    rows = [(i, text, sources[i % 3], "k", 7, "s", "w") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_quality_counts(documents):
    found = by_id(quality_report(documents))
    assert len(found) == len(texts())
    for i, text in enumerate(texts()):
        words, row = spaced(text), found[i]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j in range(len(words) - 2) if runs[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if spaced(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    kept = good_documents(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, row in found.items() if row.kept}


def test_real_prose_is_kept_in_any_script(spark):
    """Python's help texts, as they are and in Cyrillic letters; and one sentence with a
    new number each time, which the base rules let pass."""
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувжщыз")
    help_texts = [text for text in topics.values() if len(text) >= 500]
    form = " ".join(f"Page {i} of {i} has {i} words." for i in range(2000))
    rows = [*help_texts, *(text.lower().translate(cyrillic) for text in help_texts), form]
    found = by_id(quality_report(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")))
    sound = [row.kept for i, row in found.items() if i < len(rows) - 1 and not row.base_failed]
    assert len(sound) > 100 and np.mean(sound) > 0.97
    assert not found[len(rows) - 1].base_failed and not found[len(rows) - 1].kept


def test_repeated_passages(documents):
    found, seen = by_id(without_repeats(documents)), {}
    for i, text in enumerate(texts()):
        words = spaced(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, w in enumerate(windows) if seen.get(w, i) < i for k in range(13)}
        for window in windows:
            seen.setdefault(window, i)
        assert found[i].kept == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert found[9].n_removed == 70


def test_benchmark_passages(spark, documents):
    part = " ".join(prose(2, 70)[20:45])
    items = [("long", part), ("short", "the MIT license"), ("absent", " ".join(prose(99, 30))), ("none", None), ("blank", " "), ("short2", "the mit license")]
    found = by_id(contamination(documents, spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(texts()):
        words, hit, names = plain(text), set(), set()
        for name, item in items:
            wanted = plain(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[j : j + size]) for j in range(len(wanted) - size + 1)} if size else set()
            starts = [j for j in range(len(words) - size + 1) if tuple(words[j : j + size]) in windows]
            hit |= {j + k for j in starts for k in range(size)}
            names |= {name} if starts else set()
        assert (found[i].n_words, found[i].n_hit, list(found[i]["items"])) == (len(words), len(hit), sorted(names))


def test_edited_benchmark_item_is_near(spark):
    item = prose(21, 200)
    copy = [word if i % 8 else "changed" for i, word in enumerate(item)]
    rows = [(0, " ".join(copy)), (1, " ".join(prose(22, 300))), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(contamination(documents, spark.createDataFrame([("long", " ".join(item))], "item_id string, text string")))
    assert [(found[i].n_hit, list(found[i].near_items)) for i in range(3)] == [(0, ["long"]), (0, []), (0, [])]


def test_licenses(documents):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = by_id(license_scan(documents))
    for i, text in enumerate(texts()):
        words = plain(text)
        places = sorted(
            (j, label) for label, phrase in phrases.items() for j in range(len(words)) if words[j : j + len(phrase.split())] == phrase.split()
        )
        row = found[i]
        assert (row.n_words, row.n_phrases) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.phrase_labels == sorted({label for _, label in places})
        assert set(row.phrase_labels) <= set(row.labels) and 0 <= row.score <= 1


def test_edited_license_text_is_found(spark):
    notice = (
        "Permission to use, copy, modify, and/or distribute this program for any purpose with or without any fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    )
    documents = spark.createDataFrame([(1, " ".join(prose(1, 30)) + " " + notice)], "doc_id long, text string")
    (row,) = license_scan(documents).collect()
    assert row.labels == ["isc"] and 0.8 <= row.score < 1


def test_license_text_with_words_added_in_the_middle_is_found(spark):
    notice = dict(NOTICES[5:])["isc"].split()
    text = " ".join([*prose(1, 30), *notice[:15], "at home or at work", *notice[15:], *prose(2, 30)])
    (row,) = license_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.labels == ["isc"] and 0.8 <= row.score < 1


def test_different_single_words_are_not_copies(spark):
    documents = spark.createDataFrame([(i, f"word{i}") for i in range(3000)], "doc_id long, text string")
    assert near_duplicates(documents).where("doc_id <> class_id").count() == 0


def test_near_duplicates(documents):
    classes = {i: row.class_id for i, row in by_id(near_duplicates(documents)).items()}
    assert classes == {i: 4 if i in (5, 6) else i for i in range(len(texts()))}


def test_near_duplicates_need_four_fifths(spark):
    base = prose(8, 400)
    rows = [(0, " ".join(base))]
    for i, share in enumerate((0.02, 0.05, 0.5), 1):
        words = list(base)
        for at in random.Random(i).sample(range(400), int(400 * share)):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].class_id for i in range(4)] == [0, 0, 0, 3]


def test_parities_never_exclude_similar_texts():
    """One edit changes two of the bits at most, so twice the edits bound them."""
    from factorlens.llm.near_duplicates import PARITIES, _parities

    draw = np.random.default_rng(2)
    for length in (5, 60, 400, 3000):
        words = draw.integers(0, 2**63, length).astype(np.uint64)
        words[length // 2 :] = words[: length - length // 2]  # repeated words
        for edits in (1, length // 10, length // 5):
            changed = list(words)
            for _ in range(edits):
                at, kind = draw.integers(len(changed)), draw.integers(3)
                if kind == 0:
                    del changed[at]
                else:
                    changed[at : at + kind - 1] = [np.uint64(draw.integers(2**63))]
            bounds = np.array([0, length, length + len(changed)])
            a, b = _parities(np.concatenate([words, np.array(changed, np.uint64)]), bounds).to_pylist()
            assert len(a) == PARITIES
            assert sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True)) <= 2 * edits


def test_mix(documents):
    rows = mixed_documents(documents, word_count(F.col("text"))).collect()
    sizes = {s: sum(len(spaced(t)) for i, t in enumerate(texts()) if i % 3 == j) for j, s in enumerate(["a", "b", None])}
    total = 1.5 * sum(sizes.values())
    targets, free = {}, {"a": 5, "b": 2, None: 1}
    while free:
        rest = total - sum(targets.values())
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if shares[s] > 2 * sizes[s]]
        targets |= {s: 2.0 * sizes[s] for s in over} if over else shares
        free = {s: w for s, w in free.items() if over and s not in over}
    assert len(rows) == len(texts())
    for row in rows:
        assert row.target == pytest.approx(targets[row.document.source]) and 0 <= row.copies <= 2
        assert row.source_size == sizes[row.document.source]
    again = mixed_documents(documents.repartition(5), word_count(F.col("text"))).collect()
    assert {r.document.doc_id: r.copies for r in rows} == {r.document.doc_id: r.copies for r in again}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 90 + 1), "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_count(F.col("text")))
    for row in mixed.groupBy("document.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, abs=91)


def test_packed_tokens_round_trip(documents):
    rows = packed_tokens(documents, row_length=512).collect()
    pieces: dict[int, list] = {}
    for row in rows:
        ids, places = np.frombuffer(row.tokens, "<i4"), np.frombuffer(row.positions, "<i4")
        assert len(ids) == len(places) == 512 and row.segment_ends[-1] == row.n_tokens
        for doc, at, start, end in zip(row.doc_ids, row.doc_offsets, row.segment_ends, row.segment_ends[1:], strict=False):
            assert places[start:end].tolist() == list(range(end - start))
            pieces.setdefault(doc, []).append((at, ids[start:end]))
    from factorlens.llm import packing

    encoding = _encoding(packing.SPLIT_PATTERN)
    for i, text in enumerate(texts()):
        ids = [x for _, part in sorted(pieces.get(i, []), key=lambda p: p[0]) for x in part.tolist()]
        assert encoding.decode(ids) == (text or "")


def test_long_white_space_is_packed(spark):
    """Runs of white space that the tokeniser can't take in one piece."""
    from factorlens.llm import packing

    long = [" " * 1_000_000, "a" + " \n" * 500_000 + "b", "\u3000" * 250_000 + "end"]
    rows = packed_tokens(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).collect()
    pieces = [
        (doc, at, np.frombuffer(row.tokens, "<i4")[start:end].tolist())
        for row in rows
        for doc, at, start, end in zip(row.doc_ids, row.doc_offsets, row.segment_ends, row.segment_ends[1:], strict=False)
    ]
    encoding = _encoding(packing.SPLIT_PATTERN)
    for i, text in enumerate(long):
        assert encoding.decode([x for doc, _, part in sorted(pieces) if doc == i for x in part]) == text


def _encoding(pattern):
    import base64
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_best_fit_chooses_the_fullest_row():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    free: list[int] = []
    for size in sorted(lengths.tolist(), reverse=True):
        fitting = [room for room in free if room >= size]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 100) - size)
    packed = best_fit(lengths, 100)
    assert sorted(i for row in packed for i in row) == list(range(400))
    assert sorted(100 - int(lengths[row].sum()) for row in packed) == sorted(free)


def test_fuzzy_lines(spark):
    line = prose(11, 60)
    near = [*line[:30], "changed", *line[31:]]
    rows = [
        (0, "Menu | Home\n" + " ".join(line)),
        (1, "menu - home\n" + " ".join(prose(12, 60))),
        (2, " ".join(near) + "\n---\n---\n"),
        (3, None),
        (4, ""),
        (5, "MENU home\nMENU home"),
        (5, "MENU home\nMENU home"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines(documents)
    assert {i: (row.n_lines, list(row.removed)) for i, row in by_id(found).items()} == {
        0: (2, []), 1: (2, [0]), 2: (4, [0]), 3: (0, []), 4: (1, []), 5: (2, [0, 1])
    }
    left = by_id(without_lines(documents, found))
    assert (left[1].text, left[2].text, left[3].text) == (" ".join(prose(12, 60)), "---\n---\n", None)


@pytest.mark.parametrize("size", [12, 40, 150])
def test_most_lines_with_a_changed_word_are_found(spark, size):
    rows = []
    for i in range(200):
        line = prose(i, size)
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[: size // 2], "changed", *line[size // 2 + 1 :]]))]
    found = by_id(repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(not found[i].removed for i in range(0, 400, 2))
    assert np.mean([len(found[i].removed) for i in range(1, 400, 2)]) > 0.95


def test_short_lines_with_one_long_word_are_compared_with_each_other(spark):
    lines = ["international bank a", "international zone 12", "international zone 13", "国際的な銀行の窓口は三番です", "国際的な銀行の窓口は四番です"]
    found = by_id(repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")))
    assert [len(found[i].removed) for i in range(5)] == [0, 0, 1, 0, 1]


def test_toxicity_on_unseen_documents(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words = prose(i, draw.randrange(5, 200), 400)
        bad, toxic = i % 3 == 0, i % 5 == 0
        words += ["spam"] * bad + [draw.choice(["vileness", "vilely", "nasty"])] * toxic
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([*labels[:600], (900, None, 1)], "doc_id long, quality int, toxic int")
    scores = by_id(ToxicityChain.fit(documents, labelled, ["quality", "toxic"]).score(documents))
    assert len(scores) == 902
    right = [(scores[i].quality > 0.5) == q and (scores[i].toxic > 0.5) == t for i, q, t in labels[600:]]
    assert np.mean(right) > 0.95
    assert scores[900].toxic == scores[901].toxic < 0.5


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert ToxicityChain.fit(documents, labels, ["toxic"]).score(documents).collect() == [(1, 0.5)]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    frames = [
        quality_report(none), good_documents(none), without_repeats(none), contamination(none, items), license_scan(none),
        near_duplicates(none), mixed_documents(none, word_count(F.col("text"))), packed_tokens(none), repeated_lines(none),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)
    assert contamination(documents, items).where("n_hit > 0").count() == 0


def test_repetitive_items_and_texts(spark):
    """Each of 1,600 equal windows would list all places of its word."""
    rows = [(0, "a " * 20_000), (1, "a b " * 5_000), (2, "a " * 9 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("x", "a " * 1_600), ("y", "A, " * 12), ("z", "b a " * 300)], "item_id string, text string")
    found = by_id(contamination(docs, items))
    assert [(found[i].n_hit, found[i]["items"]) for i in range(3)] == [(20_000, ["x", "y"]), (10_000, ["z"]), (0, [])]


def test_many_license_phrases_in_one_text(spark):
    text = "so cc by nc it is " * 10_000
    found = license_scan(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (found[0].n_phrases, found[0].first_word, found[0].last_word) == (10_000, 1, 6 * 9_999 + 1)
    assert found[0].phrase_labels == ["cc-by-nc"] and found[1].n_phrases == 0


def test_few_megabytes_of_text_are_taken_apart_at_once():
    """Words take some 40 times the memory of their text."""
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 2_000] * 1_000 + [None]})
    slices = list(text_slices([batch], "text"))
    assert sum(part.num_rows for part in slices) == 1_001
    assert max(part.num_rows for part in slices) * 10_000 <= 5 << 20


def test_the_sketch_of_windows_leaves_room_in_a_task():
    assert _unpacked({}).nbytes <= 64 << 20


def test_rows_are_split_by_keys_without_python(spark):
    rows = spark.range(1000).selectExpr("nullif(id, 7) as id", "id as text")
    others, wanted = split_by_keys(rows, "id", spark.range(0, 1000, 100))
    assert {row.id for row in wanted.collect()} >= set(range(0, 1000, 100))
    assert wanted.count() < 20
    assert sorted(row.text for row in others.union(wanted).collect()) == list(range(1000))
    assert "InArrow" not in others._jdf.queryExecution().toString()
