"""Finding faults in conversations and repairing them with the cheapest edits.

A good conversation is a system turn or none, then pairs of a user's and an assistant's
turn.  Turns can be kept, deleted, given another role, or inserted.

What the best edits are depends only on each turn's role and fault, one letter a turn, and
those for the end of a conversation don't depend on its beginning.  So conversations are
reduced to distinct signatures, and these are sorted by their reversed letters: signatures
with a common end follow each other and share the nodes of an automaton that is built from
the end.  For every node and every state of the grammar the cost to the end and the next
edit are worked out once.  Of all nodes, only those of the current signature are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

#: Costs of the edits; keeping a turn is free.  A truncated turn that stays costs more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Turns whose letters are joined at first, so that no long conversation is gathered by turns.
STRETCH = 4096

# States of the grammar: nothing yet, after the system's, a user's or an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

#: The state after a user's or an assistant's turn is put where it is due.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)

#: The state after a turn is kept, for the roles that may stand there.
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})

_WHITE_SPACE = " \t\n\v\f\r"

#: For every state the cost to the end and the next edit.
Node = tuple[tuple[float, str], ...]


def checked_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation, numbered from 1 by ``place``, with the first ``fault``
    that each has: blank, duplicate, truncated or null.

    Turns are in the order of ``turn``, nulls first, then of role and text.  A null role or
    text counts as one space.  A duplicate has the role and text of an earlier turn; a
    truncated turn doesn't end with a full stop, exclamation or question mark.  ``new_turn``
    tells where the turn number is another than before, ``legal`` whether the role may follow
    the one before.  Columns but ``conv_id``, ``turn``, ``role`` and ``text`` are left out.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial, before = F.substring("role", 1, 1), F.lag(F.substring("role", 1, 1)).over(in_order)
    written = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        filled.repartition("conv_id")
        .withColumn("copy", F.row_number().over(equal))
        .select(
            "conv_id",
            F.row_number().over(in_order).alias("place"),
            "turn",
            "role",
            "text",
            fault.alias("fault"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
            (before.isNull() | F.concat(before, initial).isin("su", "ua", "au")).alias("legal"),
        )
    )


def _signatures(checked: DataFrame) -> DataFrame:
    """The counts of every conversation's faults, and its turns as one letter each: the role's
    initial, a capital if truncated, or ``-`` for a turn that must go."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )
    faults = ("blank", "duplicate", "truncated")
    stretches = checked.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"))))["letter"], "").alias("letters"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in faults),
        F.count_if(~F.col("legal")).alias("illegal"),
    )
    return stretches.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*faults, "illegal")),
        F.array_join(F.sort_array(F.collect_list(F.struct("stretch", "letters")))["letters"], "").alias("signature"),
    )


def _settled(options: list[dict[str, float]]) -> Node:
    """The best of the options of every state once turns may also be inserted, which leads to
    another state of the same node.  Equal costs go to the first letter: no letter leads to two
    states, so that gives the least of the equally cheap sequences."""
    costs = [min(option.values(), default=float("inf")) for option in options]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[after]) for cost, after in zip(costs, _NEXT, strict=True)]
    inserted = [{**option, "I": INSERT + costs[after]} for option, after in zip(options, _NEXT, strict=True)]
    return tuple(min((cost, edit) for edit, cost in option.items()) for option in inserted)


#: The end of every conversation: nothing at all or an assistant's turn may come last.
_END: Node = _settled([{"": 0}, {}, {}, {"": 0}])


def _before(letter: str, rest: Node) -> Node:
    """The node of a turn followed by ``rest``."""
    options = [{"D": DELETE + rest[state][0]} for state in range(4)]
    if letter != "-":
        kept = TRUNCATED if letter.isupper() else 0
        for state, option in enumerate(options):
            option["R"] = REROLE + kept + rest[_NEXT[state]][0]
            if letter.lower() in _KEPT[state]:
                option["K"] = kept + rest[_KEPT[state][letter.lower()]][0]
    return _settled(options)


def _edits(nodes: list[Node], signature: str) -> tuple[str, str]:
    """The cheapest edits, and the role that each gives: ``u``, ``a``, or ``-`` for none."""
    edits, roles, state, left = [], [], _START, len(signature)
    while edit := nodes[left][state][1]:
        given = "-"
        if edit == "K":
            state = _KEPT[state][signature[len(signature) - left].lower()]
        elif edit != "D":
            state = _NEXT[state]
            given = "u" if state == _USER else "a"
        edits.append(edit)
        roles.append(given)
        left -= edit != "I"
    return "".join(edits), "".join(roles)


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits for signatures that come sorted by their reversed letters."""
    nodes, before = [_END], ""
    for batch in batches:
        repairs = []
        for backwards in batch["backwards"].to_pylist():
            del nodes[len(commonprefix([before, backwards])) + 1 :]
            for letter in backwards[len(nodes) - 1 :]:
                nodes.append(_before(letter, nodes[-1]))
            before = backwards
            repairs.append((backwards[::-1], int(nodes[-1][_START][0]), *_edits(nodes, backwards[::-1])))
        columns = zip(*repairs, strict=True) if repairs else [[]] * 4
        types = (pa.string(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
            ["signature", "cost", "audit", "roles"],
        )


def repair_plan(checked: DataFrame) -> DataFrame:
    """One row for every conversation of :func:`checked_turns`: how many turn numbers are
    missing (``gaps``), how many turns are ``blank``, ``duplicate``, ``truncated`` or follow a
    role that they may not follow (``illegal``), and the cheapest repair.

    ``cost`` is that of all edits, ``audit`` their initials in order: Keep, Delete, Rerole,
    Insert.  Blank and duplicate turns must be deleted.  Of equally cheap repairs the one with
    the least audit in ASCII order is taken.  ``roles`` has the role that each edit gives.
    """
    found = cut_lineage(_signatures(checked), "signatures")
    backwards = found.select(F.reverse("signature").alias("backwards")).distinct()
    repairs = (
        backwards.repartitionByRange("backwards")
        .sortWithinPartitions("backwards")
        .mapInArrow(_repairs, "signature string, cost long, audit string, roles string")
    )
    return found.join(repairs, "signature").drop("signature")


def repaired_turns(checked: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of :func:`checked_turns` after the edits of :func:`repair_plan`: ``conv_id``,
    ``place`` (rising, with gaps), ``role`` and ``text``, which is empty for inserted turns."""
    letters = F.transform(
        F.sequence(F.lit(1), F.length("audit")),
        lambda i: F.struct(F.substr("audit", i, F.lit(1)).alias("edit"), F.substr("roles", i, F.lit(1)).alias("given")),
    )
    edits = plan.where("audit <> ''").select("conv_id", F.posexplode(letters).alias("new_place", "made")).select("conv_id", "new_place", "made.*")
    so_far = Window.partitionBy("conv_id").orderBy("new_place")
    placed = edits.withColumn("place", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role"))
    return (
        placed.where("edit <> 'D'")
        .join(checked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
        .select("conv_id", F.col("new_place").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    )


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the lines of every conversation, whose turns come one after another."""

    def rows() -> Iterator[tuple[int, str]]:
        for batch in batches:
            yield from zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True)

    def hashes() -> Iterator[dict[str, object]]:
        for conversation, lines in groupby(rows(), key=lambda row: row[0]):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield {"conv_id": conversation, "sha256": digest.hexdigest()}

    for some in batched(hashes(), 4096):
        yield pa.RecordBatch.from_pylist(list(some))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation's ``role:text`` lines in the order of ``place``, read as
    a stream, so that no conversation is held as a whole."""
    return (
        turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_hashes, "conv_id long, sha256 string")
    )
