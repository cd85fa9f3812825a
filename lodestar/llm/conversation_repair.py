"""Cheapest repair of conversations whose turns are lost, empty, repeated, cut off or out of turn.

A sound conversation is an optional system turn and then user and assistant in turn.
The role and fault of each turn are one letter, so a conversation is a word, its
signature.  Signatures are sorted by their ends, where equal ends are one path of a
suffix-shared automaton (DAWG).  The cost to go and the best first edit are worked out
once per node of it and state of the grammar, and serve every conversation that ends so.

Edits are letters too: ``K`` keeps a turn (free), ``R`` gives it the role that is due
(2), ``D`` deletes it (3; empty and repeated turns must go), ``I`` inserts an empty turn
of the role that is due (2).  A turn that is cut off and stays costs 1 more.  Of equally
cheap repairs the one whose letters come first in ASCII is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodestar.session import cut_lineage

#: States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due in each state, and the state after it.
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Where a turn may stand as it is: the state after it, by its role's initial and the state before it.
FITS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
SOUND_PAIRS = frozenset({"su", "ua", "au"})
#: Signature letter of a turn that must go, and of a role with another initial than s, u or a.
GONE, OTHER = "x", "o"
_SPACE = "\t\n\x0b\x0c\r "
_NEVER = 1 << 62

#: For each state: cost to go, best first edit, state after that edit.
Node = tuple[tuple[int, str, int], ...]


def _with_inserts(node: list[tuple[int, str, int]]) -> Node:
    for _ in range(2):  # a system turn alone takes two inserts
        node = [min(own, (2 + node[DUE[state][1]][0], "I", DUE[state][1])) for state, own in enumerate(node)]
    return tuple(node)


#: What follows the last turn: a conversation may end before its first turn or after an assistant's.
END = _with_inserts([(0, "", START), (_NEVER, "", SYSTEM), (_NEVER, "", USER), (0, "", ASSISTANT)])


def node_before(letter: str, ahead: Node) -> Node:
    """The node of a turn, given the node of all that follows it."""
    found = []
    for state in range(4):
        options = [(3 + ahead[state][0], "D", state)]
        if letter != GONE:
            cut_off = int(letter.isupper())
            due = DUE[state][1]
            options.append((2 + cut_off + ahead[due][0], "R", due))
            kept = FITS.get((letter.lower(), state))
            if kept is not None:
                options.append((cut_off + ahead[kept][0], "K", kept))
        found.append(min(options))
    return _with_inserts(found)


def cheapest_repairs(endings: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature; signatures come reversed and sorted.

    The path of the signature before is kept from its end up to where the next one
    parts from it.  So a node that neighbours share is computed once, and memory
    holds a single path.
    """
    before, path = "", [END]
    for ending in endings:
        shared = len(before) if ending == before else len(commonprefix((before, ending)))
        del path[shared + 1:]
        for letter in ending[shared:]:
            path.append(node_before(letter, path[-1]))
        before = ending
        edits, state, left = [], START, len(ending)
        while edit := path[left][state][1]:
            edits.append(edit)
            state = path[left][state][2]
            left -= edit != "I"
        yield path[-1][START][0], "".join(edits)


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a repaired conversation has."""
    state = START
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "K":
            state = FITS[role[:1], state]
        elif edit != "D":
            role, state = DUE[state]
        if edit != "D":
            yield edit, role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, chars: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches that end after about ``chars`` characters."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > chars:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _mapped(df: DataFrame, per_row: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``mapInArrow`` of a generator over rows as tuples; ``schema`` names the columns that it gives."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(per_row(_rows(batches)), arrow), schema)


def _turns(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under plain names; a null role or text counts as one space."""
    blank = F.lit(" ")
    return df.select(F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                     F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))


def _order(text: str = "text") -> list[Column]:
    """Places turns of one number by role and text; a text's beginning and digest stand for the whole."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.left(F.col(text), F.lit(32)), F.md5(text)]


def _summary(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        first = last = None
        numbers, counts, illegal, before, signature = 0, {"b": 0, "d": 0, "t": 0, "": 0}, 0, None, []
        for _, turn, initial, fault in turns:
            if turn is not None:
                first = turn if first is None else first
                numbers += turn != last
                last = turn
            counts[fault] += 1
            illegal += before is not None and before + initial not in SOUND_PAIRS
            before = initial
            letter = initial if initial in ("s", "u", "a") else OTHER
            signature.append(GONE if fault in ("b", "d") else letter.upper() if fault else letter)
        gaps = 0 if first is None else last - first + 1 - numbers
        yield conversation, gaps, counts["b"], counts["d"], counts["t"], illegal, "".join(reversed(signature))


def plan_repairs(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Returns ``key``; ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` (role and
    text said before) and ``truncated`` turns (no full stop, question or exclamation
    mark at the end), each turn counting for its first fault; ``illegal`` (neighbours
    whose roles may not follow each other); ``cost``, and ``audit``, the edits in order.
    Turns are taken by number, null first; those of one number by role and text.  A null
    role or text counts as one space, null is a key like any other, other columns are
    ignored, and an empty table gives an empty result.

    Only one letter per turn leaves the task that reads a conversation, so a very long
    one needs little memory.  Conversations are then dealt out by the end of their
    signatures; those with the same signature may be spread over several tasks.
    """
    end = F.right(F.rtrim(F.col("text"), F.lit(_SPACE)), F.lit(1))
    narrow = _turns(df, key, turn, role, text).select(
        "conversation", "turn", "role", F.left(F.col("text"), F.lit(32)).alias("opening"), F.md5("text").alias("digest"),
        end.alias("end")).repartition("conversation")
    said = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("end") == "", "b").when(F.col("nth") > 1, "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise(""))
    judged = (narrow.withColumn("nth", F.row_number().over(said))
              .sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "opening", "digest", "nth")
              .select("conversation", "turn", F.left(F.col("role"), F.lit(1)).alias("initial"), fault.alias("fault")))
    kind = narrow.schema["conversation"].dataType.simpleString()
    facts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    found = cut_lineage(_mapped(judged, _summary, f"conversation {kind}, {facts}, ending string"))

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []

        def endings() -> Iterator[str]:
            for row in rows:
                held.append(row)
                yield row[-1]

        for plan in cheapest_repairs(endings()):
            yield held.pop()[:-1] + plan

    # A signature that very many conversations share spreads over several ranges.
    dealt = (found.withColumn("salt", F.xxhash64("conversation")).repartitionByRange("ending", "salt")
             .sortWithinPartitions("ending").drop("salt"))
    return _mapped(dealt, repair, f"conversation {kind}, {facts}, cost bigint, audit string").withColumnRenamed("conversation", key)


def _with_audits(df: DataFrame, repairs: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation, role, text`` in the order of ``plan_repairs``; each conversation begins with its audit, without a role."""
    turns = _turns(df, key, turn, role, text)
    audits = repairs.select(F.col(key).alias("conversation"), F.lit(None).cast("long").alias("turn"),
                            F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    return (audits.union(turns).repartition("conversation")
            .sortWithinPartitions("conversation", F.col("role").isNotNull(), *_order()).select("conversation", "role", "text"))


def _apply(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    """Each conversation with its repaired turns."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        _, role, audit = next(turns)
        if role is None:
            yield conversation, repaired(audit, ((r, t) for _, r, t in turns))


def apply_repairs(df: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired conversations: ``key``, ``place`` (from 0), ``edit`` (K, R or I), ``role`` and ``text``.

    ``repairs`` comes from ``plan_repairs`` over the same turns; conversations that it lacks are left out.
    """
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in _apply(found):
            for place, said in enumerate(turns):
                yield conversation, place, *said

    ordered = _with_audits(df, repairs, key, turn, role, text)
    kind = ordered.schema["conversation"].dataType.simpleString()
    return _mapped(ordered, rows, f"conversation {kind}, place bigint, edit string, role string, text string").withColumnRenamed(
        "conversation", key)


def repaired_digests(df: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """``key`` and ``repaired_sha256``, the digest of a repaired conversation's lines ``role:text``.

    Read as a stream, so a conversation of any length needs the memory of one turn.
    """
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in _apply(found):
            digest = hashlib.sha256()
            for place, (_, speaker, said) in enumerate(turns):
                digest.update(f"{chr(10) * (place > 0)}{speaker}:{said}".encode())
            yield conversation, digest.hexdigest()

    ordered = _with_audits(df, repairs, key, turn, role, text)
    kind = ordered.schema["conversation"].dataType.simpleString()
    return _mapped(ordered, rows, f"conversation {kind}, repaired_sha256 string").withColumnRenamed("conversation", key)
