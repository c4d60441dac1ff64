"""Repairing the turn structure of chat transcripts.

A repaired conversation is empty or holds an optional system message and then
pairs of a user's and an assistant's message. Messages may be deleted, given
another role or inserted, each at a cost; the cheapest edits are looked for
among all, and of equally cheap ones those whose letters come first.

A message moves a conversation between four states: nothing yet, after the
system message, after a user's, after an assistant's. The edits are found by
Hirschberg's method: cost vectors over the four states are carried forward to
the middle of the conversation and backward from its end, the best crossing is
chosen, and both halves are solved in the same way. So the memory needed is in
proportion to the number of messages, at one letter each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_COST, RENAME_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
SPACE = " \t\n\x0b\f\r"
#: Messages of one conversation are first gathered by so many turns.
TURNS = 4096

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: State after a user's or an assistant's message is added; the state decides which one is due.
DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost of completing a conversation by inserted messages once its own are used up.
FINISH = {EMPTY: 0, SYSTEM: 2 * INSERT_COST, USER: INSERT_COST, ASSISTANT: 0}

#: A message's letter tells the initial of its role (o: any other) and its fault.
FAULTS = ("clean", "truncated", "blank", "duplicate")
ROLES = "suao"
LETTERS = {(r, f): chr(65 + 4 * i + k) for i, r in enumerate(ROLES) for k, f in enumerate(FAULTS)}


def _moves(role: str, fault: str) -> list[list[tuple[int, int, str]]]:
    """From each state, the states that one message can lead to, with the least cost and its first edits."""
    table = []
    for start in range(4):
        best = {}
        state, cost, inserted = start, 0, ""
        for _ in range(4):  # inserted messages come before the message itself
            options = [(state, DELETE_COST, "D")]
            if fault in ("clean", "truncated"):
                kept = TRUNCATED_COST if fault == "truncated" else 0
                options.append((DUE[state], RENAME_COST + kept, "R"))
                if role == "s" and state == EMPTY:
                    options.append((SYSTEM, kept, "K"))
                elif role != "s" and role == "?ua"[DUE[state] - 1]:
                    options.append((DUE[state], kept, "K"))
            for end, extra, letter in options:
                found = (cost + extra, inserted + letter)
                best[end] = min(best.get(end, found), found)
            state, cost, inserted = DUE[state], cost + INSERT_COST, inserted + "I"
        table.append([(end, *found) for end, found in best.items()])
    return table


MOVES = {letter: _moves(*kind) for kind, letter in LETTERS.items()}


def forward(messages: str, start: int) -> dict[int, tuple[int, int]]:
    """Per state reached: the least cost, and the place of its first edits among those of the other states.

    Edits end with the letter of a message, so none of two states' edits begins
    with the other's, and later letters cannot change their order.
    """
    reached = {start: (0, 0)}
    for message in messages:
        found = {}
        for state, (cost, place) in reached.items():
            for end, extra, edits in MOVES[message][state]:
                option = (cost + extra, place, edits)
                if end not in found or option < found[end]:
                    found[end] = option
        ordered = sorted(found, key=lambda end: found[end][1:])
        reached = {end: (found[end][0], place) for place, end in enumerate(ordered)}
    return reached


def backward(messages: str, after: dict[int, int]) -> dict[int, int]:
    """Per state before ``messages``, the least cost of them and of what comes ``after``."""
    for message in reversed(messages):
        after = {
            state: min(extra + after[end] for end, extra, _ in moves if end in after)
            for state, moves in enumerate(MOVES[message])
            if any(end in after for end, _, _ in moves)
        }
    return after


def cheapest_edits(messages: str) -> tuple[int, list[str]]:
    """The cost of the cheapest edits, and for each message its edit letter after those of inserted ones.

    A last entry holds the messages inserted at the end.
    """
    edits = []
    pending = [(messages, EMPTY, FINISH)]
    state = EMPTY
    while pending:
        part, start, after = pending.pop()
        if len(part) > 1:
            half = len(part) // 2
            reached, rest = forward(part[:half], start), backward(part[half:], after)
            crossing = min((c + rest[s], place, s) for s, (c, place) in reached.items() if s in rest)[2]
            pending += [(part[half:], crossing, after), (part[:half], start, {crossing: 0})]
        elif part:
            moves = [(extra + after[end], edit, end) for end, extra, edit in MOVES[part][start] if end in after]
            _, edit, state = min(moves)
            edits.append(edit)
    edits.append("I" * (FINISH[state] // INSERT_COST))
    return backward(messages, FINISH)[EMPTY], edits


def _own_columns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )


def message_letters(conversations: DataFrame) -> DataFrame:
    """Per conversation: its messages as letters in order, and the number of turns missing between its first and last.

    Only digests of texts are shuffled. Equal messages of a turn are counted
    before the shuffle, and a long conversation is gathered by stretches of turns
    first, so one that holds much of the table is worked on by many tasks until
    a letter a message is left.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    marks = conversations.select(
        "conv_id", "turn", "role", F.md5("text").alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(last == "", "blank").when(last.isin(".", "!", "?"), "clean").otherwise("truncated").alias("fault"),
    )
    turns = marks.groupBy(*marks.columns).agg(F.count(F.lit(1)).alias("copies"))
    message = ["conv_id", "role", "digest"]
    firsts = turns.groupBy(*message).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    renamed = firsts.where("n > 1").select("first", *(F.col(c).alias(f"first_{c}") for c in message))
    turns = turns.join(renamed, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in message], "left")
    again = F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first"))
    kinds = F.create_map(*(F.lit(x) for (r, f), letter in LETTERS.items() for x in (r + f, letter)))

    def letter(fault):
        return kinds[F.concat("initial", fault)]

    repeated = letter(F.when(F.col("fault") == "blank", "blank").otherwise("duplicate"))
    own = F.concat(F.when(again, repeated).otherwise(letter(F.col("fault"))),
                   F.repeat(repeated, (F.col("copies") - 1).cast("int")))

    def joined(rows):
        return F.array_join(F.transform(F.sort_array(F.collect_list(rows)), lambda x: x["letters"]), "")

    stretches = turns.groupBy("conv_id", F.floor(F.col("turn") / TURNS).alias("stretch")).agg(
        joined(F.struct("turn", "role", "digest", own.alias("letters"))).alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0))
    return stretches.groupBy("conv_id").agg(joined(F.struct("stretch", "letters")).alias("letters"), gaps.alias("gaps"))


def _ordered(conversations: DataFrame) -> DataFrame:
    """The letters of each conversation, followed by its messages in order, in one partition."""
    rows = _own_columns(conversations)
    letters = message_letters(rows)
    nothing = F.lit(None).cast("string")
    heads = letters.select("conv_id", F.lit(None).cast("bigint").alias("turn"), nothing.alias("role"),
                           nothing.alias("text"), "letters", "gaps", nothing.alias("digest"))
    rows = rows.select("*", nothing.alias("letters"), F.lit(None).cast("bigint").alias("gaps"),
                       F.md5("text").alias("digest"))
    order = ["conv_id", F.col("letters").isNull(), "turn", "role", "digest"]
    return heads.unionAll(rows).repartition("conv_id").sortWithinPartitions(*order).drop("digest")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's (id, letters, gaps, cost, edits) and then its repaired (role, text, turn) one by one."""
    edits, at = [], 0
    for batch in batches:
        for conv_id, turn, role, text, letters, gaps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if letters is not None:
                cost, edits = cheapest_edits(letters)
                at, state = 0, EMPTY
                yield "conversation", conv_id, letters, gaps, cost, edits
            else:
                for edit in edits[at]:
                    if edit == "K":
                        state = SYSTEM if role[0] == "s" else DUE[state]
                        yield "message", conv_id, role, text, turn, edit
                    elif edit != "D":
                        state = DUE[state]
                        yield "message", conv_id, ROLE[state], text if edit == "R" else "", turn, edit
                at += 1
            if at == len(edits) - 1:  # all messages are through
                for edit in edits[at]:
                    state = DUE[state]
                    yield "message", conv_id, ROLE[state], "", turn, edit
                at += 1


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Rows with the text and whole-number columns that ``schema`` names."""
    types = {"string": pa.string(), "bigint": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of all repaired conversations (columns ``conv_id, turn, role, text`` are read).

    Returns ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit`` (K kept,
    R given another role, I inserted). See ``repair_conversations`` for odd rows.
    """
    schema = "conv_id bigint, place bigint, role string, text string, edit string"

    def run(batches):
        rows = []
        for kind, conv_id, *rest in _replay(batches):
            if kind == "conversation":
                place = 0
                continue
            role, text, _, edit = rest
            rows.append({"conv_id": conv_id, "place": place, "role": role, "text": text, "edit": edit})
            place += 1
            if len(rows) == 4096:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)

    return _ordered(conversations).mapInArrow(run, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair (columns ``conv_id, turn, role, text`` are read).

    Returns per ``conv_id``: ``gaps`` (turn numbers missing between the first and
    the last), messages that are ``blank``, a ``duplicate`` of an earlier one or else
    ``truncated`` (they do not end in one of ``.!?``), ``illegal`` neighbours of
    roles, ``cost`` and ``audit`` letters of the edits, and ``repaired_sha256`` of the
    lines ``role:text``. Messages are taken by turn, null turns first, those of
    one turn by role and digest of the text. A null role or text is one space; rows
    without a ``conv_id`` are one conversation; an empty table gives no rows.
    """
    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")
    initials = {letter: role for (role, _), letter in LETTERS.items()}
    faults = {fault: [letter for (_, f), letter in LETTERS.items() if f == fault] for fault in FAULTS}
    legal = {"su", "ua", "au"}

    def run(batches):
        rows = []
        for kind, conv_id, *rest in _replay(batches):
            if kind == "message":
                line = f"{rest[0]}:{rest[1]}"
                digest.update((line if first else "\n" + line).encode())
                first = False
                continue
            if rows:
                rows[-1]["repaired_sha256"] = digest.hexdigest()
            if len(rows) == 4096:
                yield _batch(rows, schema)
                rows = []
            letters, gaps, cost, edits = rest
            roles = [initials[x] for x in letters]
            row = {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": "".join(edits)}
            row |= {fault: sum(map(letters.count, faults[fault])) for fault in FAULTS[1:]}
            row["illegal"] = sum(a + b not in legal for a, b in zip(roles, roles[1:]))
            rows.append(row)
            digest, first = hashlib.sha256(), True
        if rows:
            rows[-1]["repaired_sha256"] = digest.hexdigest()
            yield _batch(rows, schema)

    return _ordered(conversations).mapInArrow(run, schema)
