"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from tripflow.llm.conversations import LETTERS, cheapest_edits, repair_conversations, repaired_messages


def search(messages, longest=3):
    """Cost and letters of the cheapest edits, by trying all with few inserted messages."""
    best = None
    gaps = len(messages) + 1
    for inserted in itertools.product(range(longest), repeat=gaps):
        for letters in itertools.product("DKR", repeat=len(messages)):
            for roles in itertools.product("ua", repeat=sum(inserted) + letters.count("R")):
                roles, cost, out, audit = list(roles), 5 * sum(inserted), "", ""
                for k, count in enumerate(inserted):
                    out += "".join(roles.pop() for _ in range(count))
                    audit += "I" * count
                    if k == len(messages):
                        break
                    (role, fault), letter = messages[k], letters[k]
                    audit += letter
                    cost += {"D": 2, "K": 0, "R": 1}[letter]
                    if letter != "D":
                        cost += {"clean": 0, "truncated": 5}.get(fault, 1000)
                        out += role if letter == "K" else roles.pop()
                if re.fullmatch("(s?(ua)+)?", out) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_and_first_of_all(seed):
    rng = np.random.default_rng(seed)
    kinds = list(LETTERS)
    weights = [4 if k[1] == "clean" else 1 for k in kinds]
    chosen = rng.choice(len(kinds), rng.integers(0, 4), p=np.array(weights) / sum(weights))
    messages = [kinds[i] for i in chosen]
    cost, edits = cheapest_edits("".join(LETTERS[m] for m in messages))
    assert (cost, "".join(edits)) == search(messages)


def test_long_conversation_is_solved_like_a_short_one():
    turns = LETTERS["u", "clean"] + LETTERS["a", "clean"]
    cost, edits = cheapest_edits(turns * 20_000 + LETTERS["u", "clean"] * 2)
    assert cost == 1 and "".join(edits) == "K" * 40_001 + "R"


def test_faults_and_repaired_messages(spark):
    # made-up chat turns: a repeated row, null turn, null text, unknown role, clashing column names
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "And"),
            (2, None, "user", None), (3, 0, "tool", "Data."), (3, 1, "assistant", "So."), (None, 0, "user", "Who?"),
            (None, 1, "user", "Who?"), (4, 7000, "user", "Yes."), (4, 0, "user", "Yes.")]
    chats = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id int, turn int, role string, text string, gaps string, n int")
    found = {r.conv_id: r for r in repair_conversations(chats).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (4, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert (found[3].illegal, found[3].audit) == (1, "RK")
    assert (found[None].duplicate, found[None].cost, found[None].audit) == (1, 4, "DD")
    assert (found[4].gaps, found[4].duplicate) == (6999, 1)
    messages = [tuple(r) for r in repaired_messages(chats).where("conv_id = 3").orderBy("place").collect()]
    assert messages == [(3, 0, "user", "Data.", "R"), (3, 1, "assistant", "So.", "K")]
    assert repair_conversations(chats.where("conv_id > 9")).count() == 0
