"""Conversation repair against a search over all repairs, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from matchlake.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, piece string"


def best_repair(initials, faults):
    """The cheapest and then least repair among all that insert at most one turn more than there are."""
    found = []

    def go(turn, roles, cost, audit, inserted):
        if cost > 4 * len(initials) or not re.fullmatch("s?(ua)*u?", roles):
            return
        if turn == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted <= len(initials):
            for role in "ua":
                go(turn, roles + role, cost + 3, audit + "I", inserted + 1)
        if turn < len(initials):
            go(turn + 1, roles, cost + 4, audit + "D", inserted)
            if faults[turn] not in "bd":
                extra = 3 * (faults[turn] == "t")
                go(turn + 1, roles + initials[turn], cost + extra, audit + "K", inserted)
                for role in "ua":
                    go(turn + 1, roles + role, cost + 3 + extra, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return min(found)


def test_search_finds_the_least_of_the_cheapest_repairs():
    draw = random.Random(3)
    for _ in range(300):
        turns = draw.randint(0, 5)
        initials = "".join(draw.choices("sua-", k=turns))
        faults = "".join(draw.choices("....tbd", k=turns))
        assert conversations.cheapest_edits(initials, faults) == best_repair(initials, faults), (initials, faults)


def test_a_worked_example():
    # System, user, user, cut-off answer: the second question gets an answer before it.
    assert conversations.cheapest_edits("suua", "...t") == (6, "KKIKK")
    turns, state = conversations.apply_edits(["system", "user", "user", "assistant"], list("pqrs"), "KKIKK")
    assert [t["role"][0] + t["text"] for t in turns] == ["sp", "uq", "a", "ur", "as"]


def _rows(draw, conv_id, turns):
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "Long. " * 40 + "x."]
    roles = ["user", "assistant", "user", "assistant", "system", "", None]
    return [(conv_id, draw.choice([None, *range(turns)]), draw.choice(roles), draw.choice(texts), "other") for _ in range(turns)]


def _joined(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.part):
        got = out.setdefault(r.conv_id, [None, []])
        got[0] = got[0] or tuple(r[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
        got[1] += [f"{t.role}:{t.text}" for t in r.turns]
    return out


def test_conversations_in_pieces_are_repaired_like_whole_ones(spark):
    draw = random.Random(5)
    rows = [row for c in [None, *range(25)] for row in _rows(draw, c, draw.randint(1, 30))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole = _joined(conversations.repair_conversations(turns).collect())
    pieces = conversations.repair_conversations(turns, piece_turns=4).collect()
    assert max(r.parts for r in pieces) > 3
    assert _joined(pieces) == whole
    assert len(whole) == 26

    for conv_id, (found, repaired) in whole.items():
        given = sorted(
            ((r[1] is not None, r[1] or 0, r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv_id)
        )
        seen, faults = set(), ""
        for _, _, role, text in given:
            last = text.rstrip(" \t")[-1:]
            faults += "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
            seen.add((role, text))
        initials = "".join(role[:1] or "-" for _, _, role, _ in given)
        assert found[1:4] == (faults.count("b"), faults.count("d"), faults.count("t"))
        assert found[5:] == conversations.cheapest_edits(initials, faults)
        numbers = {n for known, n, _, _ in given if known}
        assert found[0] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in repaired))


def test_report_hashes_the_repaired_lines_and_knows_lost_conversations(spark, monkeypatch):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hello.", ""), (2, 4, "assistant", " ", "")], SCHEMA
    )
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    got = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    assert got[1].audit == "KK" and got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (got[2].blank, got[2].cost, got[2].audit) == (1, 4, "D")
    assert (got[3].blank, got[3].cost, got[3].audit) == (0, 0, "")
    assert got[2].repaired_sha256 == got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversations.repair_report(turns.limit(0), ids.limit(0)).collect() == []
