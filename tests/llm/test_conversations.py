"""Conversation repair against trying all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

from gantry.llm.conversations import RUN, edited_messages, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Edits by cost, then letters: a search over (messages done, initials so far), which only needs the last one or two initials."""
    seen, faults = set(), []
    for role, text in rows:
        blank = not text.strip(" \t\n\x0b\x0c\r")
        open_end = not blank and text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?"
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if open_end else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, lines = heapq.heappop(heap)
        short = (at, initials if len(initials) < 2 else "." + initials[-1])
        if short in done:
            continue
        done.add(short)
        if at == len(rows) and SOUND.fullmatch(initials):
            return faults, cost, audit, lines
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, initials + role[0], lines + (role + ":",)))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, initials, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, initials + (role[:1] or "?"), lines + (f"{role}:{text}",)))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, initials + other[0], lines + (f"{other}:{text}",)))
        heap = [entry for entry in heap if any(SOUND.fullmatch(entry[3] + rest) for rest in ("", "a", "ua"))]
        heapq.heapify(heap)
    raise AssertionError


def made_up(lengths, seed=1):
    random.seed(seed)
    rows = []
    for conversation, length in enumerate(lengths):
        turn = random.randrange(3)
        for _ in range(length):
            role = random.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = random.choice(["Yes.", "No!", f"t{random.random()}.", f"t{random.random()}? \n", "open", "", " \t", None])
            rows.append((conversation, turn, role, text))
            turn += random.choice([1, 1, 1, 2])
    return rows


def check(spark, rows):
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, code string")
    found = {row.conv_id: row for row in repair_report(edited_messages(frame)).collect()}
    together = {}
    for conversation, turn, role, text in rows:
        together.setdefault(conversation, []).append((turn, role or "", text or ""))
    assert set(found) == set(together)
    for conversation, messages in together.items():
        turns = [turn for turn, *_ in messages]
        initials = [role[:1] for _, role, _ in messages]
        faults, cost, audit, lines = cheapest([tuple(rest) for _, *rest in messages])
        row = found[conversation]
        assert (row.cost, row.audit) == (cost, audit), messages
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == max(turns) - min(turns) + 1 - len(set(turns))


def test_edits_are_the_cheapest_and_least(spark):
    check(spark, made_up([*range(1, 12)] * 15))


def test_long_conversations_are_joined_from_runs(spark):
    lengths = [RUN, RUN + 1, 3 * RUN - 1, 1, 5 * RUN]
    check(spark, made_up(lengths, seed=5))


def test_repeated_rows_null_turns_and_ids(spark):
    rows = [(None, None, "user", "Hi."), (None, 1, "assistant", "Yo."), *[(7, 2, "user", "Again.")] * 70, (7, 3, "assistant", "Ok.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in repair_report(edited_messages(frame)).collect()}
    assert (found[None].audit, found[None].gaps, found[None].cost) == ("KK", 0, 0)
    assert found[7].audit == "K" + "D" * 69 + "K" and found[7].duplicate == 69 and found[7].illegal == 69
    assert repair_report(edited_messages(frame.limit(0))).count() == 0
