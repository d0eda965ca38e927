"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has at most one system message, then turns of a user and
an assistant.  Each message may be kept, get another role or go, and empty ones
may be added.  These choices form a lattice: a node is a place between messages
and the role before it, an arc an edit with a whole-numbered cost.  An auction
finds the cheapest way through.

A conversation of any length is cut into short runs.  They are solved apart,
then joined by what crossing each costs, so only joining and the final reading
of the texts go through a conversation in order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.store import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
#: The longest run of messages that is solved at once.
RUN = 32
NEVER = 1 << 30

# States: what stands before a place.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The state after the role that must come next.
NEXT = (USER, USER, ASSISTANT, USER)
#: What it costs to end a conversation in each state.
ENDS = (0, 2 * INSERT, INSERT, 0)
_FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_FAULTS = {"-": "blank", "=": "duplicate"}


@lru_cache(None)
def _arcs(code: str, state: int) -> list[tuple[str, int, int]]:
    """The edits possible before or at a message: letter in ASCII order, cost, and how far the node moves.

    ``code`` is the role's initial, upper-case if the text is truncated, or
    ``-`` for blank and ``=`` for repeated messages, which must go.
    """
    arcs = [("D", DELETE, 4), ("I", INSERT, NEXT[state] - state)]
    if code not in _FAULTS:
        more = TRUNCATED if code.isupper() else 0
        if (code.lower(), state) in _FOLLOWS:
            arcs.append(("K", KEEP + more, 4 + _FOLLOWS[code.lower(), state] - state))
        arcs.append(("R", REROLE + more, 4 + NEXT[state] - state))
    return arcs


class Auction:
    """Cheapest edits of a run of messages by an auction among the nodes of its lattice.

    Prices never exceed the true cost from a node to an exit.  A path grows along
    arcs that its end can afford; where there is none, the end's price rises to
    the best offer and the path shrinks by one node.  Once the path reaches an
    exit, the prices of its nodes are true costs.
    """

    def __init__(self, codes: str, exits: tuple[int, ...]):
        self.arcs = [_arcs(code, state) for code in codes for state in range(4)]
        self.prices = [0] * len(self.arcs) + list(exits)
        self.settled = [False] * len(self.arcs) + [True] * 4

    def settle(self, node: int) -> int:
        """The cost of the cheapest edits from ``node`` to an exit; there must be a way."""
        prices, path = self.prices, [node]
        while not self.settled[path[-1]]:
            end = path[-1]
            offer, to = min((cost + prices[end + move], end + move) for _, cost, move in self.arcs[end])
            if prices[end] < offer:
                prices[end] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for end in path:
            self.settled[end] = True
        return prices[node]

    def trace(self, node: int) -> str:
        """The edits on the cheapest way from ``node``; of equally cheap ones, the least in ASCII order."""
        edits = []
        self.settle(node)
        while node < len(self.arcs):
            for letter, cost, move in self.arcs[node]:
                # A tight arc counts once the price behind it is settled too.
                if self.prices[node] == cost + self.prices[node + move] == cost + self.settle(node + move):
                    edits.append(letter)
                    node += move
                    break
        return "".join(edits)


@lru_cache(1 << 14)
def crossing_costs(codes: str) -> list[int]:
    """The least cost of a run from each state before it to each state after it (16 numbers)."""
    costs = []
    for before in range(4):
        for after in range(4):
            system = (before, after) == (START, SYSTEM) and "s" in codes.lower()
            if after in (USER, ASSISTANT) or before == after or system:
                exits = tuple(0 if state == after else NEVER for state in range(4))
                costs.append(Auction(codes, exits).settle(before))
            else:
                costs.append(NEVER)
    return costs


@lru_cache(1 << 14)
def run_edits(codes: str, exits: tuple[int, ...]) -> list[str]:
    """The edits of a run for each state before it, if going on from each state after it costs ``exits``."""
    auction = Auction(codes, exits)
    return [auction.trace(state) for state in range(4)]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def _mapper(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, most: int = 1 << 22):
    """Let ``work`` turn rows into rows; they leave in batches of at most 1,000 rows and about ``most`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in work(_rows(batches)):
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(rows) == 1000 or size > most:
                yield _batch(rows, schema)
                rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return run


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut ordered messages into runs; the place of a run is that of its first message."""
    place, codes = None, []
    for *at, code in rows:
        if place and (at[0] != place[0] or len(codes) == RUN):
            yield *place, "".join(codes), crossing_costs("".join(codes))
            codes = []
        place = at if not codes else place
        codes.append(code)
    if codes:
        yield *place, "".join(codes), crossing_costs("".join(codes))


def _exit_costs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Walk each conversation's runs from the last to the first, adding what it costs to go on after each."""
    conversation, ahead = (), ENDS
    for *place, codes, costs in rows:
        if (place[0],) != conversation:
            conversation, ahead = (place[0],), ENDS
        yield *place, codes, ahead
        ahead = [min(costs[4 * before + after] + ahead[after] for after in range(4)) for before in range(4)]
        ahead = tuple(cost - min(ahead) for cost in ahead)  # only differences decide, and small prices settle sooner


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *place, codes, ahead in rows:
        yield *place, codes, run_edits(codes, tuple(ahead))


def _edit(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the planned edits to the texts; a run's plan comes before its first message."""
    conversation, state, plans, codes, edits = None, START, deque(), "", ""

    def added(letters: str) -> Iterator[tuple]:
        nonlocal state
        for _ in letters:
            state = NEXT[state]
            yield conversation[0], None, "I", None, None, ROLES[state], ""

    def ended() -> Iterator[tuple]:
        yield from added("I" * (ENDS[state] // INSERT))

    for conv_id, turn, role, text, run, plan in rows:
        if (conv_id,) != conversation:
            yield from ended()
            conversation, state = (conv_id,), START
        if plan is not None:
            plans.append((run, plan))
            continue
        if not codes:
            codes, plan = plans.popleft()
            edits = plan[state]
        code, codes = codes[0], codes[1:]
        letters = edits.lstrip("I")
        yield from added(edits[: len(edits) - len(letters)])
        edit, edits = letters[0], letters[1:]
        fault = _FAULTS.get(code, "truncated" if code.isupper() else None)
        if edit == "D":
            yield conv_id, turn, edit, fault, role, None, None
            continue
        state = NEXT[state] if edit == "R" else _FOLLOWS[code.lower(), state]
        yield conv_id, turn, edit, fault, role, ROLES[state] if edit == "R" else role, text
    yield from ended()


def edited_messages(messages: DataFrame) -> DataFrame:
    """The edits that repair all conversations at the least cost: one row per message, kept or not, and per added one.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Messages follow each other by turn, null first, and within a turn by
    role and a digest of the text.  Returns ``conv_id``, ``turn``, ``edit`` (K kept,
    R given another role, D deleted, I inserted), ``fault`` (blank, duplicate,
    truncated or null), ``old_role``, ``role`` and ``text``; the last two are null if
    deleted.  A conversation's rows lie in order in one partition.

    Blank messages and those whose role and text came before must go.  A truncated
    one, whose last character ends no sentence, costs more to keep.  A null role
    or text counts as empty.  Roles count by their initial, ``u``, ``a`` or ``s``.
    Null ids form a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("u", "a", "s"), initial).otherwise("o")
    code = F.when(end == "", "-").when(end.isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    counts = rows.groupBy("conv_id", "turn", "role", "digest", code.alias("code")).agg(F.count("*").alias("copies"))
    counts = saved(counts, "message-codes")
    first = counts.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).getField("turn").alias("first")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    place = ["conv_id", "turn", "role", "digest", "copy"]
    each = counts.join(first, same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    repeats = (F.col("code") != "-") & ((F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("first")))
    coded = saved(each.select(*place, F.when(repeats, "=").otherwise(F.col("code")).alias("code")), "messages")

    kind = dict(messages.dtypes)["conv_id"]
    fields = f"conv_id {kind}, turn long, role string, digest binary, copy long, codes string"
    empty = coded.limit(0).toArrow().schema
    base = [empty.field(name) for name in place] + [pa.field("codes", pa.string())]
    costs = [*base, pa.field("costs", pa.list_(pa.int32()))]
    runs = coded.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(
        _mapper(_cut, pa.schema(costs)), f"{fields}, costs array<int>"
    )
    backwards = ["conv_id", *(F.desc(name) for name in place[1:])]
    priced = runs.repartition("conv_id").sortWithinPartitions(*backwards).mapInArrow(
        _mapper(_exit_costs, pa.schema(costs)), f"{fields}, costs array<int>"
    )
    plans = priced.repartition(*place).mapInArrow(
        _mapper(_plan, pa.schema([*base, pa.field("plan", pa.list_(pa.string()))])), f"{fields}, plan array<string>"
    )
    # Copies of a message are alike, so their order doesn't matter; plans come first.
    both = rows.withColumns({"copy": F.lit(None).cast("long"), "codes": F.lit(None).cast("string"), "plan": F.lit(None).cast("array<string>")})
    both = both.unionByName(plans.withColumn("text", F.lit(None).cast("string")))
    both = both.repartition("conv_id").sortWithinPartitions(*place[:4], F.asc_nulls_last("copy"))
    strings = ["edit", "fault", "old_role", "role", "text"]
    result = pa.schema([*base[:2], *(pa.field(name, pa.string()) for name in strings)])
    return both.select("conv_id", "turn", "role", "text", "codes", "plan").mapInArrow(
        _mapper(_edit, result), f"conv_id {kind}, turn long, " + ", ".join(f"{name} string" for name in strings)
    )


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    conversation, turns, counts = None, [], {}
    illegal = cost = 0
    before, audit, digest = None, [], hashlib.sha256()
    written = False

    def row() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        faults = (counts.get(name, 0) for name in ("blank", "duplicate", "truncated"))
        return *conversation, gaps, *faults, illegal, cost, "".join(audit), digest.hexdigest()

    for conv_id, turn, edit, fault, old_role, role, text in rows:
        if (conv_id,) != conversation:
            if conversation:
                yield row()
            conversation, turns, counts = (conv_id,), [], {}
            illegal = cost = 0
            before, audit, digest, written = None, [], hashlib.sha256(), False
        audit.append(edit)
        cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0] if turns else turn, turn, turns[2] + 1 if turns else 1]
            counts[fault] = counts.get(fault, 0) + 1
            cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
        if edit != "D":
            digest.update((("\n" if written else "") + f"{role}:{text}").encode())
            written = True
    if conversation:
        yield row()


def repair_report(edited: DataFrame) -> DataFrame:
    """Sum up :func:`edited_messages`, one row per conversation.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the faults, ``illegal`` neighbours whose roles may not follow each other.
    ``cost`` is that of all edits, ``audit`` their letters in order, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    kind = edited.schema["conv_id"]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = edited.select("conv_id").limit(0).toArrow().schema
    for name in numbers:
        schema = schema.append(pa.field(name, pa.int64()))
    for name in ("audit", "repaired_sha256"):
        schema = schema.append(pa.field(name, pa.string()))
    fields = f"conv_id {kind.dataType.simpleString()}, " + ", ".join(f"{name} long" for name in numbers)
    return edited.mapInArrow(_mapper(_report, schema), f"{fields}, audit string, repaired_sha256 string")
