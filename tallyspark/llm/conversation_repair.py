"""Repair conversations whose turns are missing, doubled, cut off or wrongly labelled, with the fewest changes.

A sound conversation is a system turn, if any, followed by rounds of a user and an assistant turn.  A
generalised LR parser reads the turns of a conversation and may delete one, give it another role or insert an
empty one, each at a price.  It follows all stacks at once; stacks that come to be equal are merged,
and the cheapest way to reach them survives, of equally cheap ones the one whose edits read first in ASCII order.

A conversation may hold a large share of all turns.  So the turns are sorted over all tasks and parsed in
pieces of bounded length, each from every stack it could begin with.  Only a small table per piece is then
needed to choose the way through the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyspark.llm.batches import map_columns
from tallyspark.llm.tables import written

# Stacks of the parser: s, u and a stand for turns by their role's initial, R for all rounds so far.
STACKS = ("", "s", "u", "su", "R", "sR", "Ru", "sRu")
REDUCTIONS = (("ua", "R"), ("RR", "R"))
ACCEPTED = ("", "R", "sR")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # prices

INITIALS = "sua"
SOUND, CUT_OFF, BLANK, DUPLICATE = range(4)  # first fault of a turn
PIECE = 1 << 16  # turns parsed together
VISIBLE = r"[^\x20\x09-\x0D]"
SORTED_CHARACTERS = 64


def shift(stack: str, initial: str) -> str | None:
    """The stack after a turn, reduced; None if no sound conversation begins that way."""
    stack += initial
    for pattern, result in REDUCTIONS:
        if stack.endswith(pattern):
            stack = stack[: -len(pattern)] + result
    return stack if initial and stack in STACKS else None


def next_initial(stack: str) -> str:
    """Whose turn may be inserted on a stack."""
    return "a" if stack.endswith("u") else "u"


@lru_cache(maxsize=None)
def moves(stack: str, symbol: int) -> tuple[tuple[str, int, str], ...]:
    """``edits, price, new stack`` of every way to deal with one turn, inserts before it included."""
    fault, initial = symbol // 4, (INITIALS + " ")[symbol % 4]
    extra = TRUNCATED if fault == CUT_OFF else 0
    found: dict[str, tuple[int, str]] = {}
    for inserts in range(3):
        edits, price = "I" * inserts, INSERT * inserts
        ways = [("D", DELETE, stack)]
        if fault not in (BLANK, DUPLICATE):
            ways += [("K", extra, shift(stack, initial)), ("R", REROLE + extra, shift(stack, next_initial(stack)))]
        for edit, cost, new in ways:
            if new is not None and (new not in found or (price + cost, edits + edit) < found[new]):
                found[new] = (price + cost, edits + edit)
        stack = shift(stack, next_initial(stack))
    return tuple((edits, price, new) for new, (price, edits) in found.items())


@lru_cache(maxsize=100_000)
def advance(tops: tuple[tuple[str, int], ...], symbol: int) -> tuple[tuple[tuple[str, int], ...], int, dict[str, tuple[str, str]]]:
    """Read one turn on all stacks at once.

    ``tops`` has every stack with its price, in ASCII order of the edits that lead there.  Returns the same for the
    stacks after the turn, prices less the smallest one; that smallest one; and each stack's link: the one before, and the edits between.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for rank, (stack, price) in enumerate(tops):
        for edits, cost, new in moves(stack, symbol):
            way = (price + cost, rank, edits)
            if new not in best or way < best[new]:
                best[new] = way
    least = min(price for price, _, _ in best.values())
    order = sorted(best, key=lambda stack: best[stack][1:])
    links = {stack: (tops[best[stack][1]][0], best[stack][2]) for stack in order}
    return tuple((stack, best[stack][0] - least) for stack in order), least, links


def parse(symbols: str, start: str) -> tuple[list[tuple[str, int]], list[dict[str, tuple[str, str]]]]:
    """Stacks with their prices after a piece that begins on ``start``, in ASCII order of their edits, and all links."""
    tops, total, links = ((start, 0),), 0, []
    for symbol in symbols:
        tops, least, link = advance(tops, int(symbol, 16))
        total += least
        links.append(link)
    return [(stack, price + total) for stack, price in tops], links


def finish(stack: str) -> int:
    """How many turns must be inserted at the end."""
    inserts = 0
    while stack not in ACCEPTED:
        stack = shift(stack, next_initial(stack))
        inserts += 1
    return inserts


def choose_way(pieces: list[list[list[tuple[str, int]]]]) -> tuple[int, list[str]]:
    """The price of a whole conversation, and the stack at the start of each piece and at the end.

    ``pieces`` has, for every piece and every stack of :data:`STACKS` it may begin with, the result of :func:`parse`.
    """
    ahead = {stack: INSERT * finish(stack) for stack in STACKS}
    choices = []
    for ends in reversed(pieces):
        # The edits of a piece end with those of its last turn, so none begins with another's: their order decides ties.
        best = {start: min((price + ahead[end], rank, end) for rank, (end, price) in enumerate(ways)) for start, ways in zip(STACKS, ends)}
        ahead = {start: price for start, (price, _, _) in best.items()}
        choices.append({start: end for start, (_, _, end) in best.items()})
    way = [""]
    for choice in reversed(choices):
        way.append(choice[way[-1]])
    return ahead[""], way


def edits_between(symbols: str, start: str, end: str, last: bool) -> tuple[list[str], list[list[str]]]:
    """For every turn of a piece, the edits up to it and the roles that they give to inserted and relabelled turns.

    The last piece of a conversation has one entry more: the turns inserted at the end.
    """
    _, links = parse(symbols, start)
    edits, stack = [], end
    for link in reversed(links):
        stack, edit = link[stack]
        edits.append(edit)
    edits.reverse()
    if last:
        edits.append("I" * finish(end))
    roles = []
    for i, edit in enumerate(edits):
        given = []
        for letter in edit:
            if letter in "IR":
                given.append(ROLES[next_initial(stack)])
                stack = shift(stack, next_initial(stack))
            elif letter == "K":
                stack = shift(stack, INITIALS[int(symbols[i], 16) % 4])
        roles.append(given)
    return edits, roles


def sorted_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations in order, numbered by ``place``, with their first fault and ``symbol``, written to the shared folder.

    Within a conversation they go by ``turn`` (nulls first), then role, the first characters of the text, and a hash of it.
    The sort is spread over all tasks, equal turns too.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    keys = [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, SORTED_CHARACTERS), F.xxhash64("text")]
    placed = rows.repartitionByRange(*keys, F.monotonically_increasing_id()).sortWithinPartitions(*keys)
    visible = F.regexp_like("text", F.lit(VISIBLE))
    cut_off = ~F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    fault = F.when(~visible, BLANK).when(cut_off, CUT_OFF).otherwise(SOUND).alias("fault")
    return written(placed.select("*", F.monotonically_increasing_id().alias("place"), fault), "conversation-turns")


def with_duplicates(placed: DataFrame) -> DataFrame:
    """``conv_id, place, turn, symbol`` of all turns; those whose role and text came before in their conversation are duplicates."""
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("first"))
    marked = placed.select("conv_id", "place", "turn", "role", "fault").join(first.select("first"), F.col("place") == F.col("first"), "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "", 3).otherwise((F.instr(F.lit(INITIALS), initial) + 3) % 4)
    return marked.select("conv_id", "place", "turn", F.hex(fault * 4 + kind).alias("symbol"))


def _pieces(symbols: DataFrame) -> DataFrame:
    """``conv_id, first, symbols``: stretches of at most :data:`PIECE` neighbouring turns of a conversation."""
    listed = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    grouped = symbols.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(listed.alias("turns"))
    return grouped.select("conv_id", F.get("turns", F.lit(0))["place"].alias("first"), F.array_join("turns.symbol", "").alias("symbols"))


def _out_of_place(initials: str) -> int:
    """Neighbouring turns that no sound conversation has."""
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))


def _initials(symbols: str) -> str:
    return "".join((INITIALS + " ")[int(symbol, 16) % 4] for symbol in symbols)


def choose_repairs(pieces: DataFrame) -> DataFrame:
    """``conv_id, starts, cost, illegal, way``: how to get through every conversation.

    ``starts`` has the first place of each piece, ``way`` the stack there and the one at the end.
    """
    end = StructType([StructField("stack", StringType()), StructField("price", LongType())])
    outputs = [StructField("ends", ArrayType(ArrayType(end))), StructField("illegal", LongType())]

    def parse_all() -> Callable:
        def parsed(pieces: list[str]) -> tuple[list, list]:
            ends = [[[{"stack": s, "price": p} for s, p in parse(piece, start)[0]] for start in STACKS] for piece in pieces]
            return ends, [_out_of_place(_initials(piece)) for piece in pieces]

        return parsed

    key = F.struct("conv_id", "first", F.left("symbols", F.lit(1)).alias("head"), F.right("symbols", F.lit(1)).alias("tail"))
    parsed = map_columns(pieces.select(key.alias("piece"), "symbols"), parse_all, outputs)
    listed = F.array_sort(F.collect_list(F.struct("piece.first", "piece.head", "piece.tail", "illegal", "ends"))).alias("pieces")

    def choose() -> Callable:
        def repairs(conversations: list) -> tuple[list, list, list]:
            chosen = [choose_way([[[tuple(end.values()) for end in ends] for ends in piece["ends"]] for piece in c]) for c in conversations]
            borders = [sum(_out_of_place(_initials(a["tail"] + b["head"])) for a, b in zip(c, c[1:])) for c in conversations]
            illegal = [border + sum(piece["illegal"] for piece in c) for border, c in zip(borders, conversations)]
            return [price for price, _ in chosen], illegal, [way for _, way in chosen]

        return repairs

    tables = parsed.groupBy("piece.conv_id").agg(listed)
    outputs = [StructField("cost", LongType()), StructField("illegal", LongType()), StructField("way", ArrayType(StringType()))]
    key = F.struct("conv_id", F.col("pieces.first").alias("starts")).alias("conversation")
    return map_columns(tables.select(key, "pieces"), choose, outputs).select("conversation.*", "cost", "illegal", "way")


def trace_edits(pieces: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, first, edits, roles`` of every piece, as :func:`edits_between` gives them."""
    steps = repairs.select("way", F.size("starts").alias("n"), F.posexplode("starts").alias("i", "first"))
    steps = steps.select("first", F.get("way", F.col("i")).alias("start"), F.get("way", F.col("i") + 1).alias("end"), (F.col("i") + 1 == F.col("n")).alias("last"))

    def trace() -> Callable:
        return lambda *columns: tuple(zip(*(edits_between(*row) for row in zip(*columns)))) or ([], [])

    joined = pieces.join(steps, "first").select(F.struct("conv_id", "first").alias("piece"), "symbols", "start", "end", "last")
    outputs = [StructField("edits", ArrayType(StringType())), StructField("roles", ArrayType(ArrayType(StringType())))]
    return map_columns(joined, trace, outputs).select("piece.*", "edits", "roles")


def apply_edits(placed: DataFrame, traced: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, slot, turn, role, text, edit``, in order of place and slot."""
    each = traced.select("conv_id", "first", F.posexplode(F.arrays_zip("edits", "roles")).alias("i", "e"))
    each = each.select("conv_id", (F.col("first") + F.col("i")).alias("place"), "e.edits", "e.roles")
    inserted = each.where("edits like 'I%'").select(
        "conv_id", "place", F.posexplode(F.slice("roles", 1, F.length(F.regexp_extract("edits", "^I*", 0)))).alias("slot", "role")
    )
    inserted = inserted.select("conv_id", "place", "slot", F.lit(None).cast("long").alias("turn"), "role", F.lit("").alias("text"), F.lit("I").alias("edit"))
    # Turns inserted at a conversation's end have the place after its last turn, and no turn of their own.
    edit = F.right("edits", F.lit(1))
    new_role = F.when(edit == "R", F.try_element_at("roles", F.lit(-1)))
    old = each.where(edit.isin("K", "R")).select("place", edit.alias("edit"), new_role.alias("new_role"))
    kept = placed.join(old, "place").select(
        "conv_id", "place", F.lit(len(STACKS)).alias("slot"), "turn", F.coalesce("new_role", "role").alias("role"), "text", "edit"
    )
    return kept.unionByName(inserted)


def repair(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair, in order of ``place`` and ``slot``.

    Columns: ``conv_id, place, slot, turn, role, text, edit``; edit is K for a turn kept as it was, R for one with a new
    role and I for an inserted one, which has an empty text and no ``turn``.  Blank turns and those whose role and text came
    before in their conversation are always deleted, null texts being blank.  A null or unknown role is replaced or its turn deleted.
    Turns without a ``conv_id`` form one conversation.  Other columns are ignored.  No turns give no turns.
    """
    return _repaired(turns)[0]


def _repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    placed = sorted_turns(turns)
    symbols = written(with_duplicates(placed), "turn-symbols")
    pieces = written(_pieces(symbols), "conversation-pieces")
    repairs = written(choose_repairs(pieces), "conversation-repairs")
    traced = written(trace_edits(pieces, repairs), "conversation-edits")
    return apply_edits(placed, traced), symbols, repairs, traced


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: hash of the conversation's ``role:text`` lines.

    A hash is computed from front to back, so all text of a conversation passes through one task, a line at a time.
    """
    lines = repaired.select("conv_id", "place", "slot", F.concat("role", F.lit(":"), "text").alias("line"))
    rows = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "slot").select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        ids.append(current)
                        hashes.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(hashes, pa.string())], names=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return rows.mapInArrow(run, StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did, one row per ``conv_id`` of ``conversations``.

    Counts each turn's first fault: ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (doesn't end in a full
    stop, question or exclamation mark).  ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbours
    that no sound conversation has.  ``cost`` is the price of the repair and ``audit`` its edits: K for keep, R for a new role, D for delete,
    I for insert.  Conversations without turns have zeros, no edits and the hash of an empty text.
    """
    repaired, symbols, repairs, traced = _repaired(turns)
    fault = F.floor(F.conv("symbol", 16, 10).cast("int") / 4)
    counts = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": CUT_OFF}
    faults = symbols.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(fault == code).alias(name) for name, code in counts.items()],
    )
    edits = F.array_sort(F.collect_list(F.struct("first", F.array_join("edits", "").alias("edits"))))
    audits = traced.groupBy("conv_id").agg(F.array_join(edits["edits"], "").alias("audit"))
    report = conversations.select("conv_id").distinct()
    for part in (faults, repairs.select("conv_id", "illegal", "cost"), audits, digests(repaired)):
        named = part.withColumnRenamed("conv_id", "_id")
        report = report.join(named, report["conv_id"].eqNullSafe(named["_id"]), "left").drop("_id")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts, "illegal", "cost")]
    return report.select(
        "conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
