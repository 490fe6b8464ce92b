"""Conversations as training windows of a bounded token budget.

Turns are written with control strings around them and cut into windows at turn
borders: running sums of the turns' tokens say which span a turn falls into. Each
window repeats the system turn and a little of the history before its span, so
that an answer keeps its context. Only assistant turns of the span itself are
under the loss mask, so no answer is trained twice.

A conversation is worked on in parts of so many turn numbers (``PART_TURNS``), so
that one with a large share of all turns is spread over many tasks. The system
turn goes to all parts, the last turns of a part go to the next one as history.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
BUDGET, HISTORY_BUDGET, HISTORY_TURNS = 2048, 256, 2
PART_TURNS = 1024


def escape(text: Column) -> Column:
    """Text without control strings: ``<|`` gets a backslash inside, and one that
    has backslashes there gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def most_tokens(text: Column) -> Column:
    """As many byte-pair tokens as a text may come to: one for two letters from A to
    Z, one for any other ASCII character but a single space, and one for each byte
    beyond ASCII."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,2}|[^\sA-Za-z]|[^\S ]| (?= )")) + F.octet_length(text) - F.length(text)


def _in_parts(said: DataFrame, part_turns: int, history_turns: int) -> DataFrame:
    """Turns (c, t, role, raw) with their ``part``, the turn number it begins at,
    and ``guest``: the row repeats a turn of an earlier part."""
    number = F.coalesce("t", F.lit(0))
    said = said.withColumn("part", number - F.pmod(number, F.lit(part_turns)))
    own = F.struct("part", F.lit(False).alias("guest"))
    following = F.struct((F.col("part") + part_turns).alias("part"), F.lit(True).alias("guest"))
    late = (F.col("role") != "system") & (F.col("t") - F.col("part") >= part_turns - history_turns)
    placed = F.explode(F.when(late, F.array(own, following)).otherwise(F.array(own))).alias("at")
    columns = ["c", "t", "role", "raw", "exact", "part", "guest"]
    turns = said.select("c", "t", "role", "raw", "exact", placed).select("c", "t", "role", "raw", "exact", "at.*")
    # the system turn of conversations that have more than one part
    parted = (
        said.groupBy("c").agg(F.min(F.struct("t", "role")).alias("first"), F.min("part").alias("low"), F.collect_set("part").alias("parts"))
        .where((F.size("parts") > 1) & (F.col("first.role") == "system"))
        .select(F.col("c").alias("of"), F.col("first.t").alias("opening"), F.array_except("parts", F.array("low")).alias("parts"))
    )
    system = (
        said.where("role = 'system'").drop("part")
        .join(parted, F.col("c").eqNullSafe(F.col("of")) & F.col("t").eqNullSafe(F.col("opening")))
        .groupBy("c", "t", "role", "parts").agg(F.min(F.struct("raw", "exact")).alias("said")).select("c", "t", "role", "parts", "said.*")
        .withColumn("part", F.explode("parts")).withColumn("guest", F.lit(True))
    )
    return turns.select(*columns).unionAll(system.select(*columns))


def chat_windows(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = BUDGET,
    history_budget: int = HISTORY_BUDGET,
    history_turns: int = HISTORY_TURNS,
    part_turns: int = PART_TURNS,
    tokens: str | None = None,
) -> DataFrame:
    """One row per window: the conversation, ``part`` (the turn number at which
    its part begins), ``window`` (from 0 in each part), ``text``, ``repeated``
    (turns at its start that an earlier window had) and ``loss`` (start, from 1,
    and length of every assistant text to learn).

    A null role or text is empty, and a turn without a number comes before turn 0.
    Turns with one number follow their role and text; repeated rows are turns of
    their own. An empty table gives no window. A turn above half the budget left
    beside system turn and history has a window to itself, and only such a turn
    can exceed the budget, because texts are never cut. A conversation can hold a
    system turn at any place; the first one is retained if it opens it (or a part, after a gap in the numbers).
    """
    said = turns.select(
        F.col(conversation).alias("c"), F.col(turn).alias("t"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("raw"),
        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("exact"),
    )
    said = _in_parts(said, part_turns, history_turns)
    head = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    said = (
        said.withColumn("head", F.length(head)).withColumn("body", escape(F.col("raw")))
        .withColumn("line", F.concat(head, F.col("body"), F.lit(TURN_END)))
        .withColumn("tokens", F.coalesce(F.col("exact") + most_tokens(F.concat(head, F.lit(TURN_END))), most_tokens(F.col("line"))))
    )
    order = Window.partitionBy("c", "part").orderBy("t", "role", "raw")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = lambda name: F.first(name).over(so_far)
    opens = (F.row_number().over(order) == 1) & (F.col("role") == "system")
    said = said.withColumn("opens", opens).withColumn("upto", F.sum("tokens").over(so_far))
    said = said.withColumn("system", F.when(first("opens") & ~F.col("opens"), first("line")).otherwise(""))
    room = F.lit(budget - history_budget) - F.when(first("opens"), first("tokens")).otherwise(0)
    # what each turn takes of its window; a part has few enough turns to be gone through for each
    taken = F.collect_list(F.when(F.col("opens") | F.col("guest"), 0).otherwise(F.col("tokens")).cast("long")).over(so_far)
    said = said.withColumn("room", room).withColumn("taken", taken)
    fill = lambda window, full: F.struct(window.cast("int").alias("window"), full.cast("long").alias("full"))
    said = said.withColumn("window", F.aggregate(
        "taken", fill(F.lit(0), F.lit(0)),
        lambda at, size: F.when((at["full"] > 0) & (at["full"] + size > F.col("room")), fill(at["window"] + 1, size)).otherwise(fill(at["window"], at["full"] + size)),
        lambda at: at["window"],
    )).drop("taken")
    earlier = F.array(*[
        F.when(
            ~F.lag("opens", k, True).over(order) & (F.col("upto") - F.col("tokens") - F.lag("upto", k).over(order) + F.lag("tokens", k).over(order) <= history_budget),
            F.lag("line", k).over(order),
        )
        for k in range(history_turns, 0, -1)
    ])
    said = said.withColumn("history", F.array_compact(earlier)).withColumn("at", F.row_number().over(order)).where("not guest")
    inside = Window.partitionBy("c", "part", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    said = said.withColumn("before", F.coalesce(F.sum(F.length("line")).over(inside), F.lit(0)))
    learnt = F.when(F.col("role") == "assistant", F.struct((F.col("before") + F.col("head") + 1).alias("start"), F.length("body").alias("length")))
    windows = said.groupBy("c", "part", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"),
        F.array_sort(F.collect_list(learnt)).alias("loss"),
        F.min(F.struct("at", "system", "history")).alias("first"),
    )
    again = F.concat(F.filter(F.array("first.system"), lambda line: line != ""), F.col("first.history"))
    windows = windows.withColumn("again", again).withColumn("shift", F.length(F.array_join("again", "")))
    return windows.select(
        F.col("c").alias(conversation),
        "part",
        "window",
        F.concat(F.array_join("again", ""), F.array_join(F.col("lines.line"), "")).alias("text"),
        F.size("again").alias("repeated"),
        F.transform("loss", lambda s: F.struct((s["start"] + F.col("shift")).cast("int").alias("start"), s["length"].alias("length"))).alias("loss"),
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """Turns written in a window, without the repeated ones, as an array of
    (role, text) with control strings restored."""
    parts = F.split(text, r"<\|im_start\|>")
    parts = F.slice(parts, repeated + 2, F.greatest(F.size(parts) - repeated - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(TURN_END))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    return F.transform(parts, turn)


def read_learnt(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window, with control strings restored."""
    return F.transform(loss, lambda s: unescape(F.substr(text, s["start"], s["length"])))
