"""Chat transcripts as training texts of limited size, with a loss mask.

A conversation longer than the budget becomes several windows of whole turns.
Each later window repeats the opening system turn and the turns that start
within ``history`` tokens before it, so the model sees what it answers to;
repeated turns carry no loss, so every assistant text is a target exactly once.
The system turn and the history are taken off the budget.  The running sum of
the other turns' tokens is cut into stretches of half of what is left, and a
turn belongs to the stretch in which it starts.  A turn longer than a stretch
has a window of its own, so the others never fill more than two stretches.

A turn is written ``<|role|>text<|end|>``.  ``<|`` and ``|>`` inside a role or
text are broken by a backslash and backslashes are doubled, so no text can end
a turn or open another, and reading back gives the texts as they were.
Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
BUDGET = 1024
HISTORY = 256
# Bytes of UTF-8 text that count as one token of the budget.
TOKEN_BYTES = 4


def escaped(text: Column) -> Column:
    """``text`` without any of the template's marks."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    text = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window of each conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``window`` (ascending), ``text``, ``repeated`` (turns at its start that an
    earlier window has too) and ``targets``: start (from 0) and length, in
    characters, of every assistant text to learn.  A null role or text counts
    as empty and gives a turn all the same.  Equal turn numbers are ordered by
    role and text, repeated rows stay, and rows without conv_id are left out.
    A window holds at most ``budget`` tokens, but for a turn that is too long
    for it: turns are never cut.  Such a turn is the only new one of its
    window; a system turn that leaves no room makes this so for all.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.ceil(F.octet_length("text") / TOKEN_BYTES) + 2
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumn("place", F.row_number().over(in_order))
    opening = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("size", F.when(opening, 0).otherwise(size)).withColumn(
        "stretch", F.greatest(F.lit(1), F.floor((budget - history - F.coalesce(F.max(F.when(opening, size)).over(whole), F.lit(0))) / 2)))
    before = F.sum("size").over(so_far) - F.col("size")
    rows = rows.withColumn("before", before).withColumn(
        "window", 2 * F.floor(F.col("before") / F.col("stretch")) + (F.col("size") > F.col("stretch")).cast("int"))
    # The system turn goes with the first of the others.
    first = F.min(F.when(~opening, F.col("window"))).over(whole)
    rows = rows.withColumn("window", F.when(opening, F.coalesce(first, F.lit(0))).otherwise(F.col("window")))
    # Last window first: a frame that only grows costs one step a turn, however long the conversation.
    later = Window.partitionBy("conv_id").orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.min(F.struct("before", "window")).over(later))
    recent = F.col("next").isNotNull() & ~opening & (F.col("before") >= F.col("next.before") - history)
    # The opening system turn goes to every later window, recent turns to the next one.
    own = F.array(F.col("window"))
    copies = F.when(recent, F.array("window", "next.window")).otherwise(own)
    shown = rows.select("conv_id", "place", "role", "text", F.col("window").alias("first"), F.explode(copies).alias("window"))
    windows = rows.select("conv_id", "window").distinct()
    openings = rows.where(opening).select("conv_id", "place", "role", "text", F.col("window").alias("first"))
    shown = shown.unionByName(openings.join(windows, "conv_id").where("window > first"))

    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE))
    body = escaped(F.col("text"))
    pieces = shown.select("conv_id", "window", "place", head.alias("head"), body.alias("body"),
                          (F.col("first") != F.col("window")).alias("again"), (F.col("role") == "assistant").alias("answer"))
    line = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.length("head") + F.length("body") + len(END)
    pieces = pieces.withColumn("start", F.sum(length).over(line) - F.length("body") - len(END))
    target = F.when(F.col("answer") & ~F.col("again"),
                    F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    joined = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"))))
    return pieces.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(joined, lambda p: p["piece"]), "").alias("text"),
        F.count_if("again").cast("int").alias("repeated"), F.array_sort(F.collect_list(target)).alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """The turns and the targets of every conversation, read from its windows alone.

    Returns ``conv_id``, ``turns`` (role and text in order, repeated ones
    once), ``targets`` (texts under the loss mask) and ``formatted_chars``.
    """
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")
    fresh = F.slice(pieces, F.col("repeated") + 1, F.greatest(F.size(pieces) - F.col("repeated"), F.lit(0)))
    turns = F.transform(fresh, lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
        unescaped(F.substr(p, F.position(F.lit(CLOSE), p) + len(CLOSE))).alias("text")))
    targets = F.transform("targets", lambda t: unescaped(F.substr(F.col("text"), t["start"] + 1, t["length"])))
    read = windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"), F.length("text").alias("chars"))
    parts = F.array_sort(F.collect_list(F.struct("window", "turns", "targets")))
    return read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.flatten(F.transform("parts", lambda p: p["targets"])).alias("targets"), "formatted_chars")


def digests(read: DataFrame) -> DataFrame:
    """Turn count and SHA-256 digests of what :func:`read_back` gives, to compare with the source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("targets", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
