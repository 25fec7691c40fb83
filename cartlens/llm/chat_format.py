"""Formatting conversations as training windows of limited length.

A conversation longer than the budget becomes several windows of whole turns.
The running sum of turn tokens decides where a window ends. Later windows
start with the system turn and the last few turns again, marked as repeated;
only assistant texts that appear for the first time are trained on.

All steps are DataFrame functions and partition by conversation, so a table
is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is written as one of the first two marks, its role, SAYS, its text and END.
TURN, AGAIN, SAYS, END = "<|turn|>", "<|again|>", "<|says|>", "<|end|>"

MAX_TOKENS = 1024
HISTORY_TOKENS = 128


def escaped(text: Column) -> Column:
    """`text` without marks: a backslash goes before each backslash and before | after <."""
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def windows(conversations: DataFrame, max_tokens: int = MAX_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Format `conversations` (conv_id, turn, role, text): conv_id, window, formatted, loss.

    `loss` lists the stretches of `formatted` to train on as start (from 1)
    and length in code points. Turns are ordered by turn, role and text; null
    roles and texts are empty, repeated rows are turns of their own, and rows
    without conv_id belong to no conversation and are left out.

    A token is taken to be four bytes of the formatted window, marks and roles
    included. Only a turn that does not fit beside the system turn and the
    history exceeds the budget, in a window that has no other new turn.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marks = len(AGAIN + SAYS + END)
    tokens = F.ceil((F.octet_length(escaped(F.col("role"))) + F.octet_length(escaped(F.col("text"))) + marks) / 4).cast("long")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.sum(tokens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        tokens.alias("tokens"),
    ).withColumn("start", F.col("end") - F.col("tokens"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")

    # Where windows begin, in tokens from the start of the conversation.
    slim = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "start", "end"))).alias("turns"),
        F.max(F.when(is_system, F.col("tokens")).otherwise(0)).alias("system"),
    )
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.col("system"), F.lit(1))
    begins = F.aggregate(
        "turns",
        F.array(F.lit(0).cast("long")),
        lambda cuts, t: F.when(
            (t["end"] - F.element_at(cuts, -1) > room) & (t["start"] > F.element_at(cuts, -1)),
            F.array_append(cuts, t["start"]),
        ).otherwise(cuts),
    )
    slim = slim.select("conv_id", begins.alias("begins"))
    spans = F.transform(
        "begins",
        lambda begin, n: F.struct(n.alias("window"), begin.alias("begin"), F.get("begins", n + 1).alias("until")),
    )
    appears = lambda w: (
        (w["until"].isNull() | (F.col("start") < w["until"]))
        & (is_system | (F.col("start") >= w["begin"] - F.when(w["window"] > 0, history_tokens).otherwise(0)))
    )
    placed = turns.join(slim, "conv_id").select("*", F.explode(F.filter(spans, appears)).alias("w"))

    again = F.col("start") < F.col("w.begin")
    head = F.concat(F.when(again, AGAIN).otherwise(TURN), escaped(F.col("role")), F.lit(SAYS))
    placed = placed.select(
        "conv_id", "place", F.col("w.window").alias("window"), head.alias("head"), escaped(F.col("text")).alias("body"),
        (~again & (F.col("role") == "assistant")).alias("trained"),
    ).withColumn("piece", F.concat("head", "body", F.lit(END)))
    so_far = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("head") + 1
    loss = F.when(F.col("trained"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    return (
        placed.select("conv_id", "window", F.struct("place", "piece", loss.alias("loss")).alias("turn"))
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "window",
            F.array_join("turns.piece", "").alias("formatted"),
            F.array_compact("turns.loss").alias("loss"),
        )
    )


def turns_of(formatted: Column) -> Column:
    """The turns that a window shows for the first time, as a list of role and text."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))

    def parsed(piece: Column) -> Column:
        role = F.substring_index(piece, SAYS, 1)
        before = F.length(role) + len(SAYS)
        text = F.substring(piece, before + 1, F.length(piece) - before - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, parsed)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text of a window that is trained on, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of whole conversations, read from the output of `windows`."""
    turns = turns_of(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_window = formatted.select(
        "conv_id",
        F.length("formatted").alias("chars"),
        F.size(turns).alias("n"),
        F.struct("window", lines.alias("lines"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")).alias("w"),
    )
    whole = per_window.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.array_sort(F.collect_list("w")).alias("w"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    trained = F.array_join("w.trained", "")
    return whole.select(
        "conv_id",
        "n_turns",
        digest(F.array_join("w.lines", "")).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        digest(trained).alias("loss_sha256"),
        "formatted_chars",
    )
