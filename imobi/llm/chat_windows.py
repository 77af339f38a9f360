"""Formats conversations as training windows of limited length.

Each turn becomes a marked block.  Running sums of turn lengths choose spans of
whole turns that fit a window; a turn that crosses a border between windows, or
is longer than one, gets a window of its own.  Windows after the first repeat the
system turn and, as context, as many whole turns right before them as fit the
share of the window kept for history.  The loss mask covers the
texts of the assistant where they stand first, never repeated ones.

Texts may hold the marks themselves.  Every mark begins with ``<|`` and goes on
with a letter, so inside texts ``<|`` is written ``<||``, which reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imobi.llm.tables import stored

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
BYTES_PER_TOKEN = 4
TURNS_PER_BLOCK = 64
START, END = "<|turn|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _marked(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their formatted block, its length and where its text begins.
    A role's line breaks are escaped too, as its line ends with one."""
    name = F.replace(escaped(F.coalesce(F.col(role).cast("string"), F.lit(""))), F.lit("\n"), F.lit("<|n"))
    body = escaped(F.coalesce(F.col(text).cast("string"), F.lit("")))
    head = F.concat(F.lit(START), name, F.lit("\n"))
    rows = turns.select(F.struct(F.col(conv).alias("id")).alias("conv"), F.struct(F.col(turn), F.col(role), F.col(text)).alias("place"),
                        F.coalesce(F.floor(F.col(turn) / TURNS_PER_BLOCK), F.lit(-1)).alias("block"), F.col(role).alias("role"),
                        head.alias("head"), body.alias("body"))
    block = F.concat("head", "body", F.lit(END))
    return rows.select("conv", "place", "block", "role", block.alias("piece"), F.length("head").alias("skip"),
                       F.length("body").alias("body_chars"), F.length(block).cast("bigint").alias("chars"),
                       F.ceil(F.octet_length(block) / BYTES_PER_TOKEN).alias("tokens"))


def training_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text", window: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of at most ``window`` tokens, estimated at four bytes each.

    One row per window: the conversation's id, nth (its order within the
    conversation), text, fresh_from (characters of repeated context before the
    new turns), n_turns (new ones) and loss (start and length, in characters, of
    each assistant text to learn).  Turns follow their number, nulls first, then
    role and text; repeated rows are repeated turns.  Null roles and texts are
    empty ones, and rows without an id form one conversation.  A window is
    longer only if a single new turn or the system turn leaves no room.  Other
    columns are ignored.
    """
    marked = _marked(turns, conv_col, turn_col, role_col, text_col)

    # Sums run within blocks of turns and over block totals, so a conversation
    # of any length is spread over many tasks.  Each block also knows the first
    # system turn of its conversation.
    in_block = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = marked.groupBy("conv", "block").agg(
        F.sum("tokens").alias("t"), F.sum("chars").alias("c"),
        F.min(F.when(F.col("role") == "system", F.struct("place", "tokens", "piece"))).alias("system"))
    blocks = stored(totals.select("conv", "block", F.min("system").over(Window.partitionBy("conv")).alias("system"),
                                  *[F.coalesce(F.sum(x).over(over_blocks), F.lit(0)).alias(x) for x in ("t", "c")]), "chat-blocks")
    first_system = F.col("first.place")
    placed = stored(marked.withColumns({"begin": F.coalesce(F.sum("tokens").over(in_block), F.lit(0)),
                                        "at": F.coalesce(F.sum("chars").over(in_block), F.lit(0))})
                    .join(blocks.select("conv", "block", "t", "c", F.struct("system.place", "system.tokens").alias("first")), ["conv", "block"])
                    .select("conv", "block", "piece", "skip", "body_chars", "role", "tokens", (F.col("begin") + F.col("t")).alias("begin"),
                            (F.col("at") + F.col("c")).alias("at"), F.coalesce("first.tokens", F.lit(0)).alias("kept"),
                            F.col("place").eqNullSafe(first_system).alias("is_first_system"),
                            F.coalesce(F.col("place") > first_system, F.lit(False)).alias("after_system")), "chat-turns")

    room = F.greatest(window - history - F.col("kept"), F.lit(window // 4))
    cell, last = F.floor(F.col("begin") / room), F.floor((F.col("begin") + F.col("tokens") - 1) / room)
    placed = placed.withColumn("span", 2 * cell + (cell != last).cast("int"))
    fresh = (placed.groupBy("conv", "span")
             .agg(F.min("at").alias("at"), F.count("*").alias("n_turns"),
                  F.array_sort(F.collect_list(F.struct("begin", "at", "piece", "skip", "body_chars", "role"))).alias("turns")))

    # Turns and window starts meet in cells as long as the history, so each
    # window looks at two cells only.
    cell_of = lambda begin: F.floor(F.col(begin) / max(history, 1))
    starts = placed.groupBy("conv", "span").agg(F.min("begin").alias("start"), F.min("block").alias("block"),
                                                F.min("after_system").alias("after_system"))
    before = (placed.filter(F.col("tokens") <= history).filter(~F.col("is_first_system"))
              .select("conv", "begin", "piece", cell_of("begin").alias("cell"))
              .join(starts.select("conv", "span", "start", F.explode(F.array(cell_of("start"), cell_of("start") - 1)).alias("cell")),
                    ["conv", "cell"])
              .filter((F.col("begin") < F.col("start")) & (F.col("begin") >= F.col("start") - history))
              .groupBy("conv", "span").agg(F.array_sort(F.collect_list(F.struct("begin", "piece"))).alias("earlier")))
    again = F.when(F.col("after_system"), F.col("system.piece"))
    context = F.concat(F.coalesce(again, F.lit("")), F.coalesce(F.array_join("earlier.piece", ""), F.lit("")))
    contexts = (starts.join(blocks.select("conv", "block", "system"), ["conv", "block"])
                .join(before, ["conv", "span"], "left").select("conv", "span", context.alias("context")))
    learned = F.filter("turns", lambda x: (x.role == "assistant") & (x.body_chars > 0))
    loss = F.transform(learned, lambda x: F.struct((F.col("fresh_from") + x["at"] - F.col("at") + x.skip).alias("start"),
                                                   x.body_chars.alias("length")))
    return (fresh.join(contexts, ["conv", "span"]).withColumn("fresh_from", F.length("context"))
            .select(F.col("conv.id").alias(conv_col), F.col("span").alias("nth"),
                    F.concat("context", F.array_join(F.transform("turns", lambda x: x.piece), "")).alias("text"),
                    "fresh_from", "n_turns", loss.alias("loss")))


def read_turns(text: Column) -> Column:
    """Role and text of each turn in formatted text."""
    blocks = F.filter(F.split(text, r"<\|end\|>\n", -1), lambda x: x != "")

    def turn(block: Column) -> Column:
        line = F.locate("\n", block)
        role = F.substring(block, len(START) + 1, line - len(START) - 1)
        return F.struct(unescaped(F.replace(role, F.lit("<|n"), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(block, line + 1, F.length(block))).alias("text"))

    return F.transform(blocks, turn)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under a window's loss mask, as it stood in the conversation."""
    return F.array_join(F.transform(loss, lambda x: unescaped(F.substring(text, x.start + 1, x.length))), "")


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Reads windows back and digests each conversation.

    One row per conversation: the id, n_turns, turns_sha256 (of role, line
    break, text, line break for each turn), loss_chars and loss_sha256 (of the
    text under the loss mask) and formatted_chars, to compare with the source.
    """
    new = read_turns(F.substring(F.col("text"), F.col("fresh_from") + 1, F.length("text")))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    read = (windows.withColumn("turns", new)
            .select(F.col(conv_col), F.struct("nth", F.size("turns").cast("bigint").alias("n"), lines.alias("turns"),
                                              learned_text(F.col("text"), F.col("loss")).alias("loss"),
                                              F.length("text").cast("bigint").alias("chars")).alias("w")))
    joined = read.groupBy(conv_col).agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("w.n").alias("n_turns"),
                                        F.sum("w.chars").alias("formatted_chars"))
    learned = F.array_join("w.loss", "")
    return joined.select(conv_col, "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                         F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                         "formatted_chars")
