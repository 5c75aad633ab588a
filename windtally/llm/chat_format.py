"""Conversations as one training text each, with a mask for the loss.

A turn is written as TURN role SAYS text END. Adjacent turns of one role share a block and are
set apart by MORE. Control strings inside roles and texts, those of other common templates
included, are broken up by a backslash, so no text can forge a turn; removing the backslashes
gives back the text. The loss mask lists where the texts of the learned role stand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import running_totals

TURN, SAYS, MORE, END = "<|turn|>", "<|says|>", "<|more|>", "<|end|>"
CONTROLS = (TURN, SAYS, MORE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """Text without control strings: a backslash follows their first character."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS)
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({starts})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(rows: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, `loss_spans`.

    `rows` has conv_id, turn, role and text; other columns are ignored. Turns are sorted by
    turn, then role and text, with a null turn first; repeated rows are repeated turns. A null
    role or text is written as empty. Rows without conv_id form one conversation. `loss_spans`
    holds start and end (exclusive) in code points of `formatted` for each text of
    `learned_role`, empty texts included. A conversation is one row, so its turns meet in one
    task; conversations are spread over all tasks.
    """
    turns = rows.select(
        "conv_id",
        F.struct(F.col("turn").alias("turn"),
                 F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_turns = (turns.groupBy("conv_id").agg(F.collect_list("turn").alias("turns"))
                    .withColumn("turns", F.sort_array("turns")))

    def piece(t: Column, i: Column) -> Column:
        turns = F.col("turns")
        opens = (i == 0) | (F.get(turns, i - 1)["role"] != t["role"])
        closes = (i == F.size(turns) - 1) | (F.get(turns, i + 1)["role"] != t["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)))
            .otherwise(F.lit(MORE)).alias("before"),
            escaped(t["text"]).alias("text"),
            F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (t["role"] == learned_role).alias("learned"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    ends = pieces.withColumn("ends", running_totals(F.transform(
        "pieces", lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"]))))
    spans = F.zip_with("pieces", "ends", lambda p, end: F.struct(
        p["learned"].alias("learned"),
        (end - F.length(p["after"]) - F.length(p["text"])).alias("start"),
        (end - F.length(p["after"])).alias("end")))
    return ends.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(
            p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]),
                    lambda s: F.struct(s["start"], s["end"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(block, len(TURN) + 1, 2**31 - 1), SAYS, 1))
        texts = F.split(F.substring(block, F.instr(block, SAYS) + len(SAYS), F.length(block)),
                        re.escape(MORE))
        return F.transform(texts, lambda t: F.struct(role.alias("role"),
                                                     unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_masked(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
