"""Chat conversations as training examples, one per assistant turn.

Each assistant turn becomes an example of its own, with all turns before it as context; only its
text is trained on. Turns look like

    <|turn|>role<|text|>text<|end|>

Control strings inside roles and texts, those of other common chat templates too, get a backslash
after their first character, and what looks escaped already gets one more, so that reading back
is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
#: What follows the first character of a control string: of <| ... |>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|<?/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end) of every example.

    Examples of a conversation are numbered by their last turn, from 1. The loss span is in
    code points of the example's text, end exclusive. Turns after the last assistant turn come
    in one more example, with an empty span. Rows are ordered by turn (nulls first), then role and text;
    repeated rows stay. Null roles and texts count as empty. Rows without a conversation id are
    left out. A conversation's turns meet in one row, as its examples need them together.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    together = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(F.collect_list(row)).alias("turns"))
    shown = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text")))
    numbered = together.select("conv_id", shown.alias("turns")).select(
        "conv_id", "turns", F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("example"))
    last = F.get("turns", F.col("example") - 1)
    target = last["role"] == ASSISTANT
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("example") - 1),
                                       lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    before = F.concat("context", "last.head")
    return (numbered.where(target | (F.col("example") == F.size("turns")))
            .select("conv_id", "example", context.alias("context"), last.alias("last"))
            .select("conv_id", "example", F.concat(before, "last.text", F.lit(END)).alias("text"), F.length(before).alias("loss_start"),
                    (F.length(before) + F.when(F.col("last.role") == ASSISTANT, F.length("last.text")).otherwise(0)).alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example."""
    parts = F.filter(F.split(text, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: counts and hashes of all turns and of the trained text."""
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    together = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"))
    turns = together.withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
