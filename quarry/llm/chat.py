"""Chat transcripts as training examples: one example for every assistant turn.

Each example holds all turns before the reply as context and the reply itself, and only the reply is trained.
A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Texts may hold those marks themselves: every ``<|``
in a role or text gets a backslash in between, and where backslashes already stand there, one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text with no template mark in it; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Rows conversation, turns (how many the example holds), formatted, loss_start (from 0) and loss_chars in ``formatted``.

    Turns are ordered by ``turn``, then by role and text; null turns come first.  Turns after the last reply
    form one more example in which nothing is trained (loss_chars 0), so no turn is lost; so do conversations
    without a reply.  Null roles and texts count as empty, rows with a null conversation as one conversation,
    repeated rows as repeated turns.
    """
    lines = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("at"),
                         F.coalesce(F.col(role), F.lit("")).alias("who"), F.coalesce(F.col(text), F.lit("")).alias("what"))
    told = lines.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("at").isNotNull().alias("known"), "at", "who", "what"))).alias("lines"))
    parts = told.select("id", F.transform("lines", lambda x: F.struct(
        (x.who == trained_role).alias("trained"),
        F.concat(F.lit(TURN), escape(x.who), F.lit(TEXT)).alias("head"), escape(x.what).alias("body"))).alias("parts"))
    ends = parts.withColumn("end", F.explode(F.filter(
        F.sequence(F.lit(1), F.size("parts")),
        lambda n: F.get("parts", n - 1).trained | (n == F.size("parts")))))
    last = F.get("parts", F.col("end") - 1)
    context = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("end") - 1),
                                       lambda x: F.concat(x.head, x.body, F.lit(END))), "")
    return (ends.select("id", "end", last.alias("last"), F.concat(context, last.head).alias("before"))
            .select(F.col("id").alias(conversation),
                    F.col("end").alias("turns"),
                    F.concat("before", "last.body", F.lit(END)).alias("formatted"),
                    F.length("before").alias("loss_start"),
                    F.when(F.col("last.trained"), F.length("last.body")).otherwise(0).alias("loss_chars")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their examples: counts and fingerprints of turns and trained text.

    Columns: the conversation, n_turns, turns_sha256 (role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (all trained text), formatted_chars (length of all examples).
    """
    trained = F.expr("substring(formatted, loss_start + 1, loss_chars)")
    told = examples.groupBy(conversation).agg(
        F.max_by("formatted", "turns").alias("whole"),
        F.array_sort(F.collect_list(F.struct("turns", unescape(trained).alias("reply")))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    pieces = F.split("whole", r"<\|turn\|>")
    turns = F.slice(pieces, F.lit(2), F.size(pieces))
    read = F.transform(turns, lambda x: F.concat(
        unescape(F.substring_index(x, TEXT, 1)), F.lit("\n"),
        unescape(F.regexp_replace(F.substring_index(x, TEXT, -1), r"<\|end\|>\z", "")), F.lit("\n")))
    reply = F.array_join(F.transform("replies", lambda x: x.reply), "")
    return told.select(conversation, F.size(turns).cast("long").alias("n_turns"),
                       F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
                       F.length(reply).cast("long").alias("loss_chars"), F.sha2(reply, 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))
