"""Chat transcripts as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trained on. The turns after the last reply form
one more example without a trained part, so the examples hold the whole
conversation.

Turns are marked by control strings that start with ``<|``. Inside a text, ``<|``
is written ``<~|`` and ``<~|`` is written ``<~~|``, and so on: no text can forge
a control string, and reading back removes one ``~``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", r"<$1|")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))


def format_replies(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): conv_id, example, formatted, loss_start, loss_length.

    The trained part lies at code point ``loss_start`` (from 0) of ``formatted``
    and is ``loss_length`` long, both null where nothing is trained. Null roles
    and texts are empty. Turns with equal numbers are ordered by role and text;
    repeated rows are turns of their own; rows without a conv_id form one
    conversation. An example is one row, so a conversation must fit in one.
    """
    ordered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))).alias("turns"))
    size = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), size), lambda i: F.element_at("turns", i)["role"] == "assistant")
    # A last example without a reply where turns follow the last reply.
    targets = F.when(F.element_at("turns", -1)["role"] == "assistant", replies).otherwise(
        F.concat(replies, F.array(size + 1)))
    written = F.transform("turns", lambda t: F.concat(_opening(t), escape(t["text"]), F.lit(END)))
    examples = (ordered.select("conv_id", "turns", written.alias("written"), targets.alias("targets"))
                .select("conv_id", "turns", "written", F.posexplode("targets").alias("example", "target")))
    context = F.array_join(F.slice("written", F.lit(1), F.col("target") - 1), "")
    trained = F.col("target") <= size
    reply = F.get("turns", F.col("target") - 1)
    return (examples
            .select("conv_id", "example", context.alias("context"),
                    F.when(trained, _opening(reply)).alias("opening"),
                    F.when(trained, escape(reply["text"])).alias("reply"))
            .select("conv_id", "example",
                    F.concat("context", F.coalesce(F.concat("opening", "reply", F.lit(END)), F.lit(""))).alias("formatted"),
                    F.when(F.col("reply").isNotNull(), F.length("context") + F.length("opening")).alias("loss_start"),
                    F.length("reply").alias("loss_length")))


def read_replies(examples: DataFrame) -> DataFrame:
    """Conversations read back from formatted examples: conv_id, turns, replies, formatted_chars.

    ``turns`` lists (role, text) of every turn, from the longest example;
    ``replies`` lists the trained texts in order.
    """
    loss = F.when(F.col("loss_start").isNotNull(), unescape(
        F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))))
    back = (examples.select("conv_id", "example", "formatted", loss.alias("loss"))
            .groupBy("conv_id").agg(
                F.max_by("formatted", "example").alias("last"),
                F.array_sort(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss")))).alias("losses"),
                F.sum(F.length("formatted")).cast("long").alias("formatted_chars")))
    parts = F.filter(F.split("last", r"<\|im_end\|>\n"), lambda p: p != "")
    body = F.transform(parts, lambda p: F.substring(p, len(START) + 1, 2_000_000_000))
    turns = F.transform(body, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b))).alias("text")))
    return back.select("conv_id", turns.alias("turns"), F.transform("losses", lambda x: x["loss"]).alias("replies"),
                       "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and summarise what reads back from the result.

    One row per conversation: its turns and their hash, the length and hash of
    the trained text, and the code points of all its examples.
    """
    back = read_replies(format_replies(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("replies", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       "formatted_chars")
