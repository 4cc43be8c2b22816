"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
own text is trainable. The template marks turns with control strings:

    <|im_start|>role\\ntext<|im_end|>\\n

The same strings inside a text are escaped, so that no text can open or close a turn and every
original can be read back. Everything is column expressions. An example holds its whole context by
definition, so a conversation is gathered into one row and its output grows with the square of its
turns; nothing else is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Double every backslash, then part every ``<|`` with one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def chat_examples(conversations: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text", trainable: str = "assistant") -> DataFrame:
    """One row per training example: the id, ``last_turn``, ``formatted``, ``mask_start`` and ``mask_end``.

    ``formatted`` holds the conversation up to turn number ``last_turn`` (from 1); the characters from
    ``mask_start`` up to ``mask_end`` are the trainable reply. Turns after the last reply follow in an
    example with nothing trainable, so no turn is lost. A conversation is the rows of one id (those
    without an id form one) by turn number, unnumbered ones last, equal numbers by role and text.
    Missing roles and texts are empty; repeated rows are repeated turns.
    """
    turn = F.struct(F.col(turn_column).isNull().alias("unnumbered"), F.col(turn_column).alias("number"),
                    F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    gathered = (conversations.select(F.col(id_column).alias("id"), turn.alias("turn"))
                .groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    # A role is URL-encoded, since a line break ends it.
    opened = gathered.select("id", F.transform("turns", lambda t: F.struct(
        (t["role"] == trainable).alias("trained"),
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    last = F.explode(F.filter(F.sequence(F.lit(1), F.size("turns")),
                              lambda n: (n == F.size("turns")) | F.element_at("turns", n)["trained"]))
    joined = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    reply = F.element_at("turns", F.col("last_turn"))
    examples = (opened.select("id", "turns", last.alias("last_turn"))
                .select("id", "last_turn", reply.alias("reply"),
                        joined(F.slice("turns", F.lit(1), F.col("last_turn") - 1)).alias("context")))
    start = F.when(F.col("reply.trained"), F.length("context") + F.length("reply.head")).otherwise(0).cast("bigint")
    return examples.select(
        F.col("id").alias(id_column), "last_turn",
        F.concat("context", "reply.head", "reply.body", F.lit(END)).alias("formatted"), start.alias("mask_start"),
        (start + F.when(F.col("reply.trained"), F.length("reply.body")).otherwise(0)).alias("mask_end"))


def trainable_text(formatted: Column, mask_start: Column, mask_end: Column) -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    return unescape(F.substring(formatted, (mask_start + 1).cast("int"), (mask_end - mask_start).cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    closed = F.split(formatted, r"\Q<|im_end|>\E\n")
    return F.transform(F.slice(closed, F.lit(1), F.size(closed) - 1), lambda t: F.struct(
        F.url_decode(F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), "\n", 1)).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))
