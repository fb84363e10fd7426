"""Chat examples by prefix-target expansion.

Every assistant turn becomes one example: all preceding turns are its context
and only its own text is trained on. Turns after the last assistant turn close
the conversation in one more row that trains nothing, so no text is lost.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn. Inside roles and
texts a backslash is put between ``<`` and ``|`` (one more if there are some
already), so no text can open or close a turn; taking one out restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_BREAK = "<|nl|>"  # a line break inside a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One row per trained reply of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (position of its last turn, from 1), turn, is_reply,
    formatted, loss_start and loss_chars (the trained span of ``formatted`` in code
    points, from 0). Turns are ordered by turn, then role and text, nulls first;
    repeated rows are turns of their own. A null role or text counts as empty, a
    null conv_id as one conversation. No turns give no rows.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id",
        "turn",
        (F.coalesce("role", F.lit("")) == "assistant").alias("is_reply"),
        F.row_number().over(order).alias("example"),
        F.lead(F.lit(True)).over(order).isNull().alias("is_last"),
        F.collect_list(F.concat(head, text, F.lit(END))).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("segments"),
        F.char_length(text).alias("text_chars"),
    )
    rows = rows.where(F.col("is_reply") | F.col("is_last")).withColumn("formatted", F.array_join("segments", ""))
    return rows.select(
        "conv_id",
        "example",
        "turn",
        "is_reply",
        "formatted",
        (F.char_length("formatted") - len(END) - F.col("text_chars")).alias("loss_start"),
        F.when(F.col("is_reply"), F.col("text_chars")).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that a formatted string was made from."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The original text under the loss mask."""
    return unescape(F.substring(formatted, start + 1, chars))


def summarize(examples: DataFrame) -> DataFrame:
    """Counts and digests per conversation, all read back from the formatted examples."""
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("is_reply"), F.struct("example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("text"))))).alias("replies"),
        F.sum(F.char_length("formatted").cast("long")).alias("formatted_chars"),
        F.count_if("is_reply").alias("n_examples"),
    )
    turns = read_turns(F.col("whole"))
    trained = F.array_join("replies.text", "")
    return per_conversation.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
