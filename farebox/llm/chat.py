"""Chat conversations as training text, one example per assistant turn.

An example's context is the whole conversation before the reply, and only the reply is
trained on. So the text of all examples grows with the square of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

# Marks of this template and of other chat templates, with any backslashes already in them.
# One backslash more keeps a mark inside a text from being read as one.
_PLAIN = r"([<\[])(\\*)(/?s>|/?INST\]|\|)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def training_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """(conv_id, example, context, reply, ending), from ``conv_id``, ``turn``, ``role``, ``text``.

    ``context`` is all text before the reply, and ``reply`` is the part to train on. Turns
    after the last reply make a row without one, whose context is the whole conversation.
    Null texts and roles count as empty. Turns with equal numbers are ordered by role and
    text, null numbers come first, and repeated rows are turns of their own.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    is_reply = F.col("role") == reply_role
    before = F.coalesce(F.sum(is_reply.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
    turns = turns.select("conv_id", before.alias("example"), F.row_number().over(order).alias("at"), "role", "text")
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    new = F.when(is_reply, head).otherwise(F.concat(head, escape(F.col("text")), F.lit(END)))
    pieces = F.sort_array(F.collect_list(F.struct("at", new.alias("new"))))
    grouped = turns.groupBy("conv_id", "example").agg(pieces.alias("pieces"), F.max(F.when(is_reply, escape(F.col("text")))).alias("reply"))
    grouped = grouped.select("conv_id", "example", F.array_join("pieces.new", "").alias("new"), "reply", F.when(F.col("reply").isNotNull(), END).otherwise("").alias("ending"))
    earlier = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    past = F.array_join(F.collect_list(F.concat("new", F.coalesce("reply", F.lit("")), "ending")).over(earlier), "")
    return grouped.select("conv_id", "example", F.concat(past, "new").alias("context"), "reply", "ending")


def read_back(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, trained, formatted): each conversation's turns (``role``, ``text``),
    its trained text and its formatted text, parsed from the examples."""
    # The last example's text is the whole conversation.
    text = F.max_by(F.concat("context", F.coalesce("reply", F.lit("")), "ending"), "example")
    replies = F.sort_array(F.collect_list(F.struct("example", F.coalesce("reply", F.lit("")).alias("reply"))))
    whole = examples.groupBy("conv_id").agg(text.alias("formatted"), replies.alias("rows")).select("conv_id", "formatted", unescape_each("rows.reply").alias("trained"))

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>")
        return F.struct(unescape(F.substring(parts[0], len(ROLE) + 1, 1 << 30)).alias("role"), unescape(parts[1]).alias("text"))

    pieces = F.split("formatted", r"<\|end\|>")
    return whole.select("conv_id", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"), "trained", "formatted")


def unescape_each(texts: str) -> Column:
    """Texts of an array, each without its escapes, as one string."""
    return F.array_join(F.transform(texts, unescape), "")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation: turns, digests of turns and trained text, and text lengths."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
