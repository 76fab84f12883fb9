"""Chat formatting: conversations as training text with a loss mask, in Spark expressions only.

Template, per run of turns of one role::

    <|im_start|>role<|im_body|>text<|im_sep|>next text of the same role<|im_end|>

Control strings inside texts and roles are broken up by a backslash after their
first character, and put together again when they are read back, so no text can
end a turn or start one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, SEPARATOR, END = "<|im_start|>", "<|im_body|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of the control strings of common chat templates.
_REST = r"(?:\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_REST})", r"$1$2")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    ``loss_runs`` is the loss mask, run by run: pass over ``skip`` code points of
    ``formatted``, then learn the next ``take``.  It covers each text of
    ``trained_role`` without marks.  Turns are in order of ``turn``, then role
    and text; repeated rows stay.  A null role or text counts as empty, and rows
    without a conversation id form one conversation of their own.
    """
    parts = turns.select(
        "conv_id",
        F.struct(
            "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("said"),
    )
    chats = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    # A turn after one of the same role continues it; any other closes the turn before and opens its own.
    marked = chats.withColumn("said", F.expr(f"""transform(said, (t, i) -> struct(
        case when i > 0 and t.role = get(said, i - 1).role then '{SEPARATOR}'
             when i > 0 then concat('{END}{START}', t.role, '{BODY}')
             else concat('{START}', t.role, '{BODY}') end as mark, t.role as role, t.text as text))"""))
    return marked.select(
        "conv_id",
        F.concat(F.array_join(F.transform("said", lambda t: F.concat(t.mark, t.text)), ""), F.lit(END)).alias("formatted"),
        F.transform("said", lambda t: F.when(
            t.role == escape(F.lit(trained_role)),
            F.struct(F.char_length(t.mark).alias("skip"), F.char_length(t.text).alias("take")),
        ).otherwise(F.struct((F.char_length(t.mark) + F.char_length(t.text)).alias("skip"), F.lit(0).alias("take")))
        ).alias("loss_runs"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.array_compact(F.transform(
        F.split(formatted, r"<\|im_end\|>"), lambda b: F.when(b != "", F.split(b, r"<\|im_body\|>"))
    ))
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(b[1], r"<\|im_sep\|>"),
        lambda text: F.struct(unescape(F.substr(b[0], F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text")),
    )))


def with_trained_texts(chats: DataFrame) -> DataFrame:
    """Add ``trained``: the texts that the loss mask covers, read out of ``formatted`` and unescaped."""
    # Four bytes for each code point, so that a run is cut out without counting characters from the start.
    wide = chats.withColumn("_wide", F.encode("formatted", "UTF-32"))
    return wide.withColumn("trained", F.expr("""aggregate(loss_runs,
        struct(1 as at, cast(array() as array<string>) as texts),
        (a, r) -> struct(a.at + 4 * (r.skip + r.take) as at,
            if(r.take > 0, array_append(a.texts, decode(substring(_wide, a.at + 4 * r.skip, 4 * r.take), 'UTF-32')), a.texts) as texts),
        a -> a.texts)""")).withColumn("trained", F.transform("trained", unescape)).drop("_wide")
