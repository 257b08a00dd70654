"""Chat conversations as training text, with the parts to learn marked.

A conversation becomes one text in which every speaker's turn reads

    <|turn|>role<|text|>what was said<|end|>

Turns of one role that follow each other share a turn and keep a ``<|text|>`` each. All
control strings begin with ``<|``; where a text holds ``<|`` itself, a backslash goes
between the two characters, and one more where there are some already. So the texts can't
imitate a control string, and reading removes exactly what writing added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without the beginning of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, learned: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(learned).alias("learned"))


def _turn_segments(turn: Column) -> Column:
    """The segments of one speaker's merged turn, a struct of role and texts."""
    begin = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
    texts = F.transform(turn["texts"], escaped)
    plain = F.array(_segment(F.concat(begin, F.array_join(texts, TEXT), F.lit(END)), False))
    learned = F.flatten(F.transform(texts, lambda text, k: F.array(
        _segment(F.when(k == 0, begin).otherwise(F.lit(TEXT)), False), _segment(text, True))))
    return F.when(turn["role"] == LEARNED_ROLE, F.concat(learned, F.array(_segment(F.lit(END), False)))).otherwise(plain)


def merged_turns(turns: Column) -> Column:
    """Sorted turns with each stretch of one role as one struct of ``role`` and ``texts``."""
    places = F.sequence(F.lit(1), F.size(turns))
    starts = F.filter(places, lambda k: (k == 1) | (F.get(turns, k - 1)["role"] != F.get(turns, k - 2)["role"]))
    ends = F.concat(F.slice(starts, 2, F.size(turns)), F.array(F.size(turns) + 1))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda run: F.struct(
        F.get(turns, run["start"] - 1)["role"].alias("role"),
        F.transform(F.slice(turns, run["start"], run["end"] - run["start"]), lambda t: t["text"]).alias("texts")))


def format_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id_col`` and its ``segments``, an array of ``text`` and ``learned``.

    The segments' texts joined are the formatted conversation. ``learned`` marks the
    ones a model is trained to write: the assistant's texts, and nothing around them.
    ``rows`` holds one turn each. They are ordered by turn, nulls first; turns with
    equal numbers by role and text, and repeated rows stay repeated turns. A null role
    or text counts as empty, other columns are ignored, and rows without an id form one
    conversation without an id. An empty table gives an empty result.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    turns = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    merged = turns.select("id", merged_turns(F.col("turns")).alias("turns"))
    return merged.select(F.col("id").alias(id_col), F.flatten(F.transform("turns", _turn_segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, joined without separator."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as they were before merging: ``role`` and ``text``."""
    speakers = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    parts = F.transform(speakers, lambda s: F.split(F.substr(s, F.lit(len(TURN) + 1)), r"<\|text\|>"))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, 2, F.size(p)), lambda text: F.struct(unescaped(F.get(p, F.lit(0))).alias("role"), unescaped(text).alias("text")))))


def formatted_conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and report each as read back from its formatted text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over the role and text of every turn,
    each followed by a newline, ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask, and ``formatted_chars``.
    """
    texts = format_conversations(rows).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    turns = texts.select("*", parsed_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
