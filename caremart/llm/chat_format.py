"""Render conversations as training text that parses back to exactly the same turns.

A turn is ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line break. Parsing is
deterministic: control strings only ever mark turns, so the first one in a text ends it. Every turn is first rendered as it is and
parsed again; where the result differs from the source, the control strings in its text are
escaped by a backslash after their first character, which parsing takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
# Control strings of this template and of common chat models, split after the first character.
_FIRST = r"([<\[])"
_REST = r"(\|turn\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Add one backslash inside every control string, escaped ones included."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take away the backslash that :func:`escape` added."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def _role_line(role: Column) -> Column:
    coded = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.replace(coded, F.lit("<"), F.lit("%3C"))


def _role_of(line: Column) -> Column:
    for code, char in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        line = F.replace(line, F.lit(code), F.lit(char))
    return line


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of (role, body, text), body being the escaped text."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)

    def turn(piece):
        line = F.substring_index(piece, "\n", 1)
        body = F.get(F.split(F.substr(piece, F.length(line) + 2), _FIRST + _REST, 2), F.lit(0))
        return F.struct(_role_of(line).alias("role"), body.alias("body"), unescape(body).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    ``loss_runs`` has one entry per turn: the characters before its text, in its text and after it,
    and whether the text counts in the loss, as it does for ``trained_role``. Turns are ordered by
    ``turn`` (null first), ties by role and text; repeated rows are repeated turns. A null text or
    role reads as an empty one, and a null ``conv_id`` is a conversation of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    read = parse(F.concat(F.lit(OPEN), _role_line(role), F.lit("\n"), text, F.lit(CLOSE + "\n")))
    source = F.array(F.struct(role.alias("role"), text.alias("body"), text.alias("text")))
    body = F.when(read.eqNullSafe(source), text).otherwise(escape(text))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), body.alias("body")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def head(r):
        return F.concat(F.lit(OPEN), _role_line(r["role"]), F.lit("\n"))

    return grouped.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: F.concat(head(r), r["body"], F.lit(CLOSE + "\n"))), "").alias("formatted"),
        F.transform("rows", lambda r: F.struct(
            F.length(head(r)).alias("before"), F.length(r["body"]).alias("inside"),
            F.lit(len(CLOSE) + 1).alias("after"), (r["role"] == trained_role).alias("in_loss"))).alias("loss_runs"))


def loss_texts(formatted: Column, loss_runs: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    pieces = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    masked = F.zip_with(pieces, loss_runs, lambda piece, run: F.when(
        run["in_loss"], unescape(F.substr(piece, run["before"] - len(OPEN) + 1, run["inside"]))))
    return F.filter(masked, lambda t: t.isNotNull())
