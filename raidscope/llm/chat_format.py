r"""Chat conversations as training text that can be read back without loss.

Each turn is rendered as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. The rendered text has a simple grammar, and a deterministic parser recovers the turns.
Every turn is parsed again as soon as it is rendered. If that does not give the source, its text
holds control strings of the template or of other common ones, or strings that look like escaped
ones. These get a backslash after their first character, which the parser takes away. A turn that
still could not be read back would stop the job.

The result is a list of segments whose texts, joined, are the formatted conversation. Those that
a model is to learn from, the texts of the assistant, are marked.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
LEARNT_ROLE = "assistant"

# What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
_CONTROL = rf"[<\[]{_REST}"
_ESCAPABLE = rf"([<\[])(\\*){_REST}"
_ESCAPED = rf"([<\[])\\(\\*){_REST}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _head(role: Column) -> Column:
    # Roles are encoded like parts of a URL, which leaves names made of letters as they are.
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``.

    The text is null where a turn is not in the grammar.
    """

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = part.substr(F.length(head) + 2, F.length(part))
        text = F.substring_index(body, END, 1)
        sound = (body == F.concat(text, F.lit(END + "\n"))) & ~text.rlike(_CONTROL)
        return F.struct(F.url_decode(head).alias("role"), F.when(sound, unescape(text)).alias("text"))

    parts = F.split(formatted, re.escape(START))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def _reads_back(role: Column, text: Column, source: Column) -> Column:
    found = parse(F.concat(_head(role), text, F.lit(END + "\n")))
    return (F.size(found) == 1) & found[0]["role"].eqNullSafe(role) & found[0]["text"].eqNullSafe(source)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, segments`` with ``segments`` an array of ``text, loss``, from ``conv_id, turn, role, text``.

    Turns are in the order of ``turn``, null first, then of role and text; repeated rows are kept.
    Null roles and texts count as empty. Rows without ``conv_id`` are one conversation. A
    conversation is one value, so each has to fit in the memory of a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _reads_back(F.col("role"), F.col("text"), F.col("text"))
    rows = rows.withColumn("written", F.when(plain, F.col("text")).otherwise(escape(F.col("text"))))
    lost = ~plain & ~_reads_back(F.col("role"), F.col("written"), F.col("text"))
    checked = F.when(lost, F.raise_error(F.lit("a turn could not be read back"))).otherwise(F.col("written"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", checked.alias("written"))))

    def segments(row: Column) -> Column:
        learnt = row["role"] == LEARNT_ROLE
        parts = [(_head(row["role"]), F.lit(False)), (row["written"], learnt), (F.lit(END + "\n"), F.lit(False))]
        return F.array(*(F.struct(t.alias("text"), m.alias("loss")) for t, m in parts))

    found = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    return found.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of every conversation, read from its segments.

    ``turns_sha256`` covers each turn's role and text, each followed by a line break;
    ``loss_sha256`` covers the unescaped texts to learn from, with nothing between them.
    """
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), F.array_join(learnt, "").alias("learnt")
    ).withColumn("turns", parse(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
