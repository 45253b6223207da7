"""Repairs the turn structure of conversations with as few edits as possible.

A sound conversation is empty, or has an optional system turn and then turns of user and assistant
in alternation, ending with the assistant. Turns can be kept (K), given the role user or assistant
(R), deleted (D), and empty turns can be inserted (I). Blank and repeated turns must go, and a
truncated one costs something if it stays.

For the edits only the roles' initials and the faults matter, so a conversation is a string of few
different letters. Frequent pairs of letters become rules of a grammar, pairs of these further
rules, and so on (Re-Pair). Each rule has a transfer matrix: from what state of the conversation
to what other it leads at least cost, and with which edits. The matrix of a rule is the min-plus
product of the matrices of its two parts, computed once for all conversations. The edits are kept
as ropes, pairs of the parts' own edits, and written out only to break ties and at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidscope.operators.ordering import number_rows
from raidscope.sources.checkpoint import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
ROUNDS = 6
RULES_A_ROUND = 8

# Letters of a turn by its role: sound, truncated, blank, repeated. A turn of another role is "o".
_SOUND, _CUT, _BLANK, _AGAIN = "suao", "SUAO", "1234", "5678"
_GONE = "x"
_FIRST_RULE = 0xE000
_CHUNK = 4096
_WHITE = r"\x20\x09-\x0D"

# States: nothing yet, after the system turn, after a user's, after an assistant's.
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ENDS = (0, 3)


def _text(rope) -> str:
    parts, rest = [], [rope]
    while rest:
        top = rest.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            rest += (top[1], top[0])
    return "".join(parts)


def _better(new: tuple, old: tuple | None) -> bool:
    """Whether edits cost less, or as much and come first in the order of ASCII.

    Edits for the same turns between the same states never begin with each other at equal cost,
    as each insertion costs something. So the order stays the same whatever follows.
    """
    return old is None or new[0] < old[0] or (new[0] == old[0] and _text(new[1]) < _text(old[1]))


def _then(left: dict, right: dict) -> dict:
    """The min-plus product of two transfer matrices, ``{(from, to): (cost, edits)}``."""
    found: dict = {}
    for (i, k), (cost, edits) in left.items():
        for j in range(4):
            step = right.get((k, j))
            if step is not None:
                new = (cost + step[0], (edits, step[1]))
                if _better(new, found.get((i, j))):
                    found[i, j] = new
    return found


def _insertions() -> dict:
    one = {(i, j): (INSERT, "I") for role in "ua" for i, j in _AFTER[role].items()}
    found = {(i, i): (0, "") for i in range(4)}
    for (i, j), new in [*one.items(), *_then(one, one).items()]:
        if _better(new, found.get((i, j))):
            found[i, j] = new
    return found


def _turn(letter: str) -> dict:
    """The matrix of one turn, with what may be inserted before it."""
    found = {(i, i): (DELETE, "D") for i in range(4)}
    if letter != _GONE:
        cut = TRUNCATED if letter in _CUT else 0
        for role in "sua":
            for i, j in _AFTER[role].items():
                if role == letter.lower():
                    found[i, j] = (KEEP + cut, "K")
                elif role != "s":
                    found[i, j] = (REROLE + cut, "R")
    return _then(_insertions(), found)


def matrices(rules: list[str]) -> dict[str, dict]:
    """The matrix of every letter and rule, bottom-up; rule k stands for the pair ``rules[k]``."""
    found = {letter: _turn(letter) for letter in _SOUND + _CUT + _GONE}
    for k, (left, right) in enumerate(rules):
        found[chr(_FIRST_RULE + k)] = _then(found[left], found[right])
    return found


def cheapest_edits(letters: str, known: dict[str, dict]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation written with ``known`` letters."""
    parts = [known[letter] for letter in letters] or [{(i, i): (0, "") for i in range(4)}]
    while len(parts) > 1:
        parts = [_then(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    whole, best = _then(parts[0], _insertions()), None
    for end in _ENDS:
        if (0, end) in whole and _better(whole[0, end], best):
            best = whole[0, end]
    return best[0], _text(best[1])


def _result(roles: str, edits: str) -> tuple[list[int], list[str]]:
    """For each turn after the repair, its place before (0: inserted) and its new role ("": the old one)."""
    places, new_roles, state, place = [], [], 0, 0
    for edit in edits:
        place += edit != "I"
        if edit == "D":
            continue
        role = roles[place - 1] if edit == "K" else "a" if state == 2 else "u"
        state = _AFTER[role][state]
        places.append(0 if edit == "I" else place)
        new_roles.append("" if edit == "K" else {"u": "user", "a": "assistant"}[role])
    return places, new_roles


def learn_rules(letters: DataFrame) -> list[str]:
    """The pairs that occur most often in the column ``written``, several in each of ``ROUNDS`` rounds."""
    different = materialize(letters.groupBy("written").agg(F.count("*").alias("n")))
    rules: list[str] = []
    for _ in range(ROUNDS):
        pairs = F.explode(F.regexp_extract_all(_with_rules(F.col("written"), rules), F.lit("(?s)(?=(..))"), F.lit(1)))
        often = different.select("n", pairs.alias("pair")).groupBy("pair").agg(F.sum("n").alias("n")).filter("n > 1")
        used: set[str] = set()
        for row in often.orderBy(F.desc("n"), "pair").limit(4 * RULES_A_ROUND).collect():
            # A pair that shares a letter with a more frequent one has to wait for the next round.
            if not used & set(row.pair) and len(used) < 2 * RULES_A_ROUND:
                rules.append(row.pair)
                used |= set(row.pair)
        if not used:
            break
    return rules


def _with_rules(written: Column, rules: list[str]) -> Column:
    for k, pair in enumerate(rules):
        written = F.replace(written, F.lit(pair), F.lit(chr(_FIRST_RULE + k)))
    return written


def _repaired(roles: Column, written: Column, rules: list[str]) -> Column:
    def repair(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = matrices(rules)
        edits = cache(lambda letters: cheapest_edits(letters, known))
        for roles, written in batches:
            found = [(*edits(w), *_result(r, edits(w)[1])) for r, w in zip(roles, written)]
            yield pd.DataFrame(found, columns=["cost", "audit", "places", "roles"])

    return F.pandas_udf(repair, "cost long, audit string, places array<int>, roles array<string>")(roles, written)


def _letters(turns: DataFrame) -> DataFrame:
    """``key, letters`` with a letter for each turn, in order. No conversation is gathered but as letters."""
    last = F.regexp_extract("text", rf"([^{_WHITE}])[{_WHITE}]*\z", 1)
    few = turns.select("key", "turn", "role", F.md5("text").alias("text_id"), last.alias("last"))
    few = number_rows(few, [F.col("turn"), F.col("role"), F.col("text_id")], ["key"], "place")
    first = few.groupBy("key", "role", "text_id").agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("first"))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    fault = (
        F.when(F.col("last") == "", F.translate(role, _SOUND, _BLANK))
        .when(F.col("first").isNull(), F.translate(role, _SOUND, _AGAIN))
        .when(~F.col("last").isin(".", "!", "?"), F.upper(role))
        .otherwise(role)
    )
    coded = few.join(first, ["key", "place"], "left").select("key", "place", fault.alias("letter"))
    chunk = F.floor((F.col("place") - 1) / _CHUNK).alias("chunk")
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("place", "letter")))["letter"], "")
    chunks = coded.groupBy("key", chunk).agg(joined.alias("letters"))
    return chunks.groupBy("key").agg(F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "letters")))["letters"], "").alias("letters"))


def _how_many(letters: str) -> Column:
    return (F.length("letters") - F.length(F.translate("letters", letters, ""))).cast("long")


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation in ``conv_id, turn, role, text``.

    Columns: ``conv_id``; ``gaps``, the missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    turns, each counted for its first fault; ``illegal`` neighbours by role; ``cost`` and ``audit``, the
    initials of the edits (of several cheapest ones, the first in the order of ASCII); ``turns``, an
    array of ``role, text``.

    Turns are in the order of ``turn``, null first, then of role and the text's MD5 hash. A null role
    or text is one space. Rows without ``conv_id`` are one conversation. Conversations that only
    ``listed`` has (``conv_id``) have no turns, faults or edits. A repaired conversation is one value,
    so it has to fit in the memory of a task.
    """
    def key(ids: DataFrame) -> Column:
        return F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key")

    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    turns = turns.select(key(turns), "conv_id", "turn", role, text)
    letters = _letters(turns).withColumn("written", F.translate("letters", _BLANK + _AGAIN, _GONE * 8))
    letters = materialize(letters.withColumn("by_role", F.translate("letters", _CUT + _BLANK + _AGAIN, _SOUND * 3)))
    rules = learn_rules(letters)
    legal = F.regexp_count("by_role", F.lit("(?=su|ua|au)"))
    found = letters.select(
        "key",
        _how_many(_BLANK).alias("blank"),
        _how_many(_AGAIN).alias("duplicate"),
        _how_many(_CUT).alias("truncated"),
        (F.length("letters") - 1 - legal).cast("long").alias("illegal"),
        _repaired(F.col("by_role"), _with_rules(F.col("written"), rules), rules).alias("repair"),
    )
    number = F.col("turn").cast("long")
    old = turns.groupBy("key").agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max(number) - F.min(number) + 1 - F.size(F.collect_set(number)), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", F.md5("text").alias("text_id"), "text"))).alias("old"),
    )

    def repaired(step: Column) -> Column:
        before = F.try_element_at("old", F.nullif(step["places"], F.lit(0)))
        new_role = F.when(step["roles"] == "", before["role"]).otherwise(step["roles"])
        return F.struct(new_role.alias("role"), F.coalesce(before["text"], F.lit("")).alias("text"))

    steps = F.arrays_zip(F.col("repair.places").alias("places"), F.col("repair.roles").alias("roles"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    result = old.join(found, "key").select(
        "key", "conv_id", *counts, "repair.cost", "repair.audit", F.transform(steps, repaired).alias("turns")
    )
    if listed is not None:
        result = listed.select(key(listed), "conv_id").dropDuplicates(["key"]).join(result.drop("conv_id"), "key", "left")
        result = result.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in [*counts, "cost"]})
        result = result.withColumn("audit", F.coalesce("audit", F.lit("")))
        result = result.withColumn("turns", F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")))
    return result.drop("key")
