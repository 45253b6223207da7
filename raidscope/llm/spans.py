"""Matches of a pattern with their positions and surroundings, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
_BLOCK = 64


def with_spans(df: DataFrame, text: str, patterns: dict[str, tuple[str, Column]], around: int = 0) -> DataFrame:
    """Adds an array of spans for each pattern: all leftmost matches that do not overlap.

    ``patterns`` maps a new column to a Java pattern that never matches the empty string and to
    a cheap condition that every text with a match meets. Positions count code points from 0;
    ``end`` is exclusive. ``before`` and ``after`` hold up to ``around`` characters between the
    match and its neighbours.
    """
    hits = {f"{name}__hits": F.when(may, F.regexp_extract_all(text, F.lit(p), F.lit(0))) for name, (p, may) in patterns.items()}
    df = df.withColumns(hits)
    gaps = {f"{name}__gaps": F.when(F.size(f"{name}__hits") > 0, F.split(text, p, -1)) for name, (p, _) in patterns.items()}
    df = df.withColumns(gaps)
    return df.withColumns({name: F.expr(_positions(f"{name}__hits", f"{name}__gaps", around)) for name in patterns}).drop(
        *hits, *gaps
    )


def _positions(hits: str, gaps: str, around: int) -> str:
    """SQL that adds up the lengths of matches and of the text between them.

    Sums run over blocks of matches first, then within each block, so that the work grows
    with the number of matches and not with its square.
    """
    none = f"cast(array() as array<{SPAN}>)"
    last = f"least({_BLOCK} * b + {_BLOCK}, size({hits})) - 1"
    lengths = f"aggregate(sequence({_BLOCK} * b, {last}), 0, (n, i) -> n + length({gaps}[i]) + length({hits}[i]))"
    blocks = f"sequence(0, (size({hits}) - 1) div {_BLOCK})"
    begins = f"""aggregate({blocks}, array(0), (sums, b) -> concat(sums, array(element_at(sums, -1) + {lengths})))"""
    span = f"""named_struct(
        'start', acc.at + length({gaps}[i]), 'end', acc.at + length({gaps}[i]) + length({hits}[i]), 'value', {hits}[i],
        'before', right({gaps}[i], {around}), 'after', left({gaps}[i + 1], {around}))"""
    block = f"""aggregate(
        sequence({_BLOCK} * b, {last}), named_struct('at', begin, 'found', {none}),
        (acc, i) -> named_struct(
            'at', acc.at + length({gaps}[i]) + length({hits}[i]), 'found', concat(acc.found, array({span}))),
        acc -> acc.found)"""
    found = f"flatten(transform(slice({begins}, 1, size({blocks})), (begin, b) -> {block}))"
    return f"if(size({hits}) > 0, {found}, {none})"
