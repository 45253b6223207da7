"""Removes personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the protected entities.
Terms near an entity are counted against the whole corpus. How much a term reveals is what it
leaves unknown: ``-log2 P(entity | term)`` bits, where the probability is the smoothed share of
the documents with the term that have it near the entity. Terms that leave at most ``MAX_BITS``
are generalised throughout each text that holds the entity, and those that leave almost nothing
are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.llm.spans import with_spans
from raidscope.sources.checkpoint import materialize
from raidscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_BITS = 1.0
REMOVE_BITS = 0.1
# Added to the documents with a term, so that rare terms are less certain to reveal anything.
SMOOTHING = 0.2
AROUND = 60

# Each equals the plain pattern in its comment. Possessive repeats and the look behind only keep
# long runs of characters from being tried again at each place.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A name or word of three characters or more, also with hyphens, between white space, quotes and
# marks or the ends of the text, so never part of an address.
TERM = r"""(?<![^\s("'])\p{L}[\p{L}\p{M}'-]{2,}(?<!['-])(?=[,.;:!?)"']*+(?:\s|\z))"""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(span: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(span["value"])

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.length(digits).between(13, 19) & (luhn % 10 == 0)


def _is_phone(span: Column) -> Column:
    return F.length(_digits(span["value"])).between(9, 15)


def entity_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key`` and an array of spans for each kind of personal data.

    ``text`` is kept where it holds any.
    """
    text = F.coalesce("text", F.lit(""))
    digit = F.col("text").rlike("[0-9]")
    found = with_spans(
        documents.select("doc_id", text.alias("text")),
        "text",
        {
            "email": (PATTERNS["email"], F.contains("text", F.lit("@"))),
            "ip": (PATTERNS["ip"], digit),
            "card": (PATTERNS["card"], digit),
            "phone": (PATTERNS["phone"], F.contains("text", F.lit("+"))),
        },
        AROUND + 1,
    )
    found = found.select(
        "doc_id",
        "text",
        F.unhex(F.md5("text")).alias("text_key"),
        "email",
        F.filter("ip", _is_ip).alias("ip"),
        F.filter("card", _is_card).alias("card"),
        F.filter("phone", _is_phone).alias("phone"),
    )
    return found.withColumn("text", F.when(sum(F.size(k) for k in KINDS) > 0, F.col("text")))


def _each(kind: str, made: Callable[[Column, Column], Column]) -> Column:
    """The array of spans of a kind, with ``made(span, kind)`` in place of each span."""
    return F.transform(kind, lambda span: made(span, F.lit(kind)))


def _entity(span: Column, kind: Column) -> Column:
    return F.concat(kind, F.lit(":"), F.lower(span["value"]))


def _terms_near(span: Column, kind: Column) -> Column:
    """``entity``, a line break and ``term`` for each term whole within ``AROUND`` characters."""
    before, after = span["before"], span["after"]
    before = F.when(F.length(before) > AROUND, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    after = F.when(F.length(after) > AROUND, F.regexp_replace(after, r"\S++\z", "")).otherwise(after)
    terms = F.regexp_extract_all(F.lower(F.concat(before, span["value"], after)), F.lit(TERM), F.lit(0))
    return F.transform(terms, lambda term: F.concat(_entity(span, kind), F.lit("\n"), term))


def telling_terms(entities: DataFrame, documents: DataFrame, max_bits: float = MAX_BITS) -> DataFrame:
    """``entity, term, bits`` of terms that leave at most ``max_bits`` of an entity unknown."""
    near = F.array_distinct(F.flatten(F.concat(*(_each(k, _terms_near) for k in KINDS))))
    together = entities.filter("text is not null").select(F.explode(near).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    together = materialize(
        together.select(F.substring_index("pair", "\n", 1).alias("entity"), F.substring_index("pair", "\n", -1).alias("term"), "n")
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    everywhere = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("total"))
    bits = F.greatest(F.lit(0.0), F.log2((F.col("total") + SMOOTHING) / F.col("n")))
    return together.join(everywhere, "term").select("entity", "term", bits.alias("bits")).filter(F.col("bits") <= max_bits)


def revealing_terms(entities: DataFrame, documents: DataFrame, max_bits: float = MAX_BITS) -> DataFrame:
    """``text_key`` and the array ``terms`` of spans ``start, end, bits`` that give entities away.

    A term counts wherever it stands in a text with the entity that it reveals.
    """
    holders = entities.filter("text is not null")
    words = with_spans(holders.select("text_key", "text"), "text", {"words": (TERM, F.lit(True))})
    # A plain explode filters by size below, which would search the text again for each word.
    words = words.select("text_key", F.explode_outer("words").alias("w"))
    words = words.select("text_key", F.lower("w.value").alias("term"), "w.start", "w.end")
    held = holders.select("text_key", F.explode(F.array_distinct(F.concat(*(_each(k, _entity) for k in KINDS)))).alias("entity")).distinct()
    return (
        words.join(telling_terms(entities, documents, max_bits), "term")
        .join(held, ["text_key", "entity"])
        .groupBy("text_key", "start", "end")
        .agg(F.min("bits").alias("bits"))
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "bits"))).alias("terms"))
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of every document: one array for each of ``KINDS``, and ``terms``.

    Null and empty texts have none. Repeated rows give repeated results.
    """
    entities = materialize(entity_spans(documents))
    found = entities.drop("text").join(revealing_terms(entities, documents), "text_key", "left")
    none = F.array().cast("array<struct<start:int,end:int,bits:double>>")
    return found.withColumn("terms", F.coalesce("terms", none))


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind.

    Revealing terms become ``<term>`` or are removed. Where spans overlap, the first counts.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    keyed = documents.select(row.alias("row"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))

    def mark(span: Column, label: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), label.alias("label"))

    marks = [_each(k, lambda s, kind: mark(s, F.concat(F.lit("<"), kind, F.lit(">")))) for k in KINDS]
    marks.append(F.transform("terms", lambda s: mark(s, F.when(s["bits"] <= REMOVE_BITS, "").otherwise("<term>"))))
    spans = find_personal_data(documents).dropDuplicates(["text_key"]).select("text_key", F.array_sort(F.concat(*marks)).alias("marks"))
    clean = F.expr(
        """aggregate(marks, named_struct('at', 0, 'out', ''), (acc, m) -> if(m.start < acc.at, acc, named_struct(
            'at', m.end, 'out', concat(acc.out, substr(row.text, acc.at + 1, m.start - acc.at), m.label))),
            acc -> concat(acc.out, substr(row.text, acc.at + 1)))"""
    )
    return keyed.join(spans, "text_key").select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every collected document.

    A span reads ``kind:start:end``. ``base_sha256`` covers those that patterns find; ``spans``
    adds revealing terms.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.concat(*(_each(k, lambda s, kind: F.concat_ws(":", kind, s["start"], s["end"])) for k in KINDS))
    terms = F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans"))
