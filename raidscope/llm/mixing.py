"""Mixes sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks of about equal size at random, and its target says how many
copies of its blocks the mix takes. A tree then deals the exact stock of blocks to the output
shards: at each node a random half of the blocks goes to the left half of the shards, so each
source's part of it follows the multivariate hypergeometric distribution. A shard shuffles its
own blocks. All decisions are made on tables of blocks, which do not grow with the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidscope.sources.checkpoint import materialize
from raidscope.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SHARDS = 16
CELLS = 1024  # finest parts of a source, and blocks of the whole mix
WORD = r"[^\x20\x09-\x0D]+"


def _keyed(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, its source's key, its size in words, and its random place and cell."""
    place = F.xxhash64(F.lit("mix"), "doc_id", "text")
    return documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.pmod(place, F.lit(CELLS)).alias("cell"),
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to ``source_key, source_size``, one row for each source.

    Sources in order of code points, null last, weigh 1, 2, 3 and so on again. They share the
    sum of all sizes by weight. No target exceeds ``MAX_COPIES`` times its source's size; what
    is above that is shared again by weight. In order of size to weight, the full sources come
    first, so running sums find the share of a unit of weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    limit = MAX_COPIES * F.col("source_size")
    weighed = sizes.withColumn("weight", weight).withColumn("limit", limit)
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    shared = weighed.withColumn("unit", left / open_weight)
    fits = F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "unit"))
    unit = F.min(fits).over(everything)["unit"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(unit * F.col("weight"), F.col("limit").cast("double")))
    return shared.withColumn("target", target).select("source_key", "source_size", "target")


def deal_blocks(blocks: DataFrame, shards: int) -> DataFrame:
    """Deal rows of ``source_key, block, copy`` to ``shards`` by the splitting tree."""
    dealt = blocks.withColumn("shard", F.lit(0)).withColumn("width", F.lit(shards))
    level = 0
    while 2**level < shards:
        node = Window.partitionBy("shard", "width")
        order = F.xxhash64(F.lit(level), "source_key", "block", "copy")
        rank = F.row_number().over(node.orderBy(order, "source_key", "block", "copy"))
        half = F.floor(F.col("width") / 2).cast("int")
        quota = F.round(F.count("*").over(node) * half / F.col("width"))
        dealt = dealt.withColumns({"half": half, "left": rank <= quota})
        dealt = dealt.withColumns(
            {
                "shard": F.when(F.col("left"), F.col("shard")).otherwise(F.col("shard") + F.col("half")),
                "width": F.when(F.col("left"), F.col("half")).otherwise(F.col("width") - F.col("half")),
            }
        ).drop("half", "left")
        level += 1
    return dealt.drop("width")


def _last_places(drawn: DataFrame, light: DataFrame) -> DataFrame:
    """Where each source's partial copy ends: ``source_key, cell, last_place, extra_place``.

    In the cell that holds the end, documents are taken by place while they fit. Of all later
    documents of the source, the one that comes nearest to the missing words is taken too.
    """
    edge = drawn.filter(~F.col("more") & (F.col("begin") < F.col("part")))
    edge = edge.select("source_key", "cell", (F.col("part") - F.col("begin")).alias("wanted"))
    running = F.sum("size").over(Window.partitionBy("source_key").orderBy("place"))
    fits = light.join(edge, ["source_key", "cell"]).withColumn("reached", running).filter("reached <= wanted")
    last = fits.groupBy("source_key", "cell").agg(F.max("place").alias("last_place"), F.max("reached").alias("reached"))
    ends = edge.join(last, ["source_key", "cell"], "left").select(
        "source_key",
        F.col("cell").alias("last_cell"),
        "last_place",
        (F.col("wanted") - F.coalesce("reached", F.lit(0))).alias("missing"),
    )
    ends = materialize(ends)
    later = (F.col("cell") > F.col("last_cell")) | (
        (F.col("cell") == F.col("last_cell")) & F.coalesce(F.col("place") > F.col("last_place"), F.lit(True))
    )
    nearer = later & (F.col("size") > 0) & (F.col("size") < 2 * F.col("missing"))
    nearest = F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "cell", "place"))
    # Joined by cell, so that a large source is spread over many tasks.
    open_cells = drawn.select("source_key", "cell").join(ends, "source_key").filter("cell >= last_cell")
    extra = light.join(open_cells, ["source_key", "cell"]).filter(nearer).groupBy("source_key").agg(nearest.alias("nearest"))
    none = F.lit(None).cast("long")
    places = ends.filter("last_place is not null").select(
        "source_key", F.col("last_cell").alias("cell"), "last_place", none.alias("extra_place")
    )
    extras = extra.select("source_key", "nearest.cell", none.alias("last_place"), F.col("nearest.place").alias("extra_place"))
    both = places.unionAll(extras).groupBy("source_key", "cell")
    return both.agg(F.max("last_place").alias("last_place"), F.max("extra_place").alias("extra_place"))


def _draws(keyed: DataFrame, shards: int) -> DataFrame:
    """For each cell of a source: its copies, the places that get one more, and their shards."""
    light = materialize(keyed.select("source_key", "size", "place", "cell"))
    cells = materialize(light.groupBy("source_key", "cell").agg(F.sum("size").alias("words")))
    targets = source_targets(cells.groupBy("source_key").agg(F.sum("words").alias("source_size")))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    size, whole = F.greatest("source_size", F.lit(1)), F.col("whole")
    sources = targets.withColumns(
        {
            "whole": F.floor(F.col("target") / size + 1e-9),
            "n_blocks": F.greatest(F.lit(1), F.least(F.lit(CELLS), F.round(CELLS * size / F.greatest(total, F.lit(1))))),
        }
    ).withColumn("part", F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size")))
    in_order = Window.partitionBy("source_key").orderBy("cell")
    drawn = cells.join(sources, "source_key").withColumns(
        {
            "begin": F.sum("words").over(in_order) - F.col("words"),
            "block": F.floor(F.col("cell") * F.col("n_blocks") / CELLS),
        }
    )
    drawn = materialize(drawn.withColumn("more", F.col("begin") + F.col("words") <= F.col("part")))
    drawn = drawn.join(_last_places(drawn, light), ["source_key", "cell"], "left").withColumn(
        "last_place", F.when(F.col("more"), F.lit(2**63 - 1)).otherwise(F.col("last_place"))
    )
    partly = F.coalesce("last_place", "extra_place").isNotNull()
    copies = F.max(whole + partly.cast("int"))
    stock = drawn.groupBy("source_key", "block").agg(copies.alias("copies")).filter("copies > 0")
    blocks = stock.select("source_key", "block", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    dealt = deal_blocks(blocks, shards).groupBy("source_key", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("dealt")
    )
    columns = ["source_key", "cell", "source_size", "target", "whole", "last_place", "extra_place", "dealt"]
    return materialize(drawn.join(dealt, ["source_key", "block"], "left").select(*columns))


def place_documents(documents: DataFrame, shards: int = SHARDS, keep: list[str] | None = None) -> DataFrame:
    """``row, size, source_size, target, shards``: the shards that get a copy of each document.

    ``row`` holds the columns ``keep`` of the document, or all; only they are shuffled. Null texts have size 0. Repeated rows are taken
    equally often. The words taken from a source differ from its target by less than a document,
    if rows do not repeat.
    """
    keyed = _keyed(documents, keep or documents.columns)
    found = keyed.join(_draws(keyed, shards), ["source_key", "cell"])
    drawn = (F.col("place") <= F.col("last_place")) | (F.col("place") == F.col("extra_place"))
    copies = F.col("whole") + F.coalesce(drawn.cast("int"), F.lit(0))
    dealt = F.slice(F.coalesce("dealt", F.array().cast("array<int>")), F.lit(1), copies.cast("int"))
    return found.select("row", "size", "source_size", "target", dealt.alias("shards"))


def mix_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix: a row of ``documents`` for every copy taken, each shard shuffled within itself.

    Partitions follow each other in order of shard and random place. Places are spread evenly, so
    ``spark.sql.shuffle.partitions`` alone sets how much a partition holds.
    """
    copies = place_documents(documents, shards).select("row", F.posexplode("shards").alias("copy", "shard"))
    random = F.xxhash64(F.lit("order"), "copy", "row.doc_id", "row.text")
    order = F.col("shard") + F.shiftrightunsigned(random, 11) / F.lit(2.0**53)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = copies.select("row", order.alias("order"))
    mixed = mixed.repartitionById(parts, F.floor(F.col("order") * parts / shards).cast("int"))
    return mixed.sortWithinPartitions("order").select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every collected document the mix takes, repeats counted."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return place_documents(documents, keep=["doc_id"]).select("row.doc_id", "size", "source_size", "target", taken, "shards")
