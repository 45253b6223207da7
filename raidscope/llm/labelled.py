"""A bounded sample of labelled documents, as statistics on the driver, to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidscope.llm.statistics import statistics_of


def known_labels(labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id, quality`` (0 or 1), once for each labelled document.

    ``learn_from`` is a condition on ``doc_id``. Labels that are null are left out; of
    repeated labels the lowest counts.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    if learn_from is not None:
        known = known.filter(learn_from)
    return known.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def labelled_statistics(documents: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Statistics and ``quality`` (0 or 1) of at most ``rows`` labelled documents.

    The sample takes documents in the order of a hash of ``doc_id``, so reruns agree. Of
    repeated documents any one counts.
    """
    sample = known_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    found = texts.select("doc_id", "quality", statistics_of(F.col("text")).alias("s"))
    return found.select("doc_id", "quality", "s.*").toPandas().sort_values("doc_id", ignore_index=True)
