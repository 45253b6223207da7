"""Skew-safe row numbering equals a brute-force ranking, also for one very hot group."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raidscope.operators.ordering import count_segments, number_rows, number_segments


def _brute(rows, desc):
    out = {}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        for i, v in enumerate(sorted(values, reverse=desc), start=1):
            out[(g, v)] = i
    return out


def test_hot_group_spans_many_tasks(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(3000, 3100)] + [(None, 5)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(8)
    got = {(r.g, r.v): r.position for r in number_rows(df, [F.col("v").desc()], ["g"]).collect()}
    assert got == _brute(rows, desc=True)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 10_000)), max_size=60, unique=True))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long") if rows else spark.createDataFrame([], "g string, v long")
    got = {(r.g, r.v): r.position for r in number_rows(df, [F.col("v")], ["g"]).collect()}
    assert got == _brute(rows, desc=False)


def test_rows_are_numbered_among_all_rows_though_only_some_are_kept(spark):
    rows = [("a", 0, 10), ("a", 0, 11), ("a", 0, 12), ("a", 64, 5), ("a", 64, 6), ("b", 0, 7)]
    tagged = spark.createDataFrame(rows, "g string, __segment long, __seq long")
    counts = count_segments(tagged, ["g"]).filter("g = 'a'").withColumn("name", F.upper("g"))
    some = tagged.filter(F.col("__seq").isin(7, 11, 12, 6))
    numbered = number_segments(some, ["g"], "position", counts, also=["name"])
    assert sorted(tuple(r) for r in numbered.collect()) == [("a", "A", 2), ("a", "A", 3), ("a", "A", 5)]
