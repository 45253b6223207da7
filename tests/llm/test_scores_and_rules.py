"""Quality models: exact counts, held-out accuracy and monotonic trees."""

import collections
import re
import zlib
from unittest import mock

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from raidscope.llm import preference_ranking, quality_rules
from raidscope.llm.statistics import MEASURES, text_statistics


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:]))
    often = collections.Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab#é  \n\t\x0b\x1f😀"), max_size=6))
def test_counts_equal_plain_python(texts):
    found = text_statistics(texts)
    assert found[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]].values.tolist() == [
        plain_counts(t) for t in texts
    ]


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas()
    scores = preference_ranking.document_scores(spark, tables).toPandas().merge(labels, on="doc_id")
    unseen = scores[scores["held_out"]]
    assert (unseen["predicted"] == unseen["quality"]).mean() > 0.95
    assert scores["score"].between(0, 1).all()
    rules = quality_rules.document_verdicts(spark, tables).toPandas().merge(labels, on="doc_id")
    judged = rules[~rules["base_failed"]]
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.95


def test_trees_fall_on_constrained_columns():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = ((np.sin(9 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 2000)) > 0.8).astype(float)
    model = quality_rules.fit_trees(x, y, np.array([-1, 0]))
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(model.score(grid)) <= 1e-9).all()
    free = quality_rules.fit_trees(x, y, np.array([0, 0]))
    assert ((free.score(x) > 0) == y).mean() > 0.85


def test_no_pairs_gives_even_scores():
    sample = text_statistics(["some words"]).assign(quality=1)
    model = preference_ranking.fit_ranking(pd.DataFrame(sample))
    assert model.score(sample).tolist() == [0.5]


def test_ranking_learns_from_every_labelled_document(spark):
    """All labelled documents move the model, as many as there may be; the text is made up for the test."""
    rows = [(i, "plain words in a row " * 3 if i % 2 else "# # $ $ plain words ! " * 3, i % 2) for i in range(12_000)]
    learned = [i for i in range(12_000) if zlib.crc32(str(i).encode()) % 3 != 1]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    seen = []
    fit = preference_ranking.fit_ranking
    with mock.patch.object(preference_ranking, "fit_ranking", lambda found: seen.append(found.count()) or fit(found)):
        scores = preference_ranking.score_documents(table.drop("quality"), table.drop("text")).toPandas()
    assert seen == [len(learned)]
    assert (scores["predicted"] == scores["doc_id"] % 2).all()


def test_summed_pairs_equal_single_pairs():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(size=(300, len(MEASURES))), columns=MEASURES)
    rows["quality"] = (rows[MEASURES[0]] + rng.normal(size=300) > 0).astype(int)
    model = preference_ranking.fit_ranking(rows)
    x = model.scaled(rows)
    pairs = (x[rows["quality"] == 1][:, None] - x[rows["quality"] == 0]).reshape(-1, len(MEASURES))
    slope = -(pairs / (1 + np.exp(pairs @ model.weights))[:, None]).mean(axis=0) + 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3
    assert (model.score(rows) < 0.5).sum() == (rows["quality"] == 0).sum()
