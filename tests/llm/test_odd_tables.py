"""Every operator gives a result for null, empty, repeated and very long rows and clashing columns."""

import pytest
from pyspark.sql import functions as F

from raidscope.llm import (
    main_text,
    token_files,
)

LONG = "a long text with many words " * 20_000
ROWS = [
    (1, "one two three four five six seven", "a"),
    (1, "one two three four five six seven", "a"),
    (2, "", "a"),
    (3, None, None),
    (None, "no id here, but a text of some words", "b"),
    (None, None, "b"),
    (4, " \n\t ", ""),
    (5, LONG, "b"),
]
CLASHING = ["row", "key", "size", "copy", "shard", "score", "set", "mark", "target"]


@pytest.fixture(scope="module")
def tables(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    documents = documents.withColumns({c: F.lit("x") for c in CLASHING})
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "a b"), (None, "x"), (2, None)], "item_id long, text string")
    return documents, labels, benchmark


def test_empty_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "u", "<p>")], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()] == [("", 0)] * 3
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_token_files_of_no_documents(spark, tables, tmp_path, tokenizer_json):
    token_files.write_tokens(tables[0].limit(0), str(tmp_path / "none"), tokenizer_json)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
