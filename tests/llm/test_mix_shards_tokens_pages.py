"""Exact targets, shard shares, token round trips and main text."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays
from tokenizers import Tokenizer

from raidscope.llm import main_text, mixing, sharding, token_codes, token_files


def test_targets_and_taken_words(spark):
    sizes = {"a": 9000, "b": 300, None: 6000}
    rows = [(i, s, "w " * 30) for s, n in sizes.items() for i in range(n // 30)]
    documents = spark.createDataFrame([(k, s, t) for k, (_, s, t) in enumerate(rows)], "doc_id long, source string, text string")
    placed = mixing.place_documents(documents).select("row.*", "size", "target", "shards").collect()
    # Weights are 1, 2 and 3. The source b is full at 900 words; a and null share the other 14,400.
    assert {r.source: round(r.target) for r in placed} == {"a": 3600, "b": 900, None: 10800}
    taken = Counter()
    for r in placed:
        taken[r.source] += r["size"] * len(r.shards)
        assert len(r.shards) <= 3
    assert taken == {"a": 3600, "b": 900, None: 10800}
    mixed = Counter(r.source for r in mixing.mix_documents(documents).collect())
    assert mixed == {"a": 120, "b": 30, None: 360}


def test_splitting_tree_deals_every_block_once(spark):
    blocks = spark.range(100).selectExpr("'=a' source_key", "id block", "1 copy")
    dealt = mixing.deal_blocks(blocks, 7).collect()
    assert sorted(r.block for r in dealt) == list(range(100))
    assert set(Counter(r.shard for r in dealt).values()) <= {13, 14, 15, 16}


def test_lookup_table_is_even_and_stable():
    before, after = sharding.lookup_table(10, 1009), sharding.lookup_table(11, 1009)
    assert set(Counter(before).values()) == {100, 101}
    assert sum(a != b and b != 10 for a, b in zip(before, after)) < 0.1 * 1009


@settings(max_examples=60, deadline=None)
@given(arrays.arrays(np.int64, st.integers(0, 1500), elements=st.integers(0, 2**33)))
def test_codes_round_trip(ids):
    code = token_codes.encode_ids(ids)
    assert token_codes.decode_ids(code).tolist() == ids.tolist()
    for i in {0, len(ids) // 2, len(ids) - 1} & set(range(len(ids))):
        assert token_codes.id_at(code, i) == ids[i]


def test_token_files_equal_direct_encoding(spark, data_root, tmp_path, tokenizer_json):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    token_files.write_tokens(documents, str(tmp_path / "t"), tokenizer_json, segment_tokens=5000)
    found = sorted(map(tuple, token_files.read_tokens(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1])
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch([t for _, t in rows], add_special_tokens=False)
    start, expected = 0, []
    for (doc_id, _), one in zip(rows, encoded):
        ids = np.array([*one.ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_remembered_words_change_no_ids(tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "_KNOWN_WORDS", 3)
    tokens = token_files.WordTokens(tokenizer_json)
    texts = ["don't stop\x01 now", "a \x01 b", "", " \n\t", "now\u3000then\x0bstop <|endoftext|>x", "e\u0301 \u0301 a", "42 a b now"]
    for own in (texts, texts[::-1], texts[:1], texts):
        alone = [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in own]
        assert [x.tolist() for x in tokens.encode(own)] == alone
    assert len(tokens.recent) < 30


def test_main_text_of_pages():
    # Made-up pages, one with an article element and one without.
    marked = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div><article><h1>Head</h1>"
        "<p>One &amp;\n two<br>three<p>Four</p><form>Name</form><section class='comments'><p>Nice</p></section></article>"
        "<footer>&copy; all</footer>"
    )
    plain = (
        "<body class='with-sidebar'><div id='cookie-notice'>We use cookies</div><div><p>This is a paragraph with a good "
        "number of words in it.</p><p>And here is a second one that says a little more.</p></div>"
        "<ul><li><a href=a>Next</a></li><li><a href=b>Last</a></li></ul>"
    )
    first, second = main_text.main_texts([marked, plain], main_text.block_tree())
    assert first == "Head\n\nOne & two three\n\nFour"
    assert second == (
        "This is a paragraph with a good number of words in it.\n\nAnd here is a second one that says a little more."
    )


def test_names_and_forms_around_the_whole_page_do_not_hide_it():
    # Made-up pages.
    first = "This is a paragraph with a good number of words in it."
    second = "And here is a second one that says a little more."
    menu = "<ul class='menu'><li><a href=a>Next</a></li><li><a href=b>Last</a></li></ul><div class='ad'>Buy now</div>"
    for start, end in (
        ("<form id='aspnetForm'>", "</form>"),
        ("<div class='content-with-sidebar'>", "</div>"),
        ("<div class='elementor-widget-container'>", "</div>"),
    ):
        pages = [f"{start}{menu}<p>{first}</p><p>{second}</p>{end}", f"{menu}{start}<p>{first}</p>{end}{start}<p>{second}</p>{end}"]
        assert main_text.main_texts(pages, main_text.block_tree()) == [f"{first}\n\n{second}"] * 2


def test_comments_and_notices_longer_than_the_article_are_left_out():
    # Made-up pages.
    article = "<h1>A short piece</h1><p>It says one thing.</p>"
    long = "<p>Many more words than the piece itself has, and then some more of them again.</p>" * 20
    for page in (
        f"{article}<div class='comments'>{long}</div>",
        f"<div id='cookie-notice'>{long}</div>{article}",
        f"<form id='page'><div class='cookie'>{long}</div>{article}<div class='comment-list'>{long}</div></form>",
    ):
        assert main_text.main_texts([page], main_text.block_tree()) == ["A short piece\n\nIt says one thing."]


def test_unclosed_anchors_hide_no_text():
    # Made-up pages.
    text = "This is a paragraph with a good number of words in it."
    for anchor in ("<a name=top>", "<a href=/top>Top", "<p><a href=/top>Top</p>"):
        page = f"{anchor}<p>{text}</p><p>{text}</p><p>{text}</p>"
        assert main_text.main_texts([page], main_text.block_tree())[0].endswith("\n\n".join([text] * 3))
    linked = f"<p>{text}</p><a href=/next><div>Read the next piece</div><div>Another one with a title</div></a>"
    assert main_text.main_texts([linked], main_text.block_tree()) == [text]


def test_mix_spreads_evenly_over_partitions(spark):
    documents = spark.range(4000).selectExpr("id doc_id", "'a' source", "concat('word ', id) text")
    parts = mixing.mix_documents(documents, shards=3).rdd.glom().map(len).collect()
    assert sum(parts) == 4000 and len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(parts) < 2 * 4000 / len(parts)
