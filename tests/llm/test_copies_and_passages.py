"""Near duplicates against brute force, and benchmark passages in another order."""

import random
import tracemalloc

from raidscope.llm import decontamination


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def shingles(text):
    found = text.split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def least_of_class(texts):
    """The first text of each text's class, by comparing all pairs."""
    root = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_reordered_passage_is_found(spark):
    rng = random.Random(3)
    item = words(rng, 40)
    moved = item[20:] + words(rng, 5) + item[:20]
    half = words(rng, 30) + item[:20]
    documents = [(1, " ".join(moved)), (2, " ".join(half)), (3, " ".join(words(rng, 60))), (4, " ".join(item).upper() + "!")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short")], "item_id long, text string")
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontamination.find_contamination(frame, benchmark).collect()}
    assert found == {(1, 7, 1.0), (4, 7, 1.0)}
    assert sorted(r.doc_id for r in decontamination.clean_documents(frame, benchmark).collect()) == [2, 3]


def test_tiles_do_not_overlap():
    texts = ["a b c d e a b c d e f g"]
    block = decontamination.BenchmarkBlock([1], ["a b c d e x a b c d e"])
    assert [round(c, 3) for _, _, c in block.coverage(texts, 0.0)] == [round(10 / 11, 3)]


def naive_tiling(item, text, tile=5):
    """Words of the item that greedy string tiling marks, by comparing all places in turn."""
    in_item, in_text = set(), set()
    while True:
        best = None
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (
                    i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                    and i + n not in in_item and t + n not in in_text
                ):
                    n += 1
                if n >= tile and (best is None or (-n, i, t - i) < best):
                    best = (-n, i, t - i)
        if best is None:
            return len(in_item)
        n, i, shift = best
        in_item.update(range(i, i - n))
        in_text.update(range(i + shift, i + shift - n))


def test_tiling_equals_a_naive_version():
    rng = random.Random(8)
    items = [rng.choices("ab" if k % 2 else "abcd", k=rng.randint(5, 30)) for k in range(12)]
    texts = [rng.choices("ab" if k % 3 else "abcd", k=rng.randint(0, 40)) for k in range(12)]
    texts += [items[0] + items[1], items[2][10:] + items[2][:10], list("aaaaaaaaaaaa"), list("abababababab")]
    block = decontamination.BenchmarkBlock(list(range(len(items))), [" ".join(i) for i in items])
    found = {(t, i): round(c * len(items[i])) for t, i, c in block.coverage([" ".join(t) for t in texts], 1e-9)}
    naive = {(t, i): naive_tiling(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {pair: n for pair, n in naive.items() if n}


def test_repetitive_texts_take_little_memory():
    block = decontamination.BenchmarkBlock([1, 2], ["one " * 200, "one two " * 100])
    tracemalloc.start()
    found = list(block.coverage(["one " * 100_000, "one two " * 50_000], 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 1.0), (1, 1, 1.0)]
    assert peak < 300 << 20
