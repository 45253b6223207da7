"""Repair, formatting and hard negatives against brute-force versions."""

import hashlib
import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from raidscope.llm import chat_format, conversation_repair, hard_negatives

TURNS = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def repaired_by_search(turns):
    """Cheapest edits and their result by searching all edits in the order of cost and name."""
    fault = faults(turns)
    rest, done = [(0, "", 0, 0, ())], set()
    allowed = {0: "su", 1: "u", 2: "a", 3: "u"}
    after = {"s": 1, "u": 2, "a": 3}
    while rest:
        cost, edits, at, state, result = heapq.heappop(rest)
        if at == len(turns) and state in (0, 3):
            return cost, edits, list(result)
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if role[0] in allowed[state]:
                heapq.heappush(rest, (cost + 2, edits + "I", at, after[role[0]], (*result, (role, ""))))
        if at == len(turns):
            continue
        heapq.heappush(rest, (cost + 3, edits + "D", at + 1, state, result))
        if fault[at] in ("", "truncated"):
            cut, (old, text) = fault[at] == "truncated", turns[at]
            for role in {old, "user", "assistant"}:
                if role[:1] in allowed[state] and role[:1]:
                    edit, extra = ("K", 0) if role == old else ("R", 2)
                    heapq.heappush(rest, (cost + extra + cut, edits + edit, at + 1, after[role[0]], (*result, (role, text))))
    raise AssertionError


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up turns with every kind of fault.
    rng = random.Random(4)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""])
            rows.append((conv, turn, role, rng.choice(["", " \t", "Yes.", f"Is it {turn}?", f"It is {turn}", f"So {turn}! \n"])))
    listed = spark.createDataFrame([(c,) for c in range(302)], "conv_id long")
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS), listed).collect()
    assert len(found) == 302
    for r in found:
        turns = [(role, text) for c, _, role, text in rows if c == r.conv_id]
        cost, edits, result = repaired_by_search(turns)
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == (cost, edits, result)
        fault = faults(turns)
        assert [r.blank, r.duplicate, r.truncated] == [fault.count(f) for f in ("blank", "duplicate", "truncated")]
        starts = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])) and r.gaps == 0


def test_long_conversation_with_nulls_and_gaps(spark):
    rows = [(1, 2 * i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(9000)]
    rows += [(None, None, None, None), (2, None, "user", "Hi."), (2, 5, "assistant", "Hi.")]
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1].audit == "K" * 9000 and found[1].gaps == 8999 and found[1].illegal == 0
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("D", 1, 0)
    assert (found[2].audit, found[2].gaps) == ("KK", 0)
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_formatted_conversations_read_back(spark):
    # Made-up texts from pieces of control strings, escaped ones included.
    rng = random.Random(6)
    pieces = ["<", "\\", "|", "im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "user\n", "é 😀", "<\\s>", "", "x " * 50]
    rows = [
        (c, t, rng.choice(["user", "assistant", "system", None, "a\n<s> b+%"]), "".join(rng.choices(pieces, k=rng.randrange(9))) or None)
        for c in range(150)
        for t in range(c % 7)
    ]
    made = chat_format.format_conversations(spark.createDataFrame(rows, TURNS).withColumn("segments", F.lit(0)))
    got = {r.conv_id: r for r in chat_format.read_back(made).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(learnt)
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def mined_by_brute_force(rows):
    known = {}
    for i, label, v in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[1])):
        if all(x is not None and np.isfinite(x) for x in v):
            known.setdefault(i, (label, np.floor(256 * np.array(v, float)).astype(int)))
    found = set()
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scored = sorted((-int(v @ w), i, other == label) for i, (other, w) in known.items() if i != a)
        for positive, i, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            found |= {(a, i, k + 1, n, -positive, -s) for k, (s, n, _) in enumerate(window)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    # Clusters of different norms, with equal vectors, so that ties occur and the tree has several levels.
    vectors = np.round(centres[rng.integers(12, size=1500)] * rng.choice([0.2, 1, 3], size=(1500, 1)) + rng.normal(size=(1500, 8)) * 0.05, 1)
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None, [1.0] * 8), (2010, 1, None), (2020, 1, [None] * 8), (2030, 1, [float("nan")] * 8), (-10, 9, [1.0] * 8), rows[40]]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    want = mined_by_brute_force(rows)
    assert len(want) > 3000
    assert {tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()} == want
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_leaves_out_what_lies_outside(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16)) * 100
    vectors = np.floor(centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16))).astype(np.int32)
    tree = hard_negatives.CoverTree(np.arange(4000), np.zeros(4000, int), vectors)
    anchor = vectors[:1].astype(float)
    best = np.array([float((anchor[0] ** 2).sum()) * 0.95])
    leaves, _, _ = tree.leaves(anchor, best, np.array([np.inf]))
    assert 0 < (tree.end[leaves] - tree.begin[leaves]).sum() < 1000
