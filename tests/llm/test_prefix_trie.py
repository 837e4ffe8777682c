"""The trie of conversations and subtree sums against plain versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from gamepulse.llm.prefix_trie import ends_digest, number_turns, prefix_trie
from gamepulse.llm.subtree_sums import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, start string, block long"  # the last two clash with inner names


def shapes():
    rng = random.Random(3)
    yield "random", {i: rng.randrange(i) if i else None for i in range(30)}
    yield "chain", {i: i - 1 if i else None for i in range(12)}
    yield "star", {i: 0 if i else None for i in range(200)}
    yield "comb", {i: (i - 1 if i % 2 else i - 2) if i > 1 else (0 if i else None) for i in range(12)}
    yield "forest", {i: i - 3 if i > 2 else None for i in range(6)}


@pytest.mark.parametrize("name, parents", list(shapes()))
def test_sums_of_all_subtrees(spark, name, parents):
    value = {i: (i * 7) % 11 for i in parents}
    expected = Counter(value)
    for i in sorted(parents, reverse=True):  # parents have smaller numbers
        if parents[i] is not None:
            expected[parents[i]] += expected[i]
    tree = spark.createDataFrame([(i, p, value[i], 1 if i else None) for i, p in parents.items()], "node long, parent long, v long, w long")
    found = {r.node: r.v for r in subtree_sums(tree, "v", "w").collect()}
    assert found == dict(expected)


def test_sums_of_an_empty_forest(spark):
    assert subtree_sums(spark.createDataFrame([], "node long, parent long, v long"), "v").collect() == []


def plain_trie(turns, more=()):
    own = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members = defaultdict(list)
    for c, ts in own.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    kids = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += kids[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    ends = {k: ",".join(str(c) for c in sorted(m) if len(own[c]) == len(k)) for k, m in members.items()}
    return {(min(m), len(k)): (min(members[k[:-1]]) if k else None, len(m), kids[k], leaves[k], saved[k], ends[k])
            for k, m in members.items()}


def test_trie_of_odd_conversations(spark):
    rng = random.Random(5)
    # Made up for the test: conversations over few texts, one log for each of many turns, one very long conversation,
    # repeated rows, nulls, and turns without number.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bb", "", None])) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(100 + c, t, "user", f"turn {t}") for c in range(8) for t in range(c + 1)]
    rows += [(200, t, "user", str(t)) for t in range(2500)] + [(3, 1, "user", "a")] * 2
    rows += [(7, None, "user", "first"), (None, 1, "user", "nobody's"), (-5, 1, "user", "a")]
    data = spark.createDataFrame([(*r, "s", 1) for r in rows], TURNS)
    trie = prefix_trie(data, spark.createDataFrame([(300,), (3,), (None,)], "conv_id long"))
    digest = {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digest(trie.ends).collect()}
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in trie.nodes.collect()}
    expected = plain_trie(rows, [300, 3])
    assert found == {k: v[:-1] for k, v in expected.items()}
    assert digest == {k: hashlib.sha256(v[-1].encode()).hexdigest() for k, v in expected.items() if v[-1]}


def test_trie_without_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.collect() == [] and ends_digest(trie.ends).collect() == []


def test_numbering_across_blocks(spark):
    rows = [(1, t, "", str(t)) for t in [None, None, -3, 0, 1023, 1024, 5000, 5000]]
    found = number_turns(spark.createDataFrame([(*r, "s", 1) for r in rows], TURNS).drop("block"), "text").orderBy("at").collect()
    assert [(r.at, r.turn) for r in found] == list(enumerate([None, None, -3, 0, 1023, 1024, 5000, 5000]))
