"""Token alignment and the support of its links against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gamepulse.llm import token_alignment as alignment
from test_text_functions import tokenizer_path

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made up for the test: nulls, blanks, other scripts, special tokens as text, long runs of one character.
TEXTS = [None, "", "a", " ", "\n\n x \n", "  a   b  ", "one ▁ two", "<|endoftext|> hi", "<s>x</s>", "日本語テキスト😀é é", "\t\tx\r\n",
         "a" * 3000, " " * 3000, "=" * 777, "abc " * 900, "don't we'll 12345", "\x00a\x01", "ﬁﬂ　y", "abc abc"]


def texts():
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choice("ab c\n\té日😀'=1  .the") for _ in range(rng.randint(1, 900))) for _ in range(80)]


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of one text, by the tokenizer libraries and a set of common byte offsets."""
    a = Tokenizer.from_file(tokenizer_path(FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))
    aligner = alignment.Aligner(*(open(tokenizer_path(f), "rb").read() for f in FILES))

    def groups(text):
        whole = (" " + (text or "")).encode()
        sides = [(a.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.a.bytes), (b.encode(text or ""), aligner.b.bytes)]
        if not text or any(b"".join(table[i] for i in ids) != whole for ids, table in sides):
            return []
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        return [tuple([i for i, e in zip(ids, to) if before < e <= cut] for (ids, _), to in zip(sides, ends))
                for before, cut in zip([0, *cuts], cuts)]
    return groups


@pytest.mark.parametrize("most", [500_000, 40, 0])
def test_links_and_their_support(spark, plain_groups, most):
    rows = [(i, t) for i, t in enumerate(texts())] + [(3, " ")]
    groups = [plain_groups(t) for _, t in rows]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    n_docs = Counter(k for x in links for k in x)
    top = {}
    for (a, _), n in n_docs.items():
        top[a] = max(top.get(a, 0), n)
    written = [";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g) for g in groups]
    expected = sorted((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(c.values()),
                       sum(n for k, n in c.items() if n_docs[k] == top[k[0]]), sum(n * n_docs[k] for k, n in c.items()),
                       hashlib.sha256(w.encode()).hexdigest() if w else "", "kept")
                      for (i, _), g, c, w in zip(rows, groups, links, written))
    docs = spark.createDataFrame([(i, t, "kept", 9) for i, t in rows], "doc_id long, text string, row string, n_links int")
    found = alignment.link_support(docs, *map(tokenizer_path, FILES), max_frequent=most).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "row")
    assert sorted(map(tuple, found.collect())) == expected


def test_aligned_tokens(spark, plain_groups):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for r in docs.select("text", alignment.align_tokens("text", *map(tokenizer_path, FILES)).alias("x")).select("text", "x.*").collect():
        a, b, a_sizes, b_sizes = (np.frombuffer(x, "<u4") for x in r[1:])
        found = [(x.tolist(), y.tolist()) for x, y in zip(*(np.split(ids, np.cumsum(n)[:-1]) for ids, n in ((a, a_sizes), (b, b_sizes))))]
        assert (found if len(a) else []) == plain_groups(r.text)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_support(docs, *map(tokenizer_path, FILES)).collect() == []


def test_long_texts_are_cut_alike_in_one_part_and_in_many(monkeypatch):
    aligner = alignment.Aligner(*(open(tokenizer_path(f), "rb").read() for f in FILES))
    given = [t or "" for t in texts()]
    many = list(aligner.align(given))
    monkeypatch.setattr(alignment, "LANE", 1 << 40)
    assert list(aligner.align(given)) == many


def test_a_large_group_pairs_repeated_ids_once():
    a, b = np.array([5, 5, 6] * 20), np.array([1, 2] * 20)
    keys, times = alignment.linked_pairs(a, b, np.array([60]), np.array([40]))
    assert dict(zip(keys.tolist(), times.tolist())) == {x << 32 | y: n * 20 for x, n in ((5, 40), (6, 20)) for y in (1, 2)}
