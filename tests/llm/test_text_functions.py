"""Functions on single texts against the tokenizer libraries and plain versions."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from gamepulse.llm import bpe, decontamination, quality, simhash, token_counts

# Made up for these tests, odd characters and special strings included.
TEXTS = ["", " ", "  two  spaces ", "a\n\n b\t", "▁x ▁", "<s> </s> <unk> <0x0A>", "<|endoftext|>a<|startoftext|> ΟΔΟΣ. it's I'LL",
         "é ́ İI", "\x1c a\x1fb\x00c\x85d", "aaaaaaaaaaaaaaa " * 3, "ab" * 3000, "日本語 テキスト 🎉🎉", "The cat sat on the mat.\n" * 5]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library():
    path = tokenizer_path("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    own = token_counts.PreTokenCounts(model, token_counts.whole_tokens(model))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [own.text(t) for t in TEXTS] == [len(library.encode(t)) for t in TEXTS]


def test_encoding_and_decoding_equal_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        own = bpe.WordTokenizer(f.read())
    for text, ids in zip(TEXTS, own.encode(TEXTS)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("pairs", [["ab", "bc", "abc", "aa"], ["aa", "aaa", "aaaa"], ["bc", "abc", "ab"]])
def test_merge_rounds_equal_one_merge_at_a_time(pairs):
    symbols = ["a", "b", "c", *dict.fromkeys(pairs)]
    rules = {}
    for p in pairs:  # every way to make the pair from known symbols
        for k in range(1, len(p)):
            if p[:k] in symbols and p[k:] in symbols:
                rules[p[:k], p[k:]] = len(rules)
    table = bpe.MergeRules(*(np.array([symbols.index(x) for x in xs]) for xs in zip(*((a, b, a + b) for a, b in rules))), len(symbols))
    rng = random.Random(3)
    words = ["".join(rng.choices("abc", weights=(5, 2, 1), k=rng.randint(1, 12))) for _ in range(300)]
    merged, lengths = table.merge(np.array([symbols.index(c) for w in words for c in w]), np.array([len(w) for w in words]))
    for word, own in zip(words, np.split(merged, np.cumsum(lengths)[:-1])):
        parts = list(word)
        while ranks := [(rules[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rules]:
            i = min(ranks)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert [symbols[s] for s in own] == parts


def test_repeated_words_cover_windows_found_twice():
    rng = random.Random(5)
    for n in [0, 7, 8, 9, 40, 200]:
        words = [rng.choice([b"a", b"b"]) for _ in range(n)]
        windows = [tuple(words[i:i + 8]) for i in range(n - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality.repeated_words(words) == len(covered)


def test_distance_of_histograms():
    p, q = np.array([1.0, 0.0]), np.array([0.0, 3.0])
    assert quality.js_distance(p, q) == 1.0
    assert quality.js_distance(p, 5 * p) == 0.0
    assert quality.js_distance(p, 0 * p) == 0.0


def edit_distance_to_part(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[:], 0
        for i, p in enumerate(pattern, 1):
            row[i] = min(last[i] + 1, row[i - 1] + 1, last[i - 1] + (p != c))
        best = min(best, row[-1])
    return best


def test_edit_matches_equal_the_plain_table():
    rng = random.Random(9)
    pairs = [("".join(rng.choices("abc", k=rng.randint(1, 12))), "".join(rng.choices("abc", k=rng.randint(0, 30))))
             for _ in range(300)]
    codes = lambda text: np.frombuffer(text.encode("utf-32-le"), np.uint32)
    found = decontamination.edit_matches([codes(p) for p, _ in pairs], [codes(t) for _, t in pairs])
    for (pattern, text), distance, end in zip(pairs, *found):
        assert distance == edit_distance_to_part(pattern, text)
        shorter = [k for k in range(len(text) + 1) if edit_distance_to_part(pattern, text[:k]) == distance]
        assert end == shorter[0]


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        chars[k:k + 1] = rng.choice([[], [rng.choice("abcdefgh")], [chars[k], rng.choice("abcdefgh")]])
    return "".join(chars)


def test_passages_are_found_after_edits():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuw", k=rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.randint(14, 60)).capitalize() + ".") for i in range(100)]
    finder = decontamination.PassageFinder(items, similarity=0.8, min_words=5)
    exact = [f"{text(30)}\n{t.upper()} {text(30)}" for _, t in items]
    assert [[m[0] for m in found] for found in finder.find(exact)] == [[i] for i, _ in items]
    near = [f"{text(30)} {edited(t, int(0.15 * len(t)), rng)} {text(30)}" for _, t in items]
    assert sum([m[0] for m in found] == [i] for (i, _), found in zip(items, finder.find(near))) >= 90
    assert not any(finder.find([text(300) for _ in range(20)] + ["", " .", "x" * 5000]))


def test_short_items_match_exactly_or_not_at_all():
    finder = decontamination.PassageFinder([(1, "it is a cat so"), (2, "the cat"), (3, "")], 0.8, 5)
    assert list(finder.find(["Well, it is a cat, so the cat", "it is a cat"])) != [[], []]
    assert list(finder.find(["so it is a cat so be it"])) == [[(1, 3, 17, 0, 1.0)]]


def test_parts_add_up_for_every_distance():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 500, dtype=np.uint64)
    for distance in range(5):
        plan = simhash.plan_parts(sample, 10**6, distance)
        masks = [m for m, _ in plan]
        assert all(a & b == 0 for i, a in enumerate(masks) for b in masks[:i])
        for _ in range(200):
            flips = rng.choice(64, distance, replace=False)
            changed = sum(1 << int(i) for i in flips)
            assert any((changed & m).bit_count() <= t for m, t in plan)
