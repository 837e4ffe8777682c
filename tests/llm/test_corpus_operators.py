"""Operators on small tables with odd rows against plain versions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gamepulse.llm import (chat, components, decontamination, language_id, line_dedup, quality, sharding, simhash,
                           token_counts, url_filter)
from test_text_functions import tokenizer_path

DOCS = "doc_id long, text string, lang string, key string, bitmap string"  # the last two clash with inner names


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "k", "b") for i, t, lang in rows], DOCS)


# Made up for these tests: nulls, an empty text, repeated rows and one very long text.
ODD = [(1, None, None), (2, "", "en"), (3, "word " * 50_000, "en"), (3, "word " * 50_000, "en"), (None, "no id here", "en"), (5, "\n", None)]


def operators(spark):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "some passage of a test set that nobody should learn")], "item_id long, text string")
    model = language_id.fit_languages(docs(spark, ODD))
    return {
        "tokens": lambda d: token_counts.count_tokens(d, tokenizer_path("piece_bpe_32k.model")),
        "language": lambda d: d.withColumn("found", language_id.language("text", model)),
        "shards": lambda d: sharding.assign_shards(d, "doc_id", ["a", "b"]),
        "leaks": lambda d: decontamination.find_benchmark(d, benchmark),
        "lines": line_dedup.drop_repeated_lines,
        "quality": quality.judge_quality,
        "groups": simhash.near_duplicates,
    }


def test_odd_and_empty_tables_keep_every_row(spark):
    odd = docs(spark, ODD)
    for name, apply in operators(spark).items():
        assert apply(odd).count() == len(ODD), name
        assert apply(odd.limit(0)).count() == 0, name


def test_few_keys_move_when_a_shard_goes(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    names = [f"s{i}" for i in range(10)]
    before = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", names).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", names[:-1]).collect()}
    sizes = np.unique(list(before.values()), return_counts=True)[1]
    assert len(sizes) == 10 and sizes.max() < 1.15 * sizes.min()
    moved = sum(before[k] != after[k] for k in before if before[k] != "s9")
    assert moved < 0.1 * len(before)
    with pytest.raises(ValueError):
        sharding.slot_table([])


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repeated_lines_stay_in_the_largest_document(spark, partitions):
    rng = random.Random(4)
    lines = ["a menu line of the site", "  A MENU line of the site\t", "this licence applies to all", "short", ""]
    rows = [(i, "\n".join(rng.choice([*lines, f"only document {i} has this"]) for _ in range(rng.randint(1, 9))), "en") for i in range(60)]
    rows += [(i, "a menu line of the site", "en") for i in range(60, 400)]
    key = lambda x: x.strip(line_dedup.BLANK).lower()
    held = {}
    for i, t, _ in rows:
        for x in t.split("\n"):
            held.setdefault(key(x), set()).add(i)
    gone = lambda i, x: len(key(x)) >= 20 and len(held[key(x)]) >= 3 and i != max(held[key(x)])
    expected = {i: "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t, _ in rows}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(docs(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == expected


def test_lines_are_cut_in_one_python_step(spark):
    """Each further step would take a Python worker of its own beside the first, with memory of its own."""
    cut = line_dedup.drop_repeated_lines(docs(spark, [(i, "a menu line of the site\nmore", "en") for i in range(4)]))
    kept = cut.withColumn("text", F.col("kept_text")).where("text <> ''").select("text", F.length("text"))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.text for r in kept.collect()) == ["a menu line of the site\nmore", "more", "more", "more"]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdeo", "bb": "klmnou", "cc": "prstui"}
    text = lambda x: " ".join("".join(rng.choices(letters[x], k=rng.randint(2, 6))) for _ in range(20))
    rows = [(i, text(x), x) for i, x in enumerate([*letters] * 40)]
    model = language_id.fit_languages(docs(spark, rows[:60]))
    found = docs(spark, rows[60:] + [(999, "12 !", "und")]).select("lang", language_id.language("text", model).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)


def plain_fingerprint(text):
    words = text.split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_reach_the_smallest_id(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    base = [[word() for _ in range(150)] for _ in range(6)]
    rows = [(0, "", "en"), (1, None, "en")]
    for i in range(2, 90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(150)] = word()
        rows.append((i, " ".join(words), "en"))
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = plain_components(near, sorted(prints))
    found = simhash.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.fp % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected


def test_large_keys_are_dealt_in_blocks(spark):
    near = [(1 << i) ^ (1 << j) for i in range(12) for j in range(i)]  # within 4 bits of each other, 0 links them
    prints = spark.createDataFrame([(x,) for x in [0, *near, (1 << 62) - 1]], "fp long")
    links = simhash.near_links(prints, distance=3, block=8)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert len({roots[x] for x in [0, *near]}) == 1 and (1 << 62) - 1 not in roots


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(8, 60)] + [(5, 5), (3, 4), (4, 3), (3, 4)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(len, groups.values())) == [2, 53, 81]


def test_conversations_that_begin_longer_ones_go(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]
    logs = {1: turns[:1], 2: turns[:2], 3: turns, 4: turns, 5: [("user", "other")], 6: [("user", "hi"), ("assistant", "no")], 7: turns[:1] * 600}
    rows = [(c, k, *t) for c, ts in logs.items() for k, t in enumerate(ts)]
    rows += [rows[0], (None, 0, "user", "lost")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in found) == [(3, 0, 4), (5, 0, 1), (6, 0, 2), (7, 0, 256), (7, 1, 256), (7, 2, 88)]
    text = next(r.text for r in found if r.conv_id == 3)
    assert text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\n\n<|end|>\n<|assistant|>\n\n<|end|>\n"


def test_urls_by_rule_then_by_list(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "shop.com", "/en/")]
    pages = {  # url: (host, path, rule, verdict)
        "http://Shop.com/en/1?x": ("shop.com", "/en/1", "shop.com/en/", "block"),
        "http://a.shop.com/de/": ("a.shop.com", "/de/", "com/", "allow"),
        "https://com": ("com", "", None, "allow"),
        "http://www.bad.org/x/?utm_source=a&b=1&a=2#f": ("www.bad.org", "/x/", None, "block"),
        "https://bad.org/y": ("bad.org", "/y", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "m") for u in pages], "url string, m0 string")
    listed = spark.createDataFrame([("https://bad.org/x?a=2&b=1",), (None,), ("nothing",), ("https://shop.com/de",)], "url string")
    for blocks in (1, 1 << 10):  # one block lets chance hits through to the exact join
        found = url_filter.filter_urls(table, listed, rules, blocks=blocks).collect()
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == pages
    assert url_filter.filter_urls(table, listed.limit(0), rules).where("verdict = 'block'").count() == 1


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(1)
    common, rare = ["the", "of", "and", "to", "in"], ["river", "stone", "letter", "garden", "winter", "paper", "morning", "house"]
    clean = lambda n: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)) + "."
    rows = [(i, clean(150), "en") for i in range(40)]
    junk = [(100, " ".join(f"{w}$$$###" for w in clean(150).split()), "en"), (101, "buy now " * 100, "en"), (102, "too short", "en")]
    found = {r.doc_id: r.kept for r in quality.judge_quality(docs(spark, rows + junk)).select("doc_id", "kept").collect()}
    assert found == {i: i < 100 for i in found}
    assert quality.judge_quality(docs(spark, rows)).columns[:5] == ["doc_id", "text", "lang", "key", "bitmap"]
    assert quality.judge_quality(docs(spark, rows).select(F.col("text"), F.lit(None).cast("string").alias("lang"))).count() == 40


def made_up_language(rng, letters):
    """Made up for the test: 60 nonsense words, common ones first."""
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(60)]
    return lambda n: " ".join(words[min(int(rng.expovariate(0.08)), 59)] for _ in range(n))


def test_many_copies_of_a_short_text_change_no_other_verdict(spark):
    rng = random.Random(8)
    own, foreign = made_up_language(rng, "aeiostrn"), made_up_language(rng, "xyzqwkjv")
    rows = [(i, own(250), "a") for i in range(120)] + [(i, foreign(250), "b") for i in range(120, 240)]
    copies = [(1000 + i, "UNUSUAL 1 TEXT 2 OF 3 MANY 4 NUMBERS 5 " + own(40), "a") for i in range(1)] * 5000
    verdicts = lambda given: {r.doc_id: r.kept for r in quality.judge_quality(docs(spark, given)).where("doc_id < 1000").collect()}
    alone = verdicts(rows)
    assert sum(alone.values()) > 200 and verdicts(rows + copies) == alone


def test_every_language_has_a_reference(spark):
    rng = random.Random(9)
    rows = [(i, made_up_language(rng, "abcdefghijklmnop")(60), f"l{i}") for i in range(230)]
    found = quality.language_references(docs(spark, rows))
    assert len(found) == 230 and {r.lang for r in found} == {lang for *_, lang in rows}


def test_columns_named_like_results_and_items_without_id(spark):
    page = spark.createDataFrame([("http://a.com/x", 1, 2, 3, 4)], "url string, verdict int, rule int, host int, path int")
    found = url_filter.filter_urls(page, page.select("url"), [url_filter.Rule("allow", "org", "/")]).collect()
    assert [(r.host, r.verdict) for r in found] == [("a.com", "block")]
    assert {r.shard for r in sharding.assign_shards(spark.createDataFrame([("k",)], "shard string"), "shard", ["a"]).collect()} == {"a"}
    item = "a passage of a test set that nobody should ever learn by heart"
    items = spark.createDataFrame([(None, item), (1, item + " at all")], "item_id long, text string")
    match, = decontamination.find_benchmark(docs(spark, [(1, item + " at all", "en")]), items).collect()
    assert [m.item_id for m in match.matches] == [None, 1]


def test_fingerprints_that_fill_several_batches_of_one_key_are_linked(spark):
    """Numbers below 5,000 agree in all their upper bits, so they meet under one key, which a batch of rows can't hold."""
    links = simhash.near_links(spark.range(5000).toDF("fp"), distance=3)
    roots = components.connected_components(links)
    assert (roots.count(), roots.select("root").distinct().count()) == (5000, 1)
