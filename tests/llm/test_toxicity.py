"""The toxicity model: what it learns, and that odd rows are scored."""

import random

import numpy as np

from gamepulse.llm import toxicity


def made_up(n, seed):
    """Made up for the test: texts of nonsense words, of which every fifth has an insult or an insulting pair."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 5))) for _ in range(rng.randint(5, 120))]
        toxic = i % 5 == 0
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = rng.choice([["Blockhead!"], ["go", "away"]])
        else:
            words.insert(rng.randrange(len(words)), rng.choice(["go", "away"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up(2500, 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "go away", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, None), (None, 1), (99_999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert len(model.features) < 3000  # most features have no weight
    new = list(made_up(1000, 2))
    scores, y = model.scores([t for _, t, _ in new]), np.array([y for *_, y in new])
    assert (scores[y == 1] >= 0.5).mean() > 0.9 and (scores[y == 0] >= 0.5).mean() < 0.02

    odd = spark.createDataFrame([(None,), ("",), ("?!",), ("Blockhead " * 100_000,)], "text string")
    null, empty, letterless, long = (r[0] for r in odd.select(toxicity.toxicity("text", model)).collect())
    assert null == empty == letterless < 0.5 < long


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.toxicity("text", model)).collect()] == [0.5]
    assert docs.limit(0).select(toxicity.toxicity("text", model)).collect() == []


def test_a_word_has_one_feature_wherever_it_stands():
    one = lambda t: set(toxicity.hashed_features([t])[1].tolist())
    assert one("Wörd") == one("wörd!") and one("wörd") <= one("some wörd here") and one("ab") != one("ba")
    text, feature = toxicity.hashed_features(["a b", "", "a b"])
    assert set(text) == {0, 2} and set(feature[text == 0]) == set(feature[text == 2])
    assert len(one("a b c")) == 3 + 2 + 1
