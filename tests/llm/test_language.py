import math
import random

import pytest
from pyspark.sql import functions as F

from crashscope.llm.language import GRAMS, LanguageModel, grams, language_model, language_of

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ber", "ung", "ö"], "cc": ["ion", "que", "é", "ka"]}


def text(draw, lang, words):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def guesses(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [tuple(r.found) for r in rows.select("i", language_of(F.col("text"), model).alias("found")).orderBy("i").collect()]


def test_held_out_texts_and_odd_texts(spark):
    draw = random.Random(3)
    known = [(lang, text(draw, lang, 60)) for lang in SYLLABLES for _ in range(40)] + [(None, "xyz"), ("aa", None), ("aa", ""), ("bb", "123")]
    docs = spark.createDataFrame([(*row, "x") for row in known], "lang string, text string, entry string")
    model = language_model(docs)
    fresh = [(lang, text(draw, lang, 15)) for lang in SYLLABLES for _ in range(100)]
    found = guesses(spark, model, [t for _, t in fresh])
    assert sum(lang == guess for (lang, _), (guess, _) in zip(fresh, found)) >= 297
    assert all(0 <= score <= 1 for _, score in found)

    odd = guesses(spark, model, [None, "", "12 345 !?", "Ω", "KAMITO " * 100_000, "é" * 300_000])
    assert odd[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in odd[3:]] == ["aa", "aa", "cc"]
    assert guesses(spark, language_model(docs.limit(0)), ["kami"]) == [("und", 0.0)]


def test_scores_match_plain_counting(spark):
    texts = {"x": ["one two two three", "Two ones"], "y": ["uno dos dos", "tres unos"]}
    docs = spark.createDataFrame([(lang, t) for lang, each in texts.items() for t in each], "lang string, text string")
    words = {lang: " ".join(each).lower().split() for lang, each in texts.items()}
    parts = {n: {lang: [g for w in set(each) for g in grams(w, n)] for lang, each in words.items()} for n in GRAMS} | {0: words}

    def share(n, entry, lang):
        return math.log(parts[n][lang].count(entry) / len(parts[n][lang]) + 1e-6)

    def plain(word, lang):
        for n in (0, *GRAMS):
            found = [g for g in ([word] if n == 0 else grams(word, n)) if any(g in each for each in parts[n].values())]
            if found:
                return sum(share(n, g, lang) for g in found) / len(found)
        return 0.0

    for sample in ["two", "twos uno", "thr", "e", "q", "onetwo dostres"]:
        x, y = [math.log(0.5) + sum(plain(word, lang) for word in sample.split()) for lang in "xy"]
        assert guesses(spark, language_model(docs), [sample])[0][1] == pytest.approx(1 / (1 + math.exp(-abs(x - y))), rel=1e-6)


def test_the_model_has_a_bound(spark):
    docs = spark.createDataFrame([("x", " ".join("abcdefghijklmnop"[i // 16 % 16] + "abcdefghijklmnop"[i % 16] for i in range(200)) + " the" * 50)], "lang string, text string")
    model = language_model(docs, least_share=0.01)
    assert set(model.entries[0]) == {"the"} and isinstance(model, LanguageModel)
    assert all(len(known) <= 100 for known in model.entries.values())
