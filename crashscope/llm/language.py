"""The language of texts, by the frequency of their words and, for unknown words, of shorter and shorter parts."""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import kept

WORD = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 32
GRAMS = (4, 3, 2, 1)
UNKNOWN = "und"
#: Share of an entry that a language never has, as part of the smallest share that is kept.
UNSEEN = 0.01


def word_counts(text: str) -> Counter:
    """How often a text has each word, in lower case. Words are runs of letters."""
    return Counter(map(re.Match.group, WORD.finditer(text.lower())))


def grams(word: str, length: int) -> list[str]:
    """The parts of ``length`` characters of a word, its ends marked by blanks; a shorter word is one part."""
    marked = f" {word} " if length > 1 else word
    return [marked[i : i + length] for i in range(max(1, len(marked) - length + 1))]


@dataclass
class LanguageModel:
    """Languages, how common they are, and each entry's log share in every language.

    Entries are words under length 0 and parts of words under their length.
    """

    languages: list[str]
    priors: np.ndarray
    entries: dict[int, dict[str, int]]
    logs: np.ndarray

    def places(self, word: str) -> list[int]:
        """The entries that tell a word's language: the word, or its longest parts that the model has."""
        whole = self.entries[0].get(word)
        if whole is not None:
            return [whole]
        for length in GRAMS:
            known = self.entries[length]
            found = [known[gram] for gram in grams(word, length) if gram in known]
            if found:
                return found
        return []

    def guess(self, text: str | None) -> tuple[str, float]:
        counts = word_counts(text or "")
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        places, weights = [], []
        for word, n in counts.items():
            found = self.places(word)
            places += found
            weights += [n / len(found)] * len(found) if found else []
        total = np.log(self.priors) + np.array(weights) @ self.logs[np.array(places, np.int64)]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _counted(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)``, summed within each batch of texts before they are moved."""

    def batches(parts):
        for part in parts:
            counts: dict[str, Counter] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                counts.setdefault(lang, Counter()).update(word_counts(text or ""))
            for lang, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                    ["lang", "word", "n"])

    return docs.mapInArrow(batches, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least_share: float = 1e-4) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a language.

    Words are counted as often as they occur, parts of words once for every different word. The model
    holds what makes up at least ``least_share`` of the words, or of the parts of one length, of some
    language. So it has at most ``1 / least_share`` entries for each language and length, however large
    the corpus is. Words over 32 letters are known by their parts only.
    """
    labelled = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    sizes = sorted(map(tuple, labelled.groupBy("lang").count().collect()))
    words = _counted(labelled).withColumn("marked", F.concat(F.lit(" "), "word", F.lit(" ")))

    def parts(length: int) -> Column:
        text = F.col("marked" if length > 1 else "word")
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text) - length + 1))
        return F.transform(starts, lambda i: F.struct(F.lit(length).alias("length"), F.substring(text, i, F.lit(length)).alias("entry"), F.lit(1).cast("long").alias("n")))

    whole = F.array(F.struct(F.lit(0).alias("length"), F.col("word").alias("entry"), "n"))
    counts = words.select("lang", F.inline(F.concat(whole, *map(parts, GRAMS)))).groupBy("lang", "length", "entry").agg(F.sum("n").alias("n"))
    counts = kept(counts, "entries")
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    shares = counts.where(F.char_length("entry") <= LONGEST_WORD).join(F.broadcast(totals), ["lang", "length"]).withColumn("share", F.col("n") / F.col("total"))
    common = shares.groupBy("length", "entry").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("shares"))
    rows = common.where(F.col("most") >= least_share).select("length", "entry", "shares").collect()

    place = {lang: i for i, (lang, _) in enumerate(sizes)}
    entries: dict[int, dict[str, int]] = {length: {} for length in (0, *GRAMS)}
    found = np.full((len(rows), len(sizes)), UNSEEN * least_share)
    for i, row in enumerate(sorted(rows)):
        entries[row["length"]][row["entry"]] = i
        for lang, share in row["shares"]:
            found[i, place[lang]] += share
    counted = np.array([n for _, n in sizes], np.float64)
    return LanguageModel(list(place), counted / max(1, counted.sum()), entries, np.log(found))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``(lang, score)`` of a text: its likeliest language and how likely that is, from 0 to 1.

    Every word adds its log frequency in each language. A word that the model lacks is judged by its
    parts of four characters, or by shorter ones if it lacks these too. A text without letters, or any
    text if no language was learned, is ``und`` with score 0. If nothing in a text is known, or
    languages tie, the more common language wins, then the first by name.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def guessed(texts: pa.Array) -> pa.Array:
        found = [shared.value.guess(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return guessed(text)
