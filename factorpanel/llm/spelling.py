"""Group spelling variants: words that differ by one letter, led to the form that is far commoner.

Comparing all pairs of words would never end, so words meet only where they share a signature. Seen
as a set of letters (each as often as it occurs), two words one edit apart differ in at most two
places: one letter more, or one letter for another. The letters are dealt over ``CLASSES`` classes;
two differences touch at most two of them, so the letters of all other classes are equal. Leaving
out each pair of classes in turn gives signatures of which near words share at least one (partition
and enumerate). An edit also leaves the first or the last half of a word as it is, and each
signature names such a half, which keeps words made of the same letters apart.

Signatures are joined by equality and the words that meet are compared in full. Everything after
the count works on distinct words, so a frequent word weighs no more than a rare one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]+"
#: Letters dealt over the classes in turn, from frequent to rare, so that all weigh alike.
BY_FREQUENCY = "etaoinshrdlucmfwypvbgkjqxz" + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = 4


def lower_words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 7,
                least: int = 2) -> DataFrame:
    """``word`` and ``n`` of the words of at least ``shortest`` letters and ``least`` occurrences.

    Counts are summed inside each task before they are shuffled.
    """
    words = docs.select(F.explode(lower_words(F.col(text_column))).alias("word"))
    return (words.where(F.length("word") >= shortest).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def _signatures(words: DataFrame) -> DataFrame:
    """Each word with its signatures, as the shorter (or equal) and as the longer of two words."""
    length = F.length("word")
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    rest = [F.translate("_letters", "".join(BY_FREQUENCY[c::CLASSES] + BY_FREQUENCY[d::CLASSES]
                                            for c, d in [pair]), "")
            for pair in combinations(range(CLASSES), 2)]

    def halves(longer: int) -> list[Column]:
        # The halves are cut by the length of the shorter word, which both know.
        shorter = length - longer
        cut = F.floor(shorter / 2).cast("int")
        return [F.struct(F.lit(bool(longer)).alias("longer"), F.xxhash64(
            F.lit(number), kept, shorter, F.lit(side), half).alias("signature"))
            for number, kept in enumerate(rest)
            for side, half in enumerate((F.substring(F.col("word"), F.lit(1), cut),
                                         F.right(F.col("word"), shorter - cut)))]

    return (words.withColumn("_letters", letters)
            .select("word", F.explode(F.array(*halves(0), *halves(1))).alias("_one"))
            .select("word", "_one.*"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``) of words that one edit turns into each other, both ways."""
    signed = stored(_signatures(words), "word-signatures")
    left = signed.where(~F.col("longer")).select("signature", F.col("word").alias("_a"))
    right = signed.select("signature", F.col("word").alias("_b"), "longer")
    pairs = left.join(right, "signature").where(
        (F.col("longer") | (F.col("_a") < F.col("_b")))
        & (F.levenshtein("_a", "_b", 1) == 1)).select("_a", "_b").distinct()
    both = F.array(F.struct(F.col("_a").alias("word"), F.col("_b").alias("other")),
                   F.struct(F.col("_b").alias("word"), F.col("_a").alias("other")))
    return pairs.select(F.explode(both).alias("_pair")).select("_pair.*")


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """The form that each word is a variant of.

    ``counts`` has distinct words (``word``) and their occurrences (``n``), as :func:`count_words`
    gives; rows with a null in either don't count. Returns ``word``, ``n``, ``n_near`` (words one
    edit away), ``form`` (the most frequent of these, ties to the first in order of characters, if
    it occurs at least ``ratio`` times as often; else null), ``form_n`` and ``root``, where
    following the forms ends (the word itself without a form).
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    counts = stored(counts.select("word", "n").dropna(), "word-counts")
    near = near_words(counts.select("word")).join(
        counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("_best"))
    much = -F.col("_best.col1") >= ratio * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", F.when(much, F.col("_best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, -F.col("_best.col1")).alias("form_n")), "word-forms")

    # Each step at least doubles the count, and each round doubles the steps taken.
    roots = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    steps = 1
    while ratio ** steps < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "word-roots")
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
