"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

from factorpanel.llm.spelling import count_words, group_variants, near_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words():
    rng = random.Random(8)
    words = {"".join(rng.choices("abeé", k=rng.randint(6, 9))) for _ in range(500)}
    for word in rng.sample(sorted(words), 200):
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "a" + word[at + 1:]}
    return sorted(words)


def test_near_words_equal_all_pairs(spark):
    words = made_up_words()
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_variants_follow_to_the_commonest_form(spark):
    counts = [("letters", 5000), ("leters", 400), ("letersz", 3), ("lettert", 501), ("other", 9),
              (None, 4), ("nothing", None), ("pairing", 20), ("pairinga", 2), ("pairingb", 2),
              ("wairing", 20)]
    got = {r["word"]: tuple(r)[1:] for r in group_variants(
        spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {
        "letters": (None, "letters", 5000, 2, None),
        "leters": ("letters", "letters", 400, 2, 5000),
        "letersz": ("leters", "letters", 3, 1, 400),
        "lettert": (None, "lettert", 501, 1, None),
        "other": (None, "other", 9, 0, None),
        "pairing": (None, "pairing", 20, 3, None),
        "wairing": (None, "wairing", 20, 1, None),
        "pairinga": ("pairing", "pairing", 2, 2, 20),
        "pairingb": ("pairing", "pairing", 2, 2, 20)}


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame(
        [("Letters LETTERS, Étudier",), ("letters3letters",), (None,), ("",), ("short",),
         ("Étudier étudier",)], "text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("letters", 4), ("Étudier", 2)}
    assert group_variants(count_words(docs.limit(0))).collect() == []
