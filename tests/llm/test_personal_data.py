"""Personal data against plain patterns. All addresses and numbers are made up for the test."""

import random
import re

from factorpanel.llm.personal_data import (KINDS, find_personal_data, luhn, mask_personal_data,
                                           personal_data)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    """Findings of the first four kinds, by searching each pattern through the text."""
    found = []
    for order, kind in enumerate(KINDS[:4]):
        for match in re.finditer(PATTERNS[kind], text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            if (kind == "email"
                    or kind == "ip" and all(int(p) < 256 for p in match[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((match.start(), order, match.end()))
    return sorted(found)


def test_findings_equal_a_pattern_search():
    rng = random.Random(3)
    alphabets = ["01259", "0123456789.", "+-() .", "@a.b-", "%é\n@"]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 50)))
        assert [f for f in personal_data(text) if f[1] < 4] == by_patterns(text), text


def test_cards_need_their_check_digit():
    assert [KINDS[k] for _, k, _ in personal_data("4111-1111 1111 1111")] == ["card"]
    assert personal_data("4111-1111 1111 1112") == []


def test_accounts_and_logins_follow_their_cues():
    def kinds(text):
        return [(KINDS[k], text[a:b]) for a, k, b in personal_data(text)]

    assert kinds("IBAN: DE89 3704 0044 0532 0130 00.") == [
        ("account", "DE89 3704 0044 0532 0130 00")]
    assert kinds("IBAN: DE88 3704 0044 0532 0130 00.") == []
    assert kinds("ssn 123-45-6789") == [("account", "123-45-6789")]
    assert kinds("Account no. 12345678 and accountancy 12345678") == [("account", "12345678")]
    assert kinds("see http://example.org/a") == []
    assert kinds("ftp://me:word@example.org") == [
        ("login", "me:word@example.org"), ("email", "word@example.org")]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "\U0001F600 a@b.cd"), (3, "\U0001F600 a@b.cd"),
            (4, "7" * 200_000), (5, "a@" * 50_000), (6, "1." * 50_000)]
    docs = spark.createDataFrame(rows, "found long, text string").withColumnRenamed("found", "id")
    found = find_personal_data(docs).collect()
    assert [len(r["found"]) for r in found if r["id"] < 6] == [0, 0, 1, 1, 0, 0]
    assert next(tuple(r["found"][0]) for r in found if r["id"] == 3) == (2, 0, 8, "email")
    assert len(next(r for r in found if r["id"] == 6)["found"]) == 12_500
    assert find_personal_data(docs.limit(0)).collect() == []


def test_masking_keeps_the_rest(spark):
    rows = [(None,), ("call +1 (017) 555-7713 or a@b.cd!",), ("nothing here",)]
    masked = mask_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert {r["text"] for r in masked} == {None, "call [PHONE] or [EMAIL]!", "nothing here"}
