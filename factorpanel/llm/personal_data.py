"""Find personal data: mail and network addresses, cards, phones, accounts and logins.

An Aho-Corasick automaton runs once over each text and stops at anchors: at-signs, plus signs,
digits, ``://`` and words such as ``iban``. At each anchor a small parser reads the value's bounds to
the left and right and checks it (number ranges, digit counts, check digits). Text without anchors
costs nothing more, and no parser reads a place twice, so the time follows the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which findings at one place are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
SPAN_TYPE = "array<struct<start:int,order:int,end:int,kind:string>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s:/@]+:[^\s/@]+@[A-Za-z0-9.-]+")
BETWEEN = r"(?:\x20?(?:no|nr|number)\b\.?)?[\x20:#=]{1,3}"
#: What follows each word that announces an account.
ACCOUNTS = {
    "iban": re.compile(BETWEEN + r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "ssn": re.compile(BETWEEN + r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
    "account": re.compile(BETWEEN + r"([0-9](?:[\x20-]?[0-9]){5,16})(?![0-9])"),
}


def digits_of(value: str) -> list[int]:
    return [int(c) for c in value if c in "0123456789"]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def iban(value: str) -> bool:
    """Whether the two check digits of an international account number are right."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        automaton.add_word(sign, (sign if len(sign) == 1 and not sign.isdigit() else
                                  "digit" if sign.isdigit() else "scheme", len(sign)))
    for word in ACCOUNTS:
        for form in (word, word.upper(), word.capitalize()):
            automaton.add_word(form, (word, len(form)))
    automaton.make_automaton()
    return automaton


ANCHORS = _anchors()


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as a place in ``KINDS``) and end of every finding, sorted."""
    found = []
    email_from = dotted_from = grouped_from = 0
    for last, (anchor, width) in ANCHORS.iter(text):
        at, end = last + 1 - width, last + 1
        if anchor == "digit":
            if at >= grouped_from:
                grouped_from = GROUPED.match(text, at).end()
                if grouped_from - at >= 12:
                    digits = digits_of(text[at:grouped_from])
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        found.append((at, 2, grouped_from))
            if at >= dotted_from:
                dotted_from = DOTTED.match(text, at).end()
                parts = text[at:dotted_from].split(".") if dotted_from - at >= 7 else ()
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    size = sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                        found.append((at, 1, at + size))
                    at += size + 1
        elif anchor == "@":
            before = text[email_from:at]
            local = len(before) - len(before.rstrip(LOCAL_PART))
            domain = DOMAIN.match(text, end) if local else None
            email_from = domain.end() if domain else end
            if domain:
                found.append((at - local, 0, email_from))
        elif anchor == "+":
            phone = PHONE.match(text, at)
            if phone and 9 <= len(digits_of(phone.group())) <= 15:
                found.append((at, 3, phone.end()))
        elif anchor == "scheme":
            login = LOGIN.match(text, end)
            if login:
                found.append((end, 5, login.end()))
        elif at == 0 or not text[at - 1].isalnum():
            account = ACCOUNTS[anchor].match(text, end)
            if account and (anchor != "iban" or iban(account[1])):
                found.append((account.start(1), 4, account.end(1)))
    return sorted(found)


def find_personal_data(docs: DataFrame, text_column: str = "text",
                       name: str = "found") -> DataFrame:
    """``docs`` with the personal data of each text as an array of spans.

    A span holds ``start`` and ``end`` (characters, end exclusive), ``kind`` and ``order`` (the
    kind's place in ``KINDS``); spans are sorted by start, then kind. Spans of one kind never
    overlap, those of different kinds may. A null or empty text has none, repeated rows have the
    same ones. An input column called ``name`` is replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()),
                               ("end", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf(SPAN_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"start": start, "order": order, "end": end, "kind": KINDS[order]}
                             for start, order, end in personal_data(text.as_py() or "")]
                            for text in texts], kind)

    return docs.withColumn(name, find(F.col(text_column)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the kind in capitals, such as ``[EMAIL]``, in the place of each finding.

    Of findings that overlap, the one that starts first is masked and the others' rest with it.
    Texts without findings, null ones included, stay as they are.
    """
    text = F.col(text_column)

    def step(state: Column, one: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, one["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(one["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], one["end"]).alias("at"),
            F.when(one["start"] >= state["at"], F.concat(state["text"], gap, mark))
            .otherwise(state["text"]).alias("text"))

    masked = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, 2 ** 31 - 1)))
    return (find_personal_data(docs, text_column, "_spans")
            .withColumn(text_column, F.when(F.size("_spans") > 0, masked).otherwise(text))
            .drop("_spans"))
