"""Find credentials in texts and tell live-looking ones from widely copied examples.

Three kinds are always reported: values assigned to a name such as ``password`` (``assign``),
access-key ids (``access``) and long hexadecimal strings (``hex``). A fourth kind, long strings of
mixed letters and digits (``blob``), is too common to report as such. What decides is how many
owners hold the same value in the whole corpus: examples from manuals and tests are copied by many,
a real credential stays with its owner. Every finding carries these counts.

Only built-in expressions are used. The texts are read once; what is shuffled are the findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import row_key, stored

#: Kinds in the order in which findings at one place are listed.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "blob": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
ALWAYS = ("assign", "access", "hex")
ASSIGNED_LENGTH = 6
MAX_OWNERS = 2


def _value(kind: str, match: Column) -> Column:
    return F.regexp_extract(match, PATTERNS[kind], 2) if kind == "assign" else match


def _counts(kind: str, match: Column) -> Column:
    """Whether a match is a finding."""
    if kind == "assign":
        return F.length(_value(kind, match)) >= ASSIGNED_LENGTH
    if kind == "blob":
        return match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")
    return F.lit(True)


def _findings(text: Column, kind: str) -> Column:
    """Places (in characters, end exclusive) and value hashes of the matches of a kind.

    Splitting at the pattern gives the text between the matches, so places are running lengths.
    """
    pattern = F.lit(PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    finding = "struct<start:int,kind:int,end:int,hash:string>"
    place = F.lit(list(PATTERNS).index(kind))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        new = F.struct(start.alias("start"), place.alias("kind"), end.alias("end"),
                       F.sha2(_value(kind, part["match"]), 256).alias("hash"))
        return F.struct(end.alias("at"), F.when(
            part["match"].isNotNull() & _counts(kind, part["match"]),
            F.concat(state["found"], F.array(new))).otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{finding}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                        lambda state: state["found"])
    return F.when(text.rlike(PATTERNS[kind]), found).otherwise(none)


def _scanned(docs: DataFrame, id_column: str, text_column: str, owner_column: str,
             repository_column: str, *kept: Column) -> DataFrame:
    """Row key, owner, repository and possible findings (``_found``) of every row, stored."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return stored(
        docs.select(
            *kept, *row_key(id_column, text_column),
            F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("_owner"),
            F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("_repository"),
            F.array_sort(F.concat(*[_findings(text, kind) for kind in PATTERNS])).alias("_found")),
        "secret-candidates")


def _judged(scanned: DataFrame) -> DataFrame:
    """``_id``, ``_fp`` and ``found`` of the rows that hold a finding."""
    each = scanned.where(F.size("_found") > 0).select(
        "_id", "_fp", "_owner", "_repository", F.explode("_found").alias("_one"))
    held = (each.groupBy(F.col("_one.hash").alias("hash"), "_owner", "_repository").agg(F.lit(1))
            .groupBy("hash").agg(F.count_distinct("_owner").alias("owners"),
                                 F.count_distinct("_repository").alias("repositories")))
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    live = F.col("owners") <= MAX_OWNERS
    judged = each.select("_id", "_fp", "_one.*").distinct().join(held, "hash").where(
        (F.col("kind") < len(ALWAYS)) | live)
    return judged.groupBy("_id", "_fp").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.col("kind").alias("order"), "end", names[F.col("kind")].alias("kind"), "hash",
        "owners", "repositories", live.alias("live")))).alias("found"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, row key (``_id``, ``_fp``) and ``found``.

    ``found`` is sorted by place and holds ``start``, ``end`` (characters, end exclusive),
    ``kind``, ``hash`` (SHA-256 of the value), ``owners`` and ``repositories`` (distinct ones that
    hold the value) and ``live`` (at most ``MAX_OWNERS`` owners). Strings of the kind ``blob`` are
    reported only if live. A null text is empty, a null owner or repository counts as one of its
    own, and repeated rows count once for each repository.
    """
    scanned = _scanned(docs, id_column, text_column, owner_column, repository_column,
                       F.col(id_column))
    return scanned.select(id_column, "_id", "_fp").join(
        _judged(scanned), ["_id", "_fp"], "left").select(
        id_column, "_id", "_fp", F.coalesce("found", F.array()).alias("found"))


def listed(found: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           owner_column: str = "source", mark: str = "[SECRET]",
           repository_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``mark`` in the place of every live finding; all else stays as it is.

    Values of any kind that more than ``MAX_OWNERS`` owners hold are examples and stay. Only texts
    with a possible finding are joined to the judgement on the corpus; all others stay where they
    lie, without a shuffle.
    """
    text = F.col("_row")[text_column]

    def step(state: Column, one: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, one["start"] - state["at"])
        return F.when(one["start"] >= state["at"], F.struct(
            one["end"].alias("at"), F.concat(state["text"], gap, F.lit(mark)).alias("text"))
        ).otherwise(F.struct(F.greatest(state["at"], one["end"]).alias("at"),
                             state["text"].alias("text")))

    scanned = _scanned(docs, id_column, text_column, owner_column, repository_column,
                       F.struct("*").alias("_row"))
    live = _judged(scanned.drop("_row")).select(
        "_id", "_fp", F.filter("found", lambda one: one["live"]).alias("_live")).where(
        F.size("_live") > 0)
    clean = F.aggregate(
        "_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, 2 ** 31 - 1)))
    masked = scanned.where(F.size("_found") > 0).join(live, ["_id", "_fp"], "left").select(*[
        F.when(F.col("_live").isNotNull(), clean).otherwise(text).alias(c) if c == text_column
        else F.col("_row")[c].alias(c) for c in docs.columns])
    return scanned.where(F.size("_found") == 0).select("_row.*").unionByName(masked)
