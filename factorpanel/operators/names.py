"""Match names that differ by a few typing errors, without comparing all pairs.

A name is cut into one piece more than the errors allowed, so at least one piece survives them
unchanged, at most that many places from where it stood. Names meet only where such a piece is
equal; those that meet are compared in full. So no pair within the distance is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEGAL_FORMS = ("inc", "corp", "corporation", "ltd", "plc", "co", "sa")


def plain_company_name(name: str | Column) -> Column:
    """Lower-case letters and digits of a name without its legal form; null if none are left."""
    kept = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd} ]", "")
    bare = F.regexp_replace(kept, rf"(^| )({'|'.join(LEGAL_FORMS)}) *$", "")
    return F.nullif(F.replace(bare, F.lit(" "), F.lit("")), F.lit(""))


def _piece(name: Column, length: Column, number: int, pieces: int, moved: int) -> Column:
    """A piece of a name of the given length, looked for ``moved`` places from its own; or null."""
    start = F.floor(length * number / pieces)
    size = F.floor(length * (number + 1) / pieces) - start
    at = start + moved
    inside = (length > 0) & (at >= 0) & (at + size <= F.length(name))
    return F.when(inside, F.xxhash64(
        length, F.lit(number), F.substring(name, (at + 1).cast("int"), size.cast("int"))))


def near_names(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """``left_name``, ``right_name`` and ``distance`` of all names at most ``most`` edits apart.

    Both inputs have a ``name`` column; repeated and null names count once and never. An edit
    inserts, deletes or replaces one character.
    """
    name, pieces = F.col("name"), most + 1
    stored = [_piece(name, F.length(name), k, pieces, 0) for k in range(pieces)]
    sought = []
    for longer in range(-most, most + 1):  # the left name has so many characters more
        for k in range(pieces):
            # Errors before piece k move it, those after it have to make up the lengths.
            low = max(-k, longer - (most - k))
            high = min(k, longer + (most - k))
            sought += [_piece(name, F.length(name) - longer, k, pieces, moved)
                       for moved in range(low, high + 1)]

    def by_piece(df: DataFrame, keys: list[Column], label: str) -> DataFrame:
        return (df.select("name").dropna().distinct()
                .select(name.alias(label), F.explode(F.array_distinct(F.array(*keys))).alias("_key"))
                .where(F.col("_key").isNotNull()))

    met = by_piece(left, sought, "left_name").join(by_piece(right, stored, "right_name"), "_key")
    distance = F.levenshtein("left_name", "right_name", most)
    return met.withColumn("distance", distance).where(F.col("distance") >= 0).select(
        "left_name", "right_name", "distance").distinct()


def match_names(companies: DataFrame, securities: DataFrame, most: int = 2) -> DataFrame:
    """Each company with the securities whose names are nearest to its own.

    ``companies`` has ``m_ticker, comp_name``, ``securities`` has ``permaticker, name``. Equally near
    securities all stay, each once; a company with none within ``most`` edits keeps one row with
    nulls.
    """
    left = companies.select("m_ticker", plain_company_name("comp_name").alias("left_name"))
    right = securities.select("permaticker", plain_company_name("name").alias("right_name")).distinct()
    pairs = near_names(left.withColumnRenamed("left_name", "name"),
                       right.withColumnRenamed("right_name", "name"), most)
    least = pairs.groupBy("left_name").agg(F.min("distance").alias("distance"))
    best = pairs.join(least, ["left_name", "distance"]).join(right, "right_name").select(
        "left_name", "permaticker", "distance")
    return left.join(best, "left_name", "left").select(
        "m_ticker", "permaticker", "distance").distinct()
