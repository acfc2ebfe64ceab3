"""Store names entered under several spellings or scripts, and one spelling proposed for each.

Names are compared by a key in Latin letters. Keys that differ in one letter
are found by blocking: each key is filed under every form it takes with one
letter masked, and under every form with one letter dropped, so names are
joined by equality and never compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.graphs import components

#: Ukraine's official romanisation of 2010, for letters inside words; the soft sign and the apostrophe are left out.
ROMAN = {
    "а": "a", "б": "b", "в": "v", "г": "h", "ґ": "g", "д": "d", "е": "e", "є": "ie", "ж": "zh", "з": "z", "и": "y",
    "і": "i", "ї": "i", "й": "i", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s",
    "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ь": "", "ю": "iu", "я": "ia",
}
#: Its forms for letters at the start of a word, and for one pair of letters.
ROMAN_FIRST = {"є": "ye", "ї": "yi", "й": "y", "ю": "yu", "я": "ya"}
ROMAN_PAIR = {"зг": "zgh"}
APOSTROPHES = "'’ʼ`"
#: Least length of keys that may differ in a letter.
LEAST_LETTERS = 8


def _plain(name: Column) -> Column:
    """A name in lower case, letters and digits only."""
    return F.regexp_replace(F.lower(F.translate(name, APOSTROPHES, "")), r"[^\p{L}\p{N}]", "")


def latin_key(name: Column) -> Column:
    """A name's letters and digits, Ukrainian ones romanised, in lower case."""
    text = F.lower(F.translate(name, APOSTROPHES, ""))
    for letter, roman in ROMAN_FIRST.items():
        text = F.regexp_replace(text, rf"(?<!\p{{L}}){letter}", roman)
    for letters, roman in (ROMAN_PAIR | ROMAN).items():
        text = F.replace(text, F.lit(letters), F.lit(roman))
    return _plain(text)


def _near(keys: DataFrame) -> DataFrame:
    """Links ``a, b`` between keys of a place that differ in one letter; ``keys`` has ``node`` and its ``key``."""
    long = keys.where(F.length("key") >= LEAST_LETTERS)
    place = F.explode(F.sequence(F.lit(1), F.length("key")))
    cut = long.withColumn("at", place).where(F.substring("key", F.col("at"), F.lit(1)).rlike(r"\p{L}")).select(
        "node", "at", F.concat(F.substring("key", F.lit(1), F.col("at") - 1), F.substring("key", F.col("at") + 1, F.length("key"))).alias("rest"))
    same_place = [F.col("node.country").alias("country"), F.col("node.city").alias("city")]
    masked = cut.select("node", F.min("node").over(Window.partitionBy(*same_place, "at", "rest")).alias("other"))
    shorter = cut.select("node", F.struct("node.country", "node.city", F.col("rest").alias("key")).alias("other"))
    return masked.union(shorter.join(long.select(F.col("node").alias("other")), "other").select("node", "other")).toDF("a", "b")


def name_spellings(stores: DataFrame) -> DataFrame:
    """``country, city, store_name, stores, preferred_name`` for every spelling of a name in a place.

    Spellings of one country and city belong together if their keys are equal
    or, from ``LEAST_LETTERS`` characters on, differ in one inserted, dropped
    or replaced letter, also by way of other spellings. The spelling with the
    most stores is preferred, the first in code points among equals. Case,
    white space and punctuation never keep spellings apart, also where a
    space changes how the next letter is romanised. NULL names are left out;
    a NULL country or city is a place like any other.
    """
    names = stores.where(F.col("store_name").isNotNull()).groupBy("country", "city", "store_name").agg(F.count(F.lit(1)).alias("stores"))
    keyed = names.withColumn("node", F.struct("country", "city", latin_key(F.col("store_name")).alias("key")))
    place = ["country", "city", _plain(F.col("store_name"))]
    spaced = keyed.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy(*place)).alias("b"))
    keys = keyed.select("node", F.col("node.key").alias("key")).distinct()
    groups = components(_near(keys).union(spaced))
    grouped = keyed.join(groups.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(-F.col("stores"), "store_name")).over(Window.partitionBy("root"))
    return grouped.select("country", "city", "store_name", "stores", first["store_name"].alias("preferred_name"))
