"""Personal data in texts, in built-in Spark functions only.

Mail and network addresses, payment cards and phone numbers are found by their
form. They are the seeds of a bootstrap: the words before seeds become lexical
patterns, a graph of patterns and the identifiers behind them is scored in
rounds, and identifiers of no known form count as personal where patterns of
high confidence lead to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.winnowing import bound
from partnerlens.session import checkpointed

KINDS = ("email", "ip", "card", "phone", "found")
# A match starts where its run of characters starts or where the last match ended; any later start would fail too.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Account numbers in groups of four, national phone numbers and other grouped digits, and codes such as passport numbers.
IDENTIFIER = (
    r"(?<![0-9A-Za-z])(?:[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?(?![0-9A-Za-z])"
    r"|(?=(?:[ ./()-]{0,2}+[0-9]){6})(?:(?:\([0-9]{2,5}+\) ?|0[0-9]{1,4}+[ ./-])[0-9]{2,8}+(?:[ ./-][0-9]{2,8}+){0,4}+"
    r"|[0-9]{1,5}+(?<mark>[ ./-])[0-9]{1,5}+(?:\k<mark>[0-9]{1,5}+){0,6}+)(?![0-9A-Za-z]|[/-][0-9A-Za-z]|\.[0-9])"
    r"|[A-Za-z]{0,4}+-?[0-9][0-9A-Za-z/-]{5,30}+(?![0-9A-Za-z]))")
#: The two words before an identifier, or the only one with the line break before it.
CONTEXT = r"((?:\p{L}+[^\p{L}\n]+|\n[^\p{L}\n]*)\p{L}+)[^\p{L}\n]*$"
#: Matches that one aggregation places; it copies its result for each of them, so short blocks keep long texts in linear time.
BLOCK = 32
ROUNDS = 3
#: Least seeds behind a pattern, and least score of a pattern's find.
SUPPORT = 3
CONFIDENCE = 0.8
_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"


def located(text: Column, pattern: str) -> Column:
    """Start, end, value and context of each match of a pattern, leftmost first and not overlapping.

    A context is two words joined by a space, or a space and the first word of
    a line. Both stand between the match and the third match before it.
    """

    def placed(values: Column, gaps: Column) -> Column:
        def before(i: Column) -> Column:
            near = [F.coalesce(F.get(parts, i - back), F.lit("")) for back in (2, 1) for parts in (gaps, values)]
            return F.concat(F.when(i <= 2, "\n").otherwise(""), *near, gaps[i])

        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(gaps[i])
            end = start + F.char_length(values[i])
            context = F.lower(F.regexp_replace(F.regexp_extract(before(i), CONTEXT, 1), r"[^\p{L}]+", " "))
            span = F.struct(start.alias("start"), end.alias("end"), values[i].alias("value"), context.alias("context"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def block(first: Column, at: Column) -> Column:
            none = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))
            return F.aggregate(F.sequence(first, F.least(first + BLOCK, F.size(values)) - 1), none, add, lambda state: state["spans"])

        def length(first: Column) -> Column:
            gap, value = (F.char_length(F.array_join(F.slice(parts, first + 1, BLOCK), "")) for parts in (gaps, values))
            return gap + value

        firsts = F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK))
        return bound(F.transform(firsts, length), lambda lengths: F.flatten(F.transform(firsts, lambda first, k: block(
            first, F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda total, size: total + size)))))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) == 0, F.array().cast(_SPANS)).otherwise(
            bound(F.split(text, pattern, -1), lambda gaps: placed(values, gaps))))


def is_address(value: Column) -> Column:
    """Whether each dotted part is at most 255."""
    def fits(part: Column) -> Column:
        digits = F.regexp_replace(part, "^0+", "")
        return (F.length(digits) <= 3) & (F.coalesce(digits.try_cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(value, r"\."), fits)


def is_card(value: Column) -> Column:
    """Whether a number has 14 to 19 digits and a right check digit."""
    def checked(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
            return total + digit - F.when(digit > 9, 9).otherwise(0)
        right = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0
        return F.when(F.length(digits).between(14, 19), right).otherwise(False)
    return bound(F.regexp_replace(value, "[ -]", ""), checked)


def is_phone(value: Column) -> Column:
    """Whether a number has 10 to 15 digits."""
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)


def _of_kind(kind: int, text: Column, needs: str, pattern: str, holds: Callable[[Column], Column]) -> Column:
    """Spans of one kind as (start, kind, end, value, context); texts without ``needs`` are not searched."""
    spans = F.filter(located(text, pattern), lambda span: holds(span["value"]))
    return F.when(text.rlike(needs), F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(kind).alias("kind"), span["end"].alias("end"),
        span["value"].alias("value"), span["context"].alias("context")))).otherwise(
            F.array().cast("array<struct<start:int,kind:int,end:int,value:string,context:string>>"))


def known_spans(text: Column) -> Column:
    """Personal data of known forms in a text, sorted by start, then kind."""
    return F.array_sort(F.concat(
        _of_kind(0, text, "@", EMAIL, lambda value: F.lit(True)),
        _of_kind(1, text, r"[0-9]\.[0-9]", IP, is_address),
        _of_kind(2, text, "[0-9][ -]?[0-9]", CARD, is_card),
        _of_kind(3, text, r"\+[0-9]", PHONE, is_phone)))


def _pattern_finds(found: DataFrame) -> DataFrame:
    """``row, more``: identifiers that confident patterns lead to. ``found`` has known spans and other codes."""
    known = found.select("row", F.explode("known").alias("span"), F.lit(1.0).alias("seed"))
    other = found.select("row", F.explode("codes").alias("span"), F.lit(0.0).alias("seed"))
    # Codes that overlap known data are part of it.
    rows, known_only = Window.partitionBy("row"), F.col("seed") == 1
    so_far = (Window.unboundedPreceding, Window.currentRow)
    ended = F.max(F.when(known_only, F.col("span.end"))).over(rows.orderBy("span.start").rangeBetween(*so_far))
    begun = F.min(F.when(known_only, F.col("span.start"))).over(rows.orderBy(F.desc("span.start")).rangeBetween(*so_far))
    apart = (F.coalesce(ended, F.lit(0)) <= F.col("span.start")) & (F.coalesce(begun, F.col("span.end")) >= F.col("span.end"))
    mentions = checkpointed(known.unionByName(other).withColumn("apart", apart).where("seed = 1 or apart").select(
        "row", "span", F.col("span.context").alias("pattern"), F.col("span.value").alias("instance"), "seed"))
    links = mentions.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    scores = links.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        patterns = links.join(scores, "instance").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 0.5)).alias("trust"), F.sum("seed").alias("seeds")).where(F.col("seeds") >= SUPPORT)
        doubt = F.exp(F.sum(F.log(1 - F.coalesce("trust", F.lit(0.0)))))
        scores = checkpointed(links.join(patterns, "pattern", "left").groupBy("instance").agg(
            F.greatest(F.max("seed"), 1 - doubt).alias("score")))
    sure = scores.where(F.col("score") >= CONFIDENCE).select("instance")
    return mentions.where("seed = 0").join(sure, "instance").groupBy("row").agg(F.collect_set("span").alias("more"))


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.array(*map(F.lit, KINDS))[span["kind"]], span["start"], span["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, n_found, base_spans, spans`` for every row of ``docs``.

    Spans are ``kind:start:end`` in code points, end exclusive, joined by
    commas in order of start, then kind; ``base_spans`` leaves out what only
    patterns found. A NULL or empty text has no spans. Texts are read once;
    later rounds work on identifiers alone. Ids may repeat or be NULL.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = text.select("doc_id", "text", known_spans(F.col("text")).alias("known"))
    codes = _of_kind(4, F.col("text"), "[0-9]", IDENTIFIER, lambda value: F.lit(True))
    found = checkpointed(base.select("doc_id", F.monotonically_increasing_id().alias("row"), "known", codes.alias("codes")))
    joined = found.join(_pattern_finds(found), "row", "left")
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "more")))
    kinds = F.transform(spans, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return joined.select("doc_id", *counts, _named(F.col("known")).alias("base_spans"), _named(spans).alias("spans"))
