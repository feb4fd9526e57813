"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark SQL expression over the text. Positions come from the
lengths of the stretches between matches. Patterns use possessive repeats and
start only where a run of their characters starts, so even a text that is one
long run takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import read_table


class Kind(NamedTuple):
    """A pattern, a cheap sign that a text may hold it, and how far a match is trusted."""

    name: str
    pattern: str
    sign: str
    score: float = 1.0
    context: str = ""


# Countries by the length of their account numbers, so that a match ends where the number does.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                for length, countries in IBAN_COUNTRIES.items())

# Always reported when their check holds; in the order in which spans at one place are listed.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
# Stricter patterns for data that runs into its neighbours or has another form. A checksum or a
# fitting word just before a match adds to its score; it counts from SURE_FROM.
MORE_KINDS = (
    Kind("card", r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", "", 0.3,
         r"card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]{1,3}[\x20-]?\([0-9]{2,4}\)[\x20-]?[0-9]{3,4}-[0-9]{4}(?![0-9])", "+", 0.7,
         r"phone|tel|call|mobile|fax"),
    Kind("phone", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", 0.4,
         r"phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", "", 0.3,
         r"iban|account|konto|cuenta|compte"),
)
SURE_FROM = 0.7
CHECKSUM_SCORE, CONTEXT_SCORE = 0.5, 0.4
CONTEXT_CHARS = 40
RUN = 100


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs of start, end (in code points, end exclusive) and value.

    Positions are added up in runs of RUN matches, each from where the runs before
    it end, so the time stays in proportion to the number of matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.transform(F.arrays_zip(found.alias("value"), between.alias("gap")), lambda pair: F.struct(
        F.length(pair["gap"]).alias("gap"), F.length(pair["value"]).alias("size"), pair["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + pair["size"]
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    def ends(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, pair: n + pair["gap"] + pair["size"]))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    def in_runs(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(RUN))
        return F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(RUN)))

    def all_placed(runs: Column) -> Column:
        starts = _with(ends(runs), lambda at: F.slice(at, F.lit(1), F.size(runs)))
        return F.flatten(F.zip_with(runs, starts, placed))

    # The last gap has no match behind it.
    whole = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return _with(_with(whole, in_runs), all_placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_mod_97(value: Column) -> Column:
    """The checksum of international bank account numbers: country and check digits go last, letters count from 10."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def is_confirmed(kind: str, value: Column) -> Column:
    """Whether a match has the digits that its kind asks for."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    if kind == "iban":
        return passes_mod_97(value)
    return F.lit(True)


def spans_of(text: Column, kind: Kind, order: int, base: bool) -> Column:
    """The spans of one kind as structs: start, order among kinds, end, kind, score, base."""

    def span(match: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            before = F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0))
            nearby = text.substr(before + 1, match["start"] - before)
            score = score + F.when(F.lower(nearby).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        if not base and kind.name in ("card", "iban"):
            score = score + CHECKSUM_SCORE
        return F.struct(match["start"].alias("start"), F.lit(order).alias("order"), match["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"), F.lit(base).alias("base"))

    confirmed = F.filter(matches(text, kind.pattern), lambda match: is_confirmed(kind.name, match["value"]))
    found = F.filter(F.transform(confirmed, span), lambda s: s["base"] | (s["score"] >= SURE_FROM))
    may_hold = text.contains(kind.sign) & text.rlike("[0-9]") if kind.name != "email" else text.contains(kind.sign)
    return F.when(may_hold, found).otherwise(F.array().cast(
        "array<struct<start:int,order:int,end:int,kind:string,score:double,base:boolean>>"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, text_col: str = "text", output: str = "personal_data") -> DataFrame:
    """``docs`` with an array column ``output`` of spans: start, order, end, kind, score, base.

    Spans are sorted by start. A null or empty text has none. Those with ``base``
    are the leftmost non-overlapping matches of each base kind that pass its
    check; the others come from stricter patterns and are left out where a base
    span of their kind covers them. Each row is searched by itself, so repeated
    rows need no rule; other columns pass through, and one named like ``output``
    is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [kind.name for kind in BASE_KINDS] + ["iban"]
    base = F.concat(*(spans_of(text, kind, i, True) for i, kind in enumerate(BASE_KINDS)))
    more = F.array_distinct(F.concat(*(spans_of(text, kind, names.index(kind.name), False) for kind in MORE_KINDS)))
    found = docs.withColumn(output, F.struct(base.alias("base"), more.alias("more")))

    def is_new(span: Column) -> Column:
        return ~F.exists(F.col(output)["base"], lambda known: (known["kind"] == span["kind"])
                         & (known["start"] < span["end"]) & (span["start"] < known["end"]))

    return found.withColumn(output, F.array_sort(F.concat(
        F.col(output)["base"], F.filter(F.col(output)["more"], is_new))))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of base spans by kind, a digest of them, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["base"] & (s["kind"] == kind))).cast("long")

    return found.select(
        "doc_id",
        *(count(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
