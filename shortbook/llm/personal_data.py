"""Finding personal data in texts with built-in Spark functions.

Regular expressions propose spans. Checks confirm them: Luhn for card numbers,
mod 97 for IBANs, number ranges for IP addresses, digit counts for phones.
Words near a span adjust its score: a nine-digit number is a social security
number only if the text before it says so.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Code points before a span that are searched for context words.
CONTEXT = 40
THRESHOLD = 0.5
# Long texts are searched in stretches of about so many code points, so that the work grows with
# the text. A stretch ends behind a line feed, comma or semicolon, or a space behind a small
# letter: no span of any kind holds these.
STRETCH = 4000
STRETCHES = rf"(?s).{{{STRETCH}}}.*?(?:[\n,;]|(?<=[a-z]) |\z)|.+\z"

# Characters of an IBAN, without spaces, by the country code that it starts with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """How spans of one kind are found and scored.

    ``hint`` is a cheap pattern that every text with such a span matches.
    The span is what ``group`` of the pattern holds; it may reach beyond the match
    if later matches are to be looked for inside it.
    A span's score is ``base``, plus 0.3 if ``words`` match shortly before it.
    """

    name: str
    pattern: str
    hint: str
    base: float
    words: str
    group: int = 0


# Patterns take the leftmost spans that don't overlap. Possessive quantifiers and the
# look-behinds (or \G, the end of the last span) keep long runs from being read again
# from each of their characters; they don't change what is found.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.7, r"(?i)\b(?:e-?mail|contact|write)\b"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"(?i)\b(?:ip|host|server|address)\b"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9][ -]?[0-9]", 0.6, r"(?i)\b(?:card|visa|mastercard|credit|karte|tarjeta|carte)\b"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.6, r"(?i)\b(?:tel|phone|call|fax|mobile|telefon)\b"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}", r"[A-Z]{2}[0-9]{2}", 0.6, r"(?i)\b(?:iban|account|konto|compte|cuenta)\b", group=1),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]", 0.3, r"(?i)\b(?:ssn|social security)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces has the right check digits."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def is_confirmed(kind: str, found: Column) -> Column:
    """The check that a proposed span has to pass."""
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        number = digits(found)
        return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.regexp_replace(found, " ", ""))
    return F.lit(True)


def stretches(text: Column) -> Column:
    """A text, cut if it is long: array of (start, before, text), ``before`` being the code points that give context."""
    cut = F.when(F.length(text) <= 2 * STRETCH, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(STRETCHES), F.lit(0)))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit([]).cast("array<struct<start:int,before:string,text:string>>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        own = F.struct(done["at"].alias("start"), done["before"].alias("before"), part.alias("text"))
        return F.struct((done["at"] + F.length(part)).alias("at"), F.right(part, F.lit(CONTEXT)).alias("before"), F.concat(done["found"], F.array(own)).alias("found"))

    return F.aggregate(cut, first, step)["found"]


def spans_of(kind: Kind, stretch: Column) -> Column:
    """Array of (kind, start, end, score) of the confirmed spans of a stretch, in code points of the text, the end exclusive."""
    text = stretch["text"]
    nothing = F.lit([]).cast("array<struct<kind:string,start:int,end:int,score:double>>")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    matched = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)) if kind.group else found
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    # The text between matches and the matches alternate, so their lengths add up to positions.
    proposed = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("text"), F.transform(matched, F.length).alias("length"))

    def place(done: Column, span: Column) -> Column:
        start = done["at"] + span["gap"]
        here = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
        before = F.concat(F.right(stretch["before"], F.greatest(CONTEXT - start, F.lit(0))), here)
        score = F.lit(kind.base) + F.when(before.rlike(kind.words), 0.3).otherwise(0.0)
        start_in_text = stretch["start"] + start
        placed = F.struct(F.lit(kind.name).alias("kind"), start_in_text.alias("start"), (start_in_text + F.length(span["text"])).alias("end"), score.alias("score"))
        spans = F.when(is_confirmed(kind.name, span["text"]), F.concat(done["spans"], F.array(placed))).otherwise(done["spans"])
        return F.struct((start + span["length"]).alias("at"), spans.alias("spans"))

    placed = F.aggregate(proposed, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), place)["spans"]
    return F.when(text.rlike(kind.hint), F.filter(placed, lambda s: s["score"] >= THRESHOLD)).otherwise(nothing)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: all spans of a text by kind in the order of KINDS, then by start.

    Null texts count as empty, and texts of any length are searched whole, in
    time that grows with their length. Spans of different kinds may overlap. A
    column that already has this name is replaced.
    """
    cut = docs.select(F.struct("*").alias("doc"), stretches(F.coalesce(F.col(text), F.lit(""))).alias("cut"))
    found = F.concat(*[F.flatten(F.transform("cut", partial(spans_of, kind))) for kind in KINDS])
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "personal_data"]
    return cut.select(*kept, found.alias("personal_data"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span found in ``text`` by its kind in square brackets; all columns are kept."""

    def redacted(c: Column) -> Column:
        spans = F.concat(*[spans_of(kind, c) for kind in KINDS])
        order = F.array_sort(F.transform(spans, lambda s: F.struct((s["start"] - c["start"]).alias("start"), (s["end"] - c["start"]).alias("end"), s["kind"].alias("kind"))))

        def step(done: Column, s: Column) -> Column:
            kept = F.substr(c["text"], done["at"] + 1, s["start"] - done["at"])
            return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(done["text"], kept, F.lit("["), s["kind"], F.lit("]")).alias("text"))).otherwise(
                F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text")))

        done = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda d: F.concat(d["text"], F.substr(c["text"], d["at"] + 1)))
        return done

    cut = docs.select(F.struct("*").alias("doc"), stretches(F.col(text)).alias("cut"))
    new = F.array_join(F.transform("cut", redacted), "")
    return cut.select(*[new.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
