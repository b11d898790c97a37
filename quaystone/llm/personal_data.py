"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything is a column expression, so the scan is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.sources.tables import read_table

# How many characters an account number has in each country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of their country's length, so a word behind one is not taken for a part of it.

    Numbers of other countries reach as far as their characters do.
    """
    known = []
    for size, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(size - 4, 4)
        known.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}"
                     + (rf" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    others = (rf"(?!{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})"
              r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, others])})(?![A-Za-z0-9])"


# Each pattern starts only where a run of its characters starts or the last match ended, and never goes back into a
# run.  That finds the leftmost matches in time proportional to the text, however long a run is.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _iban_pattern(),
}

# What a text must hold for a pattern to be tried on it.
_GATES = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]++\.", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]",
          "iban": r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{5}"}

# Words that make a kind more likely when they stand shortly before a span.
CONTEXT = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|address|server|host|login",
    "card": "card|visa|credit|karte|tarjeta|carte|payment",
    "phone": "phone|tel|call|mobile|fax|telefon",
    "iban": "iban|account|bank|konto|cuenta|compte",
}
CONTEXT_CHARS = 40
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """True if the last digit is the Luhn check digit of the others."""
    size = F.length(digits)

    def weight(i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda sum_, i: sum_ + weight(i))
    return total % 10 == 0


def mod97_valid(code: Column) -> Column:
    """True if an IBAN leaves the remainder 1: its first four characters go last and A to Z count as 10 to 35."""
    plain = F.replace(code, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        letter = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(letter < 65, (rest * 10 + letter - 48) % 97).otherwise((rest * 100 + letter - 55) % 97).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return mod97_valid(value) if kind == "iban" else F.lit(True)


def _spans(kind: str) -> Column:
    """Confirmed spans of one kind: start and end in code points, and a score from 0 to 1."""
    pattern = F.lit(PATTERNS[kind])
    between, found = F.split("text", PATTERNS[kind], -1), F.regexp_extract_all("text", pattern, F.lit(0))
    placed = F.aggregate(
        F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.when(part["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"), part["value"].alias("value"))))).alias("spans")),
        lambda done: done["spans"])

    def scored(span: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(span["start"], F.lit(CONTEXT_CHARS)))
        near = F.lower(before).rlike(rf"\b(?:{CONTEXT[kind]})")
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"),
                        (span["start"] + F.length(span["value"])).alias("end"),
                        F.when(near, 0.95).otherwise(0.9 if kind in ("card", "iban") else 0.7).alias("score"))

    spans = F.transform(F.filter(placed, lambda s: _confirmed(kind, s["value"])), scored)
    return F.when(F.col("text").rlike(_GATES[kind]), spans).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and one array of spans per kind of ``PATTERNS`` for every row of ``documents``.

    Matches of one kind never overlap; different kinds may.  A match that its
    check rejects is dropped.  NULL and empty texts have no spans.  Rows are
    scanned one by one, so repeated rows give equal results; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", *[_spans(kind).alias(kind) for kind in PATTERNS])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame, checked: tuple[str, ...] = ("email", "ip", "card", "phone")) -> DataFrame:
    """Counts of the ``checked`` kinds, a digest of their spans, and all spans as ``kind:start:end``."""
    every = F.concat(*PATTERNS)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in checked],
        F.sha2(_written(F.concat(*checked)), 256).alias("base_sha256"), _written(every).alias("spans"),
        F.array_max(F.transform(every, lambda s: s["score"])).alias("top_score"))


def run_personal_data_scan(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return span_digests(find_personal_data(read_table(spark, base, "documents")))
