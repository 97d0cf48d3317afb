"""Personal data in texts: patterns propose spans, checks confirm them, and the words around them adjust a score.

E-mail addresses, IP addresses, payment cards and international phone numbers
are told by their form and their checks: parts up to 255, the Luhn digit, the
number of digits. They count whatever stands around them. Bank accounts must
pass the mod-97 check. A local phone number could be any number, so it counts
only where the words around it speak of a phone.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.spans import matches, overlaps, replaced

#: Possessive repeats never go back, so a very long run of characters is read once. A run can only match from its
#: first character or from where the match before ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![+A-Za-z0-9.,/-])\(?[0-9]{2,5}\)?(?:[\x20/.-]{1,2}[0-9]{2,5}){1,4}(?![A-Za-z0-9]|[.,/-][0-9])",
}
KINDS = tuple(PATTERNS)
#: Kinds that the words around them can't rule out.
CERTAIN = KINDS[:4]
#: Score of a confirmed span before its surroundings are read.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
#: Words that speak for a kind, and words that speak of other numbers.
PHONE_WORDS = r"phone|tel|telefono|teléfono|telefon|téléphone|call|mobile|cell|fax|whatsapp"
NEAR_WORDS = {
    "email": r"e-?mail|mail|contact|write",
    "ip": r"ip|host|server|login|address",
    "card": r"card|visa|mastercard|credit|debit|tarjeta|karte|carte",
    "phone": PHONE_WORDS,
    "iban": r"iban|bank|account|cuenta|konto|compte",
    "local_phone": PHONE_WORDS,
}
OTHER_NUMBERS = r"version|release|isbn|order|invoice|chapter|page|section"
RAISED, LOWERED, LEAST_SCORE = 0.3, 0.1, 0.5
#: Code points read on either side of a span.
NEARBY = 30


def digits(token: Column) -> Column:
    return F.regexp_replace(token, "[^0-9]", "")


def passes_mod_97(account: Column) -> Column:
    """The international account check: read from the fifth character on, with A-Z as 10-35, the number leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4)))

    def step(left: Column, c: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
        return (left * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda token: F.lit(True),
    "ip": lambda token: token.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda token: F.call_function("luhn_check", digits(token)),
    "phone": lambda token: F.length(digits(token)).between(10, 15),
    "iban": passes_mod_97,
    "local_phone": lambda token: F.length(digits(token)).between(7, 12),
}


def near_score(kind: str, near: Column) -> Column:
    """Score of a confirmed span of ``kind`` with the text ``near`` it."""

    def says(words: str) -> Column:
        return near.rlike(rf"(?i)(?<![\p{{L}}])(?:{words})s?(?![\p{{L}}])")

    raised = F.when(says(NEAR_WORDS[kind]), RAISED).otherwise(0.0)
    return F.least(F.lit(1.0), F.lit(SCORES[kind]) + raised - F.when(says(OTHER_NUMBERS), LOWERED).otherwise(0.0))


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``row`` (the whole input row as a struct) and its ``spans``: kind, start, end and score, by start and kind.

    Positions count code points; the end is exclusive. Spans of the first four
    kinds may overlap each other and are always listed. Those of the other kinds
    need ``least_score`` and must not touch one of the first four. Null and empty
    texts have no spans. Repeated rows are each searched.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = matches(rows, kind, pattern, NEARBY)

    def confirmed(order: int, kind: str) -> Column:
        def scored(x: Column) -> Column:
            return F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), near_score(kind, x["near"]).alias("score"))

        return F.transform(F.filter(kind, lambda x: CHECKS[kind](x["token"])), scored)

    def named(x: Column) -> Column:
        return F.struct(F.element_at(F.array(*map(F.lit, KINDS)), x["order"] + 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score"))

    certain, others = ([confirmed(i, kind) for i, kind in enumerate(KINDS) if (kind in CERTAIN) == first] for first in (True, False))
    rows = rows.select("row", F.concat(*certain).alias("certain"), F.concat(*others).alias("others"))
    likely = F.filter("others", lambda x: (x["score"] >= least_score) & ~overlaps(F.col("certain"), x))
    return rows.select("row", F.transform(F.array_sort(F.concat("certain", likely)), named).alias("spans"))


def mask_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The input rows, each span of ``text`` replaced by its kind in brackets; null texts stay null."""
    found = find_personal_data(docs, least_score)
    masked = replaced(F.col("row.text"), F.col("spans"), lambda x: F.concat(F.lit("["), x["kind"], F.lit("]")))
    return found.select(*(masked.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
