"""Secrets in texts: known forms, and tokens that pass a battery of randomness tests.

Known forms are assignments to a password-like name, access key ids and long
hexadecimal strings. Beside them, any long token of letters and digits may be a
secret if it looks random. Its characters suggest an encoding; three tests ask
whether it could be a uniform draw from that encoding's alphabet: a chi-squared
test of how many digits, common and rare letters it has, a runs test of digits,
capital and small letters, which names keep together, and a test of serial
correlation, as vowels and consonants alternate in words.

Names in programs, file names and parts of addresses are long tokens too. To know
how random such ordinary tokens look, each text gives some: names glued together
from its own words and a number. They set the limit from which a token is taken
for a secret, so that ordinary ones make up a small share of what is reported.
Short and long tokens are judged apart, by encoding and length.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.spans import bound, matches, overlaps, replaced

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: At least 20 characters with the padding. "=" belongs to a token only at its end; elsewhere it parts a name from its value.
LONG_TOKEN = r"(?=[A-Za-z0-9+/_=-]{20})(?:[A-Za-z0-9+/_-]++=++(?![A-Za-z0-9+/_-])|[A-Za-z0-9+/_-]{20,})"
LEAST_VALUE = 8
#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Encodings by the characters that a token must have and may have only; the first that fits is taken. Each with the
#: sizes of three parts of its alphabet (digits and signs, letters common in words, other letters) and its vowels.
COMMON = "[aehilnorstAEHILNORST]"
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", (10, 2, 4), 2),
    "lower": (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", (10, 10, 16), 5),
    "upper hex": (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", (10, 2, 4), 2),
    "upper": (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", (10, 10, 16), 5),
    "base64": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[0-9A-Za-z+/]+=*$", (12, 20, 32), 10),
    "base64url": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[0-9A-Za-z_-]+=*$", (12, 20, 32), 10),
}
#: p-values are counted in so many steps between 0 and 1. A class with fewer ordinary tokens goes by the least p-value.
STEPS, LEAST_ORDINARY, LEAST_P = 50, 40, 0.05
#: Tokens of 32 characters and more are one class, as glued names don't get much longer.
LONGEST_CLASS = 5


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _runs_p(runs: Column, n: Column, shares: list[float], more: bool) -> Column:
    """Probability of so many ``runs`` of equal classes, or ``more`` (else fewer), among ``n`` independent characters."""
    change = 1 - sum(x * x for x in shares)
    twice = sum(x * (1 - x) ** 2 for x in shares) - change**2
    variance = (n - 1) * (change * (1 - change)) + 2 * (n - 2) * twice
    return upper_tail((runs - 1 - (n - 1) * change) * (1 if more else -1) / F.sqrt(variance))


def _tested(token: Column) -> Column:
    """Class and p-value of a token; null where its characters suggest no encoding."""
    result = F.lit(None).cast("struct<class:string,p:double>")
    for name, (form, sizes, vowels) in reversed(ENCODINGS.items()):
        result = F.when(token.rlike(form), _battery(name, F.rtrim(token, F.lit("=")), sizes, vowels)).otherwise(result)
    return result


def _battery(name: str, token: Column, sizes: tuple[int, int, int], vowels: int) -> Column:
    def length(pattern: str, put: str = "") -> Column:
        return F.length(F.regexp_replace(token, pattern, put)).cast("double")

    n, total = F.length(token).cast("double"), sum(sizes)
    letters, rare = length("[^A-Za-z]"), length(f"[^A-Za-z]|{COMMON}")
    chi = sum((count - n * (size / total)) ** 2 / (n * (size / total)) for count, size in zip((n - letters, letters - rare, rare), sizes))
    cases = 2 if name.startswith("base64") else 1
    kinds = _runs_p(length("[A-Z]+|[a-z]+|[^A-Za-z]+", "x"), n, [sizes[0] / total, *[(1 - sizes[0] / total) / cases] * cases], more=False)
    serial = _runs_p(length("[aeiouAEIOU]+|[^aeiouAEIOU]+", "x"), n, [vowels / total, 1 - vowels / total], more=True)
    # With three counts, the chi-squared tail is a plain exponential.
    least = F.least(F.exp(-chi / 2), kinds, serial)
    size = F.least(F.floor(F.log2(n)), F.lit(LONGEST_CLASS)).cast("string")
    return F.struct(F.concat(F.lit(f"{name}:"), size).alias("class"), F.least(F.lit(1.0), 3 * least).alias("p"))


def _ordinary(text: Column) -> Column:
    """Ordinary long tokens: words from all over a text glued to names with a number inside, as programs and files have them."""

    def glued(words: Column) -> Column:
        def name(style: Callable[[Column], Column], salt: int) -> Column:
            def picked(i: Column) -> Column:
                place = F.pmod(F.hash(F.size(words), i, F.lit(salt)), F.size(words)) + 1
                return style(F.regexp_replace(F.element_at(words, place), "[^A-Za-z]", ""))

            head, tail = (F.array_join(F.transform(F.sequence(F.lit(a), F.lit(b)), picked), "") for a, b in ((1, 2), (3, 8)))
            number = F.left(F.abs(F.hash(F.size(words), F.lit(salt))).cast("string"), F.pmod(F.size(words), F.lit(8)) + 1)
            return F.left(F.concat(head, number, tail), F.pmod(F.size(words) + salt, F.lit(24)) + 20)

        return F.array(name(F.initcap, 1), name(F.lower, 2), name(F.upper, 3), name(F.initcap, 4))

    return F.filter(bound(F.split(text, r"\s+"), glued), lambda token: F.length(token) >= 20)


def _scanned(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), its text, and the matches of each form."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for name, pattern in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX)):
        rows = matches(rows, name, pattern)
    return rows.withColumn("assign", F.filter("assign", lambda x: F.length(F.regexp_extract(x["token"], ASSIGN, 2)) >= LEAST_VALUE))


def _candidates(docs: DataFrame) -> DataFrame:
    rows = matches(docs, "long_tokens", LONG_TOKEN)
    return rows.withColumn("tested", F.transform("long_tokens", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), _tested(x["token"]).alias("test"))))


def random_limits(docs: DataFrame, rate: float = 0.05) -> dict[str, float]:
    """Per class of encoding and length the p-value from which a token is taken for random.

    ``rate`` bounds the expected share of ordinary tokens among those taken. All
    texts count. The driver receives one number per class and step: there are
    six encodings, and two classes of length.
    """
    rows = _candidates(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    own = F.transform("tested", lambda x: F.struct(F.lit(False).alias("ordinary"), x["test"].alias("test")))
    glued = F.transform(_ordinary(F.col("text")), lambda x: F.struct(F.lit(True).alias("ordinary"), _tested(x).alias("test")))
    tokens = rows.select(F.explode(F.concat(own, glued)).alias("token")).filter("token.test is not null")
    step = F.floor(F.col("token.test.p") * STEPS).cast("int").alias("step")
    counts: dict[str, dict[tuple[bool, int], int]] = {}
    for row in tokens.groupBy("token.test.class", "token.ordinary", step).agg(F.count("*").alias("n")).collect():
        counts.setdefault(row["class"], {})[row["ordinary"], row["step"]] = row["n"]
    return {name: limit for name, found in counts.items() if (limit := _limit(found, rate)) is not None}


def _limit(counts: dict[tuple[bool, int], int], rate: float) -> float | None:
    """The least p-value at which few enough ordinary tokens are expected; None where too few of these are known."""
    own, ordinary = ([sum(n for (k, step), n in counts.items() if k == kind and step >= least) for least in range(STEPS + 2)] for kind in (False, True))
    if ordinary[0] < LEAST_ORDINARY:
        return None
    # Even if all of the class's tokens were ordinary, no more would look as random. Without any, the rate itself decides.
    fitting = (step for step in range(STEPS + 2) if ordinary[step] * max(own[0], 1) <= rate * ordinary[0] * (own[step] if own[0] else 1))
    return max(LEAST_P, next(fitting) / STEPS)


def find_secrets(docs: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """``row`` (the whole input row as a struct) and its ``spans``: kind, start and end, sorted.

    Positions count code points; the end is exclusive. ``limits`` come from
    ``random_limits`` and are learned from ``docs`` where not given. Null and
    empty texts have no spans. Random tokens that overlap a known form are not
    listed again.
    """
    limits = random_limits(docs) if limits is None else limits
    rows = _candidates(_scanned(docs))

    def of_kind(order: int) -> Callable[[Column], Column]:
        return lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"))

    rows = rows.withColumn("known", F.concat(*(F.transform(kind, of_kind(i)) for i, kind in enumerate(KINDS[:3]))))

    def looks_random(x: Column) -> Column:
        limit = F.coalesce(*(F.when(x["test"]["class"] == name, F.lit(p)) for name, p in limits.items()), F.lit(LEAST_P))
        return x["test"].isNotNull() & (x["test"]["p"] >= limit) & ~overlaps(F.col("known"), x)

    def named(x: Column) -> Column:
        return F.struct(F.element_at(F.array(*map(F.lit, KINDS)), x["order"] + 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))

    random = F.transform(F.filter("tested", looks_random), of_kind(3))
    return rows.select("row", F.transform(F.array_sort(F.concat("known", random)), named).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The input rows, each secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    found = find_secrets(docs)
    text = replaced(F.col("row.text"), F.col("spans"), lambda x: F.lit(mark)).alias("text")
    return found.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
