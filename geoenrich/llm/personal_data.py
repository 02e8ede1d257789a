"""Finds personal data in texts by weak supervision.

Patterns propose spans.  Three labelers vote on each for or against, or abstain: one
checks the strict format, one looks the value up (checksums and lists of known
prefixes), and one reads the text around it.  Expectation-maximisation estimates from
their agreement how reliable each labeler is, and a logistic classifier is trained on
the resulting probabilities.  Spans whose format alone settles the matter are always
reported; the classifier adds others, such as access tokens or mistyped card numbers.

Everything runs as DataFrame functions.  Only vote counts (at most 27 per kind of
span) and the few model parameters reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint

#: The kinds of spans in the order in which spans of equal start are listed.  Possessive
#: quantifiers and the look-behinds keep the search linear on long runs of one character class.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?!@)",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Common top-level domains.
DOMAINS = r"\.(com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|at|ch|fr|be|nl|es|it|pt|pl|se|no|dk|fi|ru|cn|jp|in|br|mx)$"
#: Calling codes: single ones, then the ranges in use for two and three digits.
CALLING_CODES = r"^\+(1|7|2[07]|3[0-4]|3[69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[058]\d|9[679]\d)"
#: Number ranges of card issuers.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[45689]|6)"
#: Beginnings of access tokens of well-known services.
TOKEN_PREFIXES = r"^(ghp_|gho_|github_pat_|glpat-|AKIA|ASIA|sk-|sk_live_|xox[abp]-|AIza)"
CONTEXT = {
    "email": r"(?i)(mail|contact|write|reach|from|to)\W*$",
    "ip": r"(?i)(\bip|address|host|server|client|from)\W*$",
    "card": r"(?i)(card|visa|credit|debit|amex|account|pay\w*)\W*$",
    "phone": r"(?i)(tel|phone|call|mobile|cell|fax|contact)\W*$",
    "secret": r"(?i)(token|key|secret|passw\w*|auth\w*|bearer|credential\w*)\W*$",
}
VOTES = ("format_vote", "lookup_vote", "context_vote")
#: How often each labeler is believed to be right at first.  Checksums and lists say more than a format.
FIRST_RELIABILITY = {"format_vote": 0.7, "lookup_vote": 0.9, "context_vote": 0.8}
SPAN = "struct<start: int, end: int, value: string, before: string, after: string>"


def pattern_spans(matches: str, gaps: str) -> Column:
    """Where each match lies, in code points, with the text next to it.

    ``gaps`` holds the texts before, between and after the ``matches``.
    """
    sides = F.transform(gaps, lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(24)).alias("end"), F.left(g, F.lit(1)).alias("first")))
    n = F.size(matches)
    rows = F.arrays_zip(F.slice(sides, F.lit(1), n).alias("gap"), F.col(matches).alias("value"), F.slice(sides, F.lit(2), n).alias("next"))
    rows = rows.cast("array<struct<gap: struct<n: int, end: string, first: string>, value: string, next: struct<n: int, end: string, first: string>>>")

    def add(so_far: Column, row: Column) -> Column:
        start = so_far["at"] + row["gap"]["n"]
        end = start + F.length(row["value"])
        span = F.struct(
            start.alias("start"), end.alias("end"), row["value"].alias("value"), row["gap"]["end"].alias("before"), row["next"]["first"].alias("after")
        )
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(n > 0, F.aggregate(rows, first, add, lambda so_far: so_far["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def base_rule(kind: str, value: Column) -> Column:
    """Whether a span's format alone makes it personal data."""
    if kind == "ip":
        return value.rlike(r"^0*(\d{1,2}|1\d\d|2[0-4]\d|25[0-5])(\.0*(\d{1,2}|1\d\d|2[0-4]\d|25[0-5])){3}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(14, 19), passes_luhn(digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(kind == "email")


def votes(kind: str, span: Column) -> list[Column]:
    """What each labeler says of a span: 1 for, -1 against, 0 for no opinion."""
    say = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    value = span["value"]
    strict, lookup = {
        "email": (say(value.rlike(r"^\w.*\.[A-Za-z]{2,}$"), ~value.rlike("[A-Za-z]")), say(F.lower(value).rlike(DOMAINS), F.lit(False))),
        "ip": (say(base_rule(kind, value), ~base_rule(kind, value)), say(~value.rlike(r"^(0|10|127|192\.168|255)\."), F.lit(True))),
        "card": (
            say(value.rlike(r"^(\d{14,19}|\d{4}([ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})$"), F.lit(True)),
            say(value.rlike(ISSUERS) & base_rule(kind, value), ~base_rule(kind, value)),
        ),
        "phone": (say(base_rule(kind, value), ~base_rule(kind, value)), say(value.rlike(CALLING_CODES), F.lit(True))),
        "secret": (
            say(value.rlike(r"^([0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{20,})$"), value.rlike("-.*-")),
            say(value.rlike(TOKEN_PREFIXES), F.lit(False)),
        ),
    }[kind]
    inside_word = span["before"].rlike(r"\w$") | span["after"].rlike(r"^\w")
    return [strict, lookup, say(span["before"].rlike(CONTEXT[kind]), inside_word)]


def judge(kind: str, rank: int) -> Callable[[Column], Column]:
    """Turns a span of one kind into a candidate with the labelers' votes; ``rank`` orders the kinds."""
    return lambda span: F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"),
        base_rule(kind, span["value"]).alias("base"), *(v.alias(n) for n, v in zip(VOTES, votes(kind, span), strict=True)),
    )


def propose_spans(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and its candidate spans in order, each with the labelers' votes.

    Numbers too short or too long for their kind are not proposed.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    none = F.array().cast("array<string>")
    cut = matched.select(
        "doc_id", *PATTERNS, *(F.when(F.size(k) > 0, F.split("text", p)).otherwise(none).alias(f"{k}_gaps") for k, p in PATTERNS.items())
    )
    placed = cut.select("doc_id", *(pattern_spans(k, f"{k}_gaps").alias(k) for k in PATTERNS))
    judged = []
    for rank, kind in enumerate(PATTERNS):
        spans = F.col(kind)
        if kind in ("card", "phone"):
            spans = F.filter(spans, lambda s: F.length(digits(s["value"])).between(10, 19))
        judged.append(F.transform(spans, judge(kind, rank)))
    return placed.select("doc_id", F.sort_array(F.concat(*judged)).alias("spans"))


def estimate_reliability(patterns: DataFrame, rounds: int = 12) -> Column:
    """The probability that a span with given votes is personal data, by expectation-maximisation.

    ``patterns`` counts each combination of votes in ``n``.  A labeler's reliability is how
    often its votes on a kind of span agree with the truth; both are estimated in turn.
    """
    share, right = dict.fromkeys(PATTERNS, 0.5), {k: FIRST_RELIABILITY for k in PATTERNS}

    def posterior(kind: str) -> Column:
        odds = lambda yes: reduce(
            lambda a, b: a * b,
            [F.when(F.col(v) == 0, 1.0).when(F.col(v) == yes, right[kind][v]).otherwise(1 - right[kind][v]) for v in VOTES],
            F.lit(share[kind] if yes == 1 else 1 - share[kind]),
        )
        return odds(1) / (odds(1) + odds(-1))

    every = lambda: F.coalesce(*(F.when(F.col("kind") == k, posterior(k)) for k in PATTERNS))
    for _ in range(rounds):
        p = patterns.withColumn("p", every())
        agree = {v: F.when(F.col(v) == 1, F.col("p")).when(F.col(v) == -1, 1 - F.col("p")) for v in VOTES}
        sums = p.groupBy("kind").agg(
            F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum("n").alias("all"),
            *(F.sum(F.col("n") * agree[v]).alias(v) for v in VOTES),
            *(F.sum(F.when(F.col(v) != 0, F.col("n"))).alias(f"{v}_all") for v in VOTES),
        )
        bounded = lambda x: min(max(x, 0.02), 0.98)
        for row in sums.collect():
            share[row["kind"]] = bounded((row["yes"] + 1) / (row["all"] + 2))
            # What is believed at first counts as ten votes.
            right[row["kind"]] = {v: bounded(((row[v] or 0) + 10 * FIRST_RELIABILITY[v]) / ((row[f"{v}_all"] or 0) + 10)) for v in VOTES}
    return every()


def vote_features(field) -> dict[str, Column]:
    """The classifier's inputs: each labeler's vote for and against, and the kind of span."""
    yes_no = {f"{v}{sign:+d}": (field(v) == sign).cast("double") for v in VOTES for sign in (1, -1)}
    return yes_no | {f"is_{k}": (field("kind") == k).cast("double") for k in PATTERNS}


def train_classifier(proposed: DataFrame) -> tuple[dict[str, float], float]:
    """Weights and intercept of the span classifier, trained on probabilistic labels."""
    patterns = proposed.select(F.explode("spans").alias("s")).groupBy("s.kind", *(f"s.{v}" for v in VOTES)).agg(F.count("*").alias("n"))
    patterns = checkpoint(patterns)
    if patterns.isEmpty():
        return {}, 0.0
    p = estimate_reliability(patterns)
    both = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * p).alias("weight")), F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - p)).alias("weight"))
    ))
    features = vote_features(F.col)
    rows = patterns.select(both.alias("soft"), *(c.alias(k) for k, c in features.items())).select("soft.*", *features)
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50, standardization=False).fit(rows)
    return dict(zip(features, map(float, model.coefficients), strict=True)), float(model.intercept)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``spans``: start, end (exclusive, in code points), kind and ``base``.

    ``base`` marks spans that their format settles: emails, IPv4 addresses, card numbers
    that pass the Luhn check and international phone numbers.  The others were added by the
    classifier.  Null and empty texts have no spans.  Repeated rows stay repeated; other
    columns are ignored.
    """
    proposed = checkpoint(propose_spans(documents))
    weights, intercept = train_classifier(proposed)

    def accepted(span: Column) -> Column:
        if not weights:
            return span["base"]
        inputs = vote_features(lambda name: span[name])
        return span["base"] | (sum((inputs[k] * w for k, w in weights.items()), F.lit(intercept)) >= 0)

    kept = F.filter("spans", accepted)
    return proposed.select("doc_id", F.transform(kept, lambda s: F.struct(s["start"], s["end"], s["kind"], s["base"])).alias("spans"))
