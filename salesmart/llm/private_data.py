"""Personal data and credentials in texts, found with Spark's own functions.

E-mail addresses, IP addresses, payment cards and phone numbers have exact
rules. Credentials have none, so labelers vote on each candidate: patterns of
known keys, a gazetteer of credential names before it, and its context.
Expectation-maximisation over the counted vote patterns estimates how reliable
each labeler is, and its verdicts train a small classifier of spans, which then
decides on every candidate. Texts never leave the executors; the driver sees
one count per combination of votes and features.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a match of each kind looks. No repetition gives characters back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without a match of this has no match of the kind; it is quick to test.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
IP_PART = r"0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
#: Characters before a candidate that count as its context.
CONTEXT = 24
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth", "bearer")
#: A credential name and what assigns a value to it. Lengths are bounded, as it is looked for backwards.
ASSIGNED = rf"(?i:{'|'.join(CREDENTIAL_NAMES)})(?:[0-9_-][A-Za-z0-9_-]{{0,8}})?[\"']?\s{{0,2}}[=:]>?\s{{0,2}}"
#: Any value of a credential name: all between quotes, or up to white space without closing punctuation.
NAMED_VALUE = (
    rf"(?<=[\"])(?<={ASSIGNED}\")[^\"\r\n]++(?=\")|(?<=['])(?<={ASSIGNED}')[^'\r\n]++(?=')"
    rf"|(?<=[=:>\s])(?<={ASSIGNED})[^\s\"'=:>]\S*(?<![.,;!?)\]}}\"'])"
)
KNOWN_KEYS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[opsu]_|^sk-|^xox[abp]-"

#: Votes of each labeler on a candidate ``c`` with the fields ``found`` and ``context``: 1 for, -1 against, 0 for none.
LABELERS = {
    "known_key": lambda c: F.when(c["found"].rlike(KNOWN_KEYS), 1).otherwise(0),
    "mixture": lambda c: F.when(c["found"].rlike(r"([0-9]+[A-Za-z]+){3}"), 1).when(c["found"].rlike(r"^[0-9/+-]+$"), -1).otherwise(0),
    "gazetteer": lambda c: F.when(c["context"].rlike("|".join(CREDENTIAL_NAMES)), 1).otherwise(0),
    "assigned": lambda c: F.when(c["context"].rlike(r"[=:]\s*[\"']?$"), 1).when(c["found"].rlike(r"^[A-Za-z]+[/_+-]"), -1).otherwise(0),
}
#: Features of the span classifier, each with few values.
FEATURES = {
    "length": lambda c: F.least(F.length(c["found"]), F.lit(40)).cast("int").bitwiseAND(~7),
    "letters": lambda c: F.when(~c["found"].rlike("[A-Za-z]"), 0).when(c["found"].rlike("^[0-9a-f]+$"), 1).when(~c["found"].rlike("[a-z]"), 2).otherwise(3),
    "digits": lambda c: F.least(F.length(F.regexp_replace(c["found"], "[^0-9]+", "")), F.lit(6)).cast("int"),
    "assigned": lambda c: c["context"].rlike(r"[=:]\s*[\"']?$").cast("int"),
}


def _spans(text: Column, pattern: str, context: bool = False) -> Column:
    """Leftmost non-overlapping matches: structs of start, end (exclusive, in code points) and found."""
    each = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, found = F.regexp_extract_all(text, each, F.lit(1)), F.regexp_extract_all(text, each, F.lit(2))
    kind = "array<struct<start:int,end:int,found:string" + (",context:string>>" if context else ">>")

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        fields = [start.alias("start"), end.alias("end"), match["found"].alias("found")]
        if context:
            fields.append(F.lower(F.right(match["gap"], F.lit(CONTEXT))).alias("context"))
        return F.struct(end.alias("at"), F.concat(so_far["all"], F.array(F.struct(*fields)).cast(kind)).alias("all"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all"))
    return F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("found")), start, add, lambda done: done["all"])


def _valid(kind: str, span: Column) -> Column:
    found = span["found"]
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def find_by_rule(frame: DataFrame, text: str = "text") -> DataFrame:
    """Add an array column per kind of ``PATTERNS`` with its valid spans; a null text has none."""
    content = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return frame.withColumns(
        {
            kind: F.when(content.rlike(HINTS[kind]), F.filter(_spans(content, p), partial(_valid, kind))).otherwise(none)
            for kind, p in PATTERNS.items()
        }
    )


def _candidates(text: str) -> Column:
    """Possible credentials, which are long runs with a digit and all values of credential names, that touch no span of the exact rules."""
    content = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[F.col(kind) for kind in PATTERNS])
    apart = lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    found = lambda pattern: F.filter(_spans(content, pattern, context=True), apart)
    named = F.when(content.rlike(ASSIGNED), found(f"{NAMED_VALUE}|{CANDIDATE}"))
    return named.when(content.rlike("[0-9]"), found(CANDIDATE)).otherwise(F.array().cast("array<struct<start:int,end:int,found:string,context:string>>"))


@dataclass
class SpanClassifier:
    """Log-odds that a candidate is a credential: a base and a weight per value of each feature."""

    base: float
    weights: dict[str, dict[int, float]]
    reliability: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        total = F.lit(self.base)
        for name, weight in self.weights.items():
            value = FEATURES[name](candidate)
            term = F.lit(0.0)
            for v, w in weight.items():
                term = F.when(value == v, F.lit(w)).otherwise(term)
            total = total + term
        return total > 0


def learn_credentials(ruled: DataFrame, text: str = "text", rounds: int = 20) -> SpanClassifier:
    """Fit labelers and classifier on all candidates of a frame from ``find_by_rule``.

    Without candidates, the classifier accepts nothing.
    """
    c = F.col("c")
    votes = [labeler(c).alias(f"vote_{name}") for name, labeler in LABELERS.items()]
    features = [feature(c).alias(name) for name, feature in FEATURES.items()]
    columns = [f"vote_{name}" for name in LABELERS] + list(FEATURES)
    counted = ruled.select(F.explode(_candidates(text)).alias("c")).select(*votes, *features).groupBy(*columns).count().collect()

    right = dict.fromkeys(LABELERS, 0.8)
    share, chance = 0.5, [0.0] * len(counted)
    for _ in range(rounds if counted else 0):
        for i, row in enumerate(counted):
            odds = math.log(share / (1 - share))
            odds += sum(row[f"vote_{name}"] * math.log(p / (1 - p)) for name, p in right.items())
            chance[i] = 1 / (1 + math.exp(-odds))
        total = sum(row["count"] for row in counted)
        share = (1 + sum(row["count"] * p for row, p in zip(counted, chance, strict=True))) / (2 + total)
        for name in right:
            voted = [(row["count"], p if row[f"vote_{name}"] > 0 else 1 - p) for row, p in zip(counted, chance, strict=True) if row[f"vote_{name}"]]
            # Labelers are at least somewhat better than chance; this also tells the two classes apart.
            right[name] = min(0.99, max(0.55, (8 + sum(n * p for n, p in voted)) / (10 + sum(n for n, _ in voted))))

    good = 1 + sum(row["count"] * p for row, p in zip(counted, chance, strict=True))
    bad = 1 + sum(row["count"] * (1 - p) for row, p in zip(counted, chance, strict=True))
    weights: dict[str, dict[int, float]] = {}
    for name in FEATURES:
        weights[name] = {}
        for value, rows in itertools.groupby(sorted(zip([r[name] for r in counted], [r["count"] for r in counted], chance, strict=True)), lambda r: r[0]):
            group = list(rows)
            yes, no = (sum(n * q for _, n, q in group), sum(n * (1 - q) for _, n, q in group))
            weights[name][value] = math.log((yes + 1) / (good + 8)) - math.log((no + 1) / (bad + 8))
    return SpanClassifier(math.log(good / bad) if counted else -1.0, weights, right)


def _named(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def find_private_data(frame: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: structs of kind, start, end in the order of kinds, then of start.

    Kinds are those of ``PATTERNS``, then ``secret``. Positions count code
    points, the end is exclusive. A null or empty text has no spans; repeated
    rows each keep theirs; a column already named ``spans`` is replaced.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in frame.columns if c != "spans"]).alias("_row")
    ruled = find_by_rule(frame.select(own, F.col(text).alias("_text")), "_text")
    classifier = learn_credentials(ruled, "_text")
    kinds = [F.transform(F.col(kind), partial(_named, kind)) for kind in PATTERNS]
    secrets = F.transform(F.filter(_candidates("_text"), classifier.accepts), partial(_named, "secret"))
    return ruled.select("_row.*", F.concat(*kinds, secrets).alias("spans"))


def mask_private_data(frame: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of private data in column ``text`` by its kind in angle brackets.

    A null text stays null; repeated rows and all other columns stay as they are.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("_own")
    found = find_private_data(frame.select(own, F.col(text).alias("_original")), "_original")
    content = F.col("_original")

    def put(so_far: Column, span: Column) -> Column:
        between = F.substring(content, so_far["at"] + 1, span["start"] - so_far["at"])
        fresh = span["start"] >= so_far["at"]
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(so_far["out"], between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(so_far["out"]).alias("out"),
        )

    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        put,
        lambda done: F.concat(done["out"], F.substring(content, done["at"] + 1, F.length(content))),
    )
    whole = F.when(F.size("spans") > 0, masked).otherwise(content)
    return found.select(F.col("_own").withField(f"`{text}`", whole).alias("_own")).select("_own.*")
