"""Personal data and credentials in texts, found by weak supervision.

Patterns propose spans.  Three labelers vote on each span: one checks its form, one
looks it up in small word and number lists, one reads the characters around it.
Expectation-maximisation estimates from their agreement alone how reliable each labeler
is for each kind of span, and with that how likely each span is private.  A logistic
classifier over the span's surroundings is then fitted to these estimates and decides.
Spans in the base forms below are always reported; the classifier adds others.

Texts are read once, with built-in expressions.  Votes and surroundings take few values,
so everything is learned from one small table of their counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.sources.store import materialize

KINDS = ("email", "ip", "card", "phone", "secret")

# Joins the parts of a number or of a domain while patterns are applied, so that each
# pattern is a plain run of characters, which takes constant stack on any text.
_JOINT = "\x01"
_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+\x01-]))[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++\x01[A-Za-z0-9\x01-]++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9\x01])[0-9][0-9\x01]{12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[a-z]{0,64}[0-9])(?=[0-9]{0,64}[a-z])[a-z0-9]{12,}+(?![A-Za-z0-9])",
}
# Words that announce a credential.
SECRET_WORDS = "token|password|passwd|secret|key|auth|pwd"
# Frequent top-level domains.
DOMAINS = "com|org|net|edu|gov|io|de|fr|es|it|uk|eu|info"
# Country calling codes that start a telephone number.
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"


def _spans(text: Column, pattern: str) -> Column:
    """Start, end and value of all matches: the texts between matches and the matches
    themselves follow one another."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(between, matches, lambda b, m: F.struct(b.alias("between"), m.alias("value")))
    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add, lambda state: state["found"])


def _described(kind: str, spans: Column, text: Column) -> Column:
    """Each span with its base check, the votes (1 for private, -1 against, 0 for none)
    and what surrounds it."""

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    def describe(span: Column) -> Column:
        value = span["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        before = F.substring(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16)))
        after = F.substring(text, span["end"] + 1, F.lit(1))
        if kind == "email":
            base = F.lit(True)
            listed = F.rlike(F.lower(value), F.lit(rf"\x01({DOMAINS})$"))
        elif kind == "ip":
            octets = F.split(value, r"\.")
            base = F.forall(octets, lambda o: F.coalesce(o.try_cast("bigint"), F.lit(999)) <= 255)
            listed = ~F.rlike(value, F.lit(r"^0*(0|10|127|2[2-5][0-9])\."))
        elif kind == "card":
            base = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
            listed = F.rlike(digits, F.lit("^[3-6]")) & F.length(digits).between(13, 19)
        elif kind == "phone":
            base = F.length(digits).between(9, 15)
            listed = F.rlike(digits, F.lit(f"^({CALLING_CODES})"))
        else:
            base = F.lit(False)
            listed = F.rlike(F.lower(before), F.lit(rf"\b({SECRET_WORDS})\b"))
        form = F.rlike(value, F.lit("^[0-9a-f]+$")) if kind == "secret" else base
        assigned = F.rlike(before, F.lit("""[=:]\\s?["']?$"""))
        apart = F.rlike(before, F.lit(r"""(^|[\s"'(=:<>|])$""")) & ~F.rlike(after, F.lit("[A-Za-z0-9]"))
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (base if kind != "secret" else F.lit(False)).alias("base"),
            vote(form, ~form).alias("form"),
            vote(listed, ~listed).alias("listed"),
            vote(assigned | apart, ~apart).alias("context"),
            assigned.cast("int").alias("assigned"),
            apart.cast("int").alias("apart"),
            F.least(F.length(value) / 8, F.lit(5)).cast("int").alias("size"),
        )

    return F.transform(spans, describe)


SPAN_TYPE = (
    "array<struct<kind:string,start:int,end:int,base:boolean,form:int,listed:int,context:int,"
    "assigned:int,apart:int,size:int>>"
)
VOTES = ("form", "listed", "context")
SURROUNDINGS = ("kind", "assigned", "apart", "size", "listed")


def propose_spans(texts: DataFrame) -> DataFrame:
    """Add ``spans`` to rows with a column ``text``: every candidate, by kind and place."""
    none = F.array().cast(SPAN_TYPE)
    text = F.col("text")
    plain = F.when(F.contains(text, F.lit(_JOINT)), F.translate(text, _JOINT, "\x02")).otherwise(text)
    rows = texts.withColumn("_plain", plain).withColumn("_digits", F.rlike("_plain", F.lit("[0-9]")))
    plain = F.col("_plain")
    domains = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _JOINT)
    numbers = F.regexp_replace(plain, r"(?<=[0-9])[ -](?=[0-9])", _JOINT)
    sources = {
        "email": (F.contains(plain, F.lit("@")), domains),
        "ip": (F.col("_digits"), plain),
        "card": (F.col("_digits"), numbers),
        "phone": (F.contains(plain, F.lit("+")), plain),
        "secret": (F.col("_digits"), plain),
    }
    for kind, (possible, source) in sources.items():
        rows = rows.withColumn(f"_{kind}_text", F.when(possible, source))
        rows = rows.withColumn(f"_{kind}", _spans(F.col(f"_{kind}_text"), _PATTERNS[kind]))
    found = [
        F.coalesce(_described(kind, F.col(f"_{kind}"), F.col("_plain")).cast(SPAN_TYPE), none) for kind in KINDS
    ]
    return rows.withColumn("spans", F.concat(*found)).drop(
        "_plain", "_digits", *(f"_{k}" for k in KINDS), *(f"_{k}_text" for k in KINDS)
    )


def private_chances(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance of each vote pattern to be private, by expectation-maximisation.

    For every kind the labelers' votes are taken as independent given the truth; the
    share of private spans and each labeler's rate of each vote are re-estimated until
    the rounds end.  Starting from the majority vote fixes which class is which.
    """
    chance = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
    for _ in range(rounds):
        for kind in np.unique(kinds):
            own = kinds == kind
            yes, no = counts[own] * chance[own], counts[own] * (1 - chance[own])
            odds = np.full(own.sum(), np.log((yes.sum() + 1) / (no.sum() + 1)))
            for column in votes[own].T:
                for value in (-1, 0, 1):
                    cast = column == value
                    in_yes, in_no = ((w[cast].sum() + 1) / (w.sum() + 3) for w in (yes, no))
                    odds[cast] += np.log(in_yes / in_no)
            chance[own] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_classifier(proposed: DataFrame) -> dict[tuple[str, object], float]:
    """Weights of the span classifier, by (surrounding, value) and ``("", "")`` for all.

    Reads only how often each combination of kind, votes and surroundings occurs, of
    which there are at most a few thousand.
    """
    columns = list(dict.fromkeys([*VOTES, *SURROUNDINGS]))
    patterns = (
        proposed.select(F.explode("spans").alias("span")).groupBy(*(F.col(f"span.{c}").alias(c) for c in columns)).count().collect()
    )
    if not patterns:
        return {("", ""): 0.0}
    counts = np.array([p["count"] for p in patterns], dtype=float)
    votes = np.array([[p[v] for v in VOTES] for p in patterns])
    target = private_chances(np.array([p.kind for p in patterns]), votes, counts)

    names = sorted({(c, p[c]) for c in SURROUNDINGS for p in patterns}, key=str)
    rows = np.array([[float(p[c] == value) for c, value in names] + [1.0] for p in patterns])
    share = counts / counts.sum()
    weights = np.zeros(rows.shape[1])
    for _ in range(30):  # Newton steps with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (target - p)) - 1e-4 * weights
        curve = (rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return {**dict(zip(names, weights[:-1].tolist(), strict=True)), ("", ""): float(weights[-1])}


def decide_spans(proposed: DataFrame) -> DataFrame:
    """Keep, in column ``spans`` of a written table, the base forms and what the
    classifier takes for private."""
    weights = fit_classifier(proposed)

    def private(span: Column) -> Column:
        total = F.lit(weights[("", "")])
        for (column, value), weight in weights.items():
            if column:
                total += F.when(span[column] == F.lit(value), weight).otherwise(0.0)
        return span["base"] | (total > 0)

    return proposed.withColumn("spans", F.filter("spans", private))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row; a span has kind, start, end (code points, end
    exclusive) and ``base``, whether it has one of the base forms.

    Base forms, leftmost and without overlap within a kind: e-mail addresses, dotted IP
    addresses with parts up to 255, card numbers of 13 to 19 digits with a right check
    digit, and telephone numbers of 9 to 15 digits after a plus sign.  Null texts are
    empty.  Columns other than doc_id and text are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return decide_spans(materialize(propose_spans(texts).drop("text"), "spans"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in brackets.

    Other columns stay as they are, except that ``n_chars``, if present, is counted
    anew.  Null texts stay null.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = decide_spans(materialize(propose_spans(rows).drop("text"), "documents"))
    masked = found.withColumn("text", F.col("row.text")).withColumn("text", masked_text("text", "spans"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return masked.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base forms and all spans."""
    found = find_personal_data(read_table(spark, landed_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def masked_text(text: str, spans: str) -> Column:
    """Column ``text`` with each span in ``spans`` replaced by its kind in brackets;
    where spans overlap, the first and longest one counts."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        replaced = F.struct((-span["minus_end"]).alias("at"), F.concat(state["done"], kept, mark).alias("done"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(state)

    rest = F.lit(2**31 - 1)
    return F.when(
        F.size(spans) > 0,
        F.aggregate(ordered, start, replace, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, rest))),
    ).otherwise(F.col(text))
