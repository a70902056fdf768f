"""Document rates that mix a corpus to target token shares, with soft membership of domains.

A naive Bayes classifier, trained on a labelled table, gives every document
its probability of belonging to each domain; it sees how a text is written:
its capitals, marks, digits and repeated words.  Least squares over nonnegative
document rates then moves the expected tokens of each domain to their targets,
staying as near as it can to a rate of 1.  A document's rate follows from one
factor for each domain, and each step towards these factors is one aggregation
over the documents.

All work on documents runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.store import stored
from skein.plans.common import table

#: Characters whose shares describe a text; capitals, repeated words and letters are features besides.
CHARACTER_GROUPS = {
    "spaces": " ",
    "lines": "\n\r",
    "stops": ".,;:!?",
    "digits": "0123456789",
    "marks": "#$%&*|<>{}[]()=+/\\\"'_~^@-",
}
FEATURES = len(CHARACTER_GROUPS) + 2
#: Each feature is a share from 0 to 1, told apart in this many steps.
BINS = 20
#: Texts that every bin is taken to hold beforehand, so none is impossible in a domain.
SMOOTHING = 0.1
#: Most that a domain's share of the tokens may be off its target.
TOLERANCE = 1e-3
#: Passes over the documents after which targets count as out of reach; a handful is usual.
MOST_PASSES = 100


def described(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_key, tokens, bins)``: words of a text, and the bin of each of its features as an array.

    The features are the shares of the character groups and of capitals, and
    how far the words repeat: 1 less the logarithm of the different words to
    the base of all words, which hardly depends on the length of a text.
    """
    text = F.coalesce("text", F.lit(""))
    # Most characters are small letters; without them the other counts are cheap.
    read = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.length(text).alias("size"),
        F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}]+", "").alias("rest"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
    )
    rest = F.length("rest")
    counts = [rest - F.length(F.translate("rest", chars, "")) for chars in CHARACTER_GROUPS.values()]
    counts.append(rest - F.length(F.regexp_replace("rest", r"\p{Lu}+", "")))
    words = F.size("words")
    repeated = F.when(words > 1, 1 - F.log(F.size(F.array_distinct("words"))) / F.log(words)).otherwise(0.0)
    shares = [*[c / F.greatest("size", F.lit(1)) for c in counts], repeated]
    return read.select(
        "doc_id", "text_key", words.cast("double").alias("tokens"),
        F.array(*[F.least(F.floor(x * BINS), F.lit(BINS - 1)).cast("int") for x in shares]).alias("bins"),
    )


@dataclass(frozen=True)
class Domain:
    domain: str
    prior: float
    logs: list[list[float]]  # of each feature, the log-probability of each bin


def domain_model(described_rows: DataFrame, labelled: DataFrame) -> list[Domain]:
    """The domains of ``labelled(doc_id, domain)`` by name, with how common they and their features are."""
    known = described_rows.join(labelled, "doc_id")
    # At most FEATURES * BINS rows for a domain.
    counted = known.select("domain", F.posexplode("bins").alias("feature", "bin")).groupBy("domain", "feature", "bin").count().collect()
    held: dict[str, list[list[float]]] = {}
    for r in counted:
        held.setdefault(r.domain, [[SMOOTHING] * BINS for _ in range(FEATURES)])[r.feature][r.bin] += r["count"]
    return [
        Domain(name, math.log(sum(held[name][0]) - SMOOTHING * BINS), [[math.log(n / sum(bins)) for n in bins] for bins in held[name]])
        for name in sorted(held)
    ]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def posteriors(described_rows: DataFrame, model: list[Domain]) -> DataFrame:
    """Add ``shares``: the probability of each domain, in the order of ``model``."""
    scores = F.array(*[
        reduce(lambda a, b: a + b, [F.get(_numbers(logs), F.col("bins")[i]) for i, logs in enumerate(m.logs)], F.lit(m.prior)) for m in model
    ])
    raised = F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))
    return (
        described_rows.withColumn("scores", scores).withColumn("raised", raised)
        .withColumn("shares", F.transform("raised", lambda x: x / F.aggregate("raised", F.lit(0.0), lambda s, y: s + y)))
        .drop("scores", "raised", "bins")
    )


def _rate(factors: list[float], least: float) -> Column:
    """A document's rate before scaling: 1 less the factors of its domains, or ``least``."""
    return F.greatest(F.lit(float(least)), 1 - _dot(F.col("shares"), _numbers(factors)))


def _fitted(soft: DataFrame, aim: list[float], names: list[str], least: float) -> tuple[list[float], float]:
    """Factors for :func:`_rate`, and a scale for all rates, that give each domain its share ``aim`` of the tokens.

    These are Newton steps on the dual of the least squares problem.  They take
    the size of every domain into account, so rare domains move as fast as
    common ones.
    """
    k = len(aim)
    off = [F.col("shares")[i] - aim[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def measured(factors: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Tokens at these factors, the dual objective, and its slopes and curvature."""
        rows = soft.select("tokens", "shares", _dot(F.col("shares"), _numbers(factors)).alias("down"), _rate(factors, least).alias("rate"))
        used = F.col("tokens") * F.col("rate")
        free = F.when(1 - F.col("down") >= least, F.col("tokens")).otherwise(0.0)
        value = F.col("tokens") * ((F.col("rate") ** 2 - 1) / 2 - F.col("rate") * (F.col("down") - 1 + F.col("rate")))
        terms = [used, value, *[used * x for x in off], *[free * off[i] * off[j] for i, j in pairs]]
        got = [x or 0.0 for x in rows.agg(*[F.sum(x).alias(f"s{i}") for i, x in enumerate(terms)]).first()]
        bend = np.zeros((k, k))
        for (i, j), x in zip(pairs, got[2 + k :]):
            bend[i, j] = bend[j, i] = x
        return got[0], got[1], np.array(got[2 : 2 + k]), bend

    # A constant added to all factors changes every document alike, so it is taken out.
    factors = np.zeros(k)
    before, value, slope, bend = measured(factors)
    tokens, step = before, None
    for _ in range(MOST_PASSES):
        if np.abs(slope).max() <= TOLERANCE * tokens and (tokens or not before):
            return factors.tolist(), max(1.0, before / tokens) if tokens else 1.0
        if step is None:
            ridge = 1e-9 * max(np.trace(bend), 1e-3 * before)
            step = np.linalg.solve(bend + ridge * np.eye(k), slope)
            step -= np.dot(step, aim)
        ahead = measured(factors + step)
        if ahead[1] <= value - 1e-4 * np.dot(slope, step):
            factors, (tokens, value, slope, bend), step = factors + step, ahead, None
        else:
            step = step / 2
    reached = {name: round(float(a + x / tokens), 4) if tokens else 0.0 for name, a, x in zip(names, aim, slope)}
    raise ValueError(f"no rates from {least} up give the wanted shares {dict(zip(names, aim))}; the nearest found are {reached}")


def document_rates(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    least: float = 0.0,
) -> DataFrame:
    """``(doc_id, text_key, tokens, domains, rate)`` for every row of ``documents(doc_id, text)``.

    ``rate`` says how often a document is to be used; ``domains`` maps each
    domain to its probability.  ``targets`` gives the wanted share of the
    tokens for each domain of ``labelled(doc_id, domain)``; shares are scaled
    to one, and a domain without a target is wanted nowhere.  No rate is below
    ``least``; with 1.0 the corpus is only added to.  Shares are met within
    ``TOLERANCE``; a ValueError says when no such rates give them.

    Texts that are NULL or empty hold no tokens and keep the rate 1.  Labelled rows with a
    NULL domain are ignored; with no labelled rows, or no documents, all rates
    are 1.  Repeated rows give repeated results.
    """
    rows = stored(described(documents), "described-texts")
    known = labelled.where("domain is not null").select("doc_id", "domain").distinct()
    model = domain_model(rows, known)
    wanted = [max(0.0, targets.get(m.domain, 0.0)) for m in model]
    if not sum(wanted):
        return rows.select(
            "doc_id", "text_key", "tokens", F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate")
        )
    soft = stored(posteriors(rows, model), "soft-domains")
    factors, scale = _fitted(soft, [w / sum(wanted) for w in wanted], [m.domain for m in model], least)
    return soft.select(
        "doc_id", "text_key", "tokens",
        F.map_from_arrays(F.array(*[F.lit(m.domain) for m in model]), "shares").alias("domains"),
        F.when(F.col("tokens") > 0, _rate(factors, least) * scale).otherwise(1.0).alias("rate"),
    )


#: Token shares wanted of well written and of poor texts.
TARGETS = {"good": 0.9, "poor": 0.1}


def quality_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: ``good`` or ``poor`` by the quality label."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mixed(documents: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``documents`` with each row repeated by its rate, never less than once.

    A rate's fraction is rounded up for as many documents as it says, chosen
    by a hash of the id, so the choice is the same in every run.
    """
    rates = document_rates(documents, quality_domains(labels), targets, least=1.0)
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("rate")), F.lit(1_000_000)) / 1_000_000
    times = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    more = rates.select("doc_id", "text_key", times.alias("times")).where("times > 1").distinct().alias("more")
    # The documents stay one column, so that none of theirs can clash with those added here.
    whole = documents.select(F.struct("*").alias("document"))
    key = F.struct("document.doc_id", F.xxhash64("document.text"))
    joined = whole.join(more, key == F.struct("more.doc_id", "more.text_key"), "left")
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("more.times", F.lit(1))))
    return joined.select("document", copies.alias("copy")).select("document.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring the corpus to the target shares of good and poor texts."""
    labels = table(spark, data_dir, "labels")
    return document_rates(table(spark, data_dir, "documents"), quality_domains(labels), TARGETS)
