"""Document rates that bring the domains of a corpus to target weights.

A document need not belong to one domain.  A classifier, fitted on a labelled
table, gives each document a posterior over the domains, and its tokens count for
each domain in that proportion.  Non-negative rates are then fitted by projected
gradient steps so that the expected tokens of every domain match its target.

The classifier is Bernoulli naive Bayes over hashed word pieces, of which only
those that tell domains apart best are kept; so its table has at most ``FEATURES`` rows.
A gradient step needs no more of the corpus than one total for each domain.  The
rates of a step follow from the totals of all steps before, so nothing is stored
between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.session import fresh_dir, shared_dir

BUCKETS = 1 << 22
FEATURES = 4_096
# Labelled rows that the classifier is fitted on.
SAMPLE = 20_000
# A piece counts if its texts are spread over the domains in a way that chance explains about once in
# ten million (a chi-square statistic), and if it is this much likelier in one domain than in another.
LEAST_CHI_SQUARE, LEAST_RATIO = 30.0, 4.0
STEPS, TOLERANCE = 40, 1e-3

# Runs of letters and digits, and runs of other signs, each as a piece.
_BORDERS = r"\s+|(?<=[\p{L}\d])(?=[^\p{L}\d\s])|(?<=[^\p{L}\d\s])(?=[\p{L}\d])"


def _pieces(docs: DataFrame) -> DataFrame:
    piece = F.explode(F.split(F.lower("text"), _BORDERS)).alias("piece")
    return docs.select("doc_id", piece).select("doc_id", F.pmod(F.xxhash64("piece"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], examples: DataFrame | None = None) -> DataFrame:
    """How likely each document belongs to each domain.

    ``docs`` has a unique ``doc_id`` and a ``text``; ``labels`` has ``doc_id`` and ``domain``.
    The classifier learns from the labelled texts of ``examples``, a table like ``docs``,
    which it is unless given.  Where ``docs`` has been filtered before, the unfiltered table
    is the better teacher: a domain of which few texts are left can't be learnt.
    Labels that are null or not in ``domains`` are not used.  Returns ``doc_id``,
    ``n_tokens`` (words by white space; 0 for a null text) and ``posterior``, an array in
    the order of ``domains``.  Texts without any telling piece, and all texts if there
    are no labels, are judged by what that leaves of the prior.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # A bounded sample, so it can be sent to all tasks.
    chosen = labels.filter(F.col("domain").isin(domains)).select(F.col("doc_id").cast("long"), "domain")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(SAMPLE)
    taught = texts if examples is None else examples.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = taught.join(F.broadcast(chosen), "doc_id")

    def per_domain(*group: str) -> DataFrame:
        counts = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
        return (rows if group else chosen).groupBy(*group).agg(*counts)

    rows = _pieces(known).distinct().join(F.broadcast(chosen), "doc_id")
    sizes = per_domain().first()
    total = sum(sizes)
    priors = [(n + 1) / (total + len(domains)) for n in sizes]
    shares = [(F.col(f"n{i}") + 0.5 * p) / (n + 1.0) for i, (n, p) in enumerate(zip(sizes, priors, strict=True))]
    texts_with = reduce(Column.__add__, [F.col(f"n{i}") for i in range(len(domains))])
    chi = reduce(Column.__add__, [F.pow(F.col(f"n{i}") - texts_with * p, 2) / (texts_with * p) for i, p in enumerate(priors)])
    telling = F.greatest(*shares) >= LEAST_RATIO * F.least(*shares) if len(domains) > 1 else F.lit(False)
    shared_dir(docs.sparkSession)
    path = fresh_dir(docs.sparkSession, "domain-model")
    features = per_domain("bucket").withColumn("chi", chi).filter((F.col("chi") >= LEAST_CHI_SQUARE) & telling)
    features.orderBy(F.desc("chi"), "bucket").limit(FEATURES).select(
        "bucket", *(F.log(s).alias(f"in{i}") for i, s in enumerate(shares)), *(F.log(1 - s).alias(f"out{i}") for i, s in enumerate(shares))
    ).write.parquet(path)
    model = docs.sparkSession.read.parquet(path)

    numbers = range(len(domains))
    absent = model.agg(*(F.coalesce(F.sum(f"out{i}"), F.lit(0.0)) for i in numbers)).first()
    odds = model.select("bucket", *((F.col(f"in{i}") - F.col(f"out{i}")).alias(f"w{i}") for i in numbers))
    # At most FEATURES rows.
    hits = _pieces(texts).join(F.broadcast(odds), "bucket").distinct()
    sums = hits.groupBy("doc_id").agg(*(F.sum(f"w{i}").alias(f"w{i}") for i in numbers))
    words = F.when(F.trim("text") != "", F.size(F.split(F.trim("text"), r"\s+"))).otherwise(0)
    scored = texts.select("doc_id", words.cast("long").alias("n_tokens")).join(sums, "doc_id", "left")
    logs = [F.coalesce(f"w{i}", F.lit(0.0)) + (F.log(F.lit(priors[i])) + absent[i]) for i in numbers]
    scored = scored.select("doc_id", "n_tokens", F.array(*logs).alias("logs"))
    scored = scored.select("doc_id", "n_tokens", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("odds"))
    whole = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return scored.select("doc_id", "n_tokens", F.transform("odds", lambda x: x / whole).alias("posterior"))


def fit_rates(posteriors: DataFrame, targets: list[float]) -> DataFrame:
    """``posteriors`` with a ``rate`` for each document, at which it is to be seen in training.

    The sum of rate, tokens and posterior over all documents comes to ``targets``,
    the tokens wanted of each domain, as near as non-negative rates allow.  Rates
    start from 1, so domains that are on target are left as they are.
    """
    shared_dir(posteriors.sparkSession)
    path = fresh_dir(posteriors.sparkSession, "posteriors")
    posteriors.write.parquet(path)
    saved = posteriors.sparkSession.read.parquet(path)
    numbers = range(len(targets))

    def rate(steps: list[list[float]]) -> Column:
        """Rates after the given steps: each moves a document by its posterior's share of every domain's error."""
        if not steps:
            return F.lit(1.0)
        errors = F.array(*(F.array(*map(F.lit, step)) for step in steps))

        def move(current: Column, step: Column) -> Column:
            return F.greatest(F.lit(0.0), current - reduce(Column.__add__, [F.col("posterior")[i] * step[i] for i in numbers]))

        return F.aggregate(errors, F.lit(1.0), move)

    def totals(steps: list[list[float]]) -> list[float]:
        weighted = saved.withColumn("rate", rate(steps))
        sums = weighted.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[i]) for i in numbers)).first()
        return [x or 0.0 for x in sums]

    given = now = totals([])
    steps: list[list[float]] = []
    for _ in range(STEPS):
        # Errors count in proportion to what a domain held at first, which makes all domains converge alike.
        step = [(a - t) / max(g, 1e-9) if g > 0 else 0.0 for a, t, g in zip(now, targets, given, strict=True)]
        if max(map(abs, step), default=0) < TOLERANCE:
            break
        steps.append(step)
        last, now = now, totals([*steps])
        if max(abs(a - b) for a, b in zip(last, now, strict=True)) < TOLERANCE / 10 * max(sum(given), 1):
            break
    return saved.withColumn("rate", rate(steps))


def mix(
    docs: DataFrame,
    labels: DataFrame,
    weights: dict[str, float] | None = None,
    multiples: dict[str, float] | None = None,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Rates at which each document is to be used, so that domains get their weights.

    Either ``weights`` gives the share of all tokens that each domain is to have, with
    the total unchanged, or ``multiples`` how often its present tokens are wanted.
    ``examples`` are the texts to learn the domains from, ``docs`` unless given.
    Returns ``doc_id``, ``n_tokens``, ``posterior`` and ``rate``.
    """
    wanted = weights or multiples
    domains = sorted(wanted)
    shared_dir(docs.sparkSession)
    path = fresh_dir(docs.sparkSession, "domains")
    domain_posteriors(docs, labels, domains, examples).write.parquet(path)
    posteriors = docs.sparkSession.read.parquet(path)
    held = posteriors.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("posterior")[i]), F.lit(0.0)) for i in range(len(domains)))).first()
    scale = sum(wanted.values())
    if weights:
        return fit_rates(posteriors, [sum(held) * wanted[d] / scale for d in domains])
    return fit_rates(posteriors, [h * wanted[d] for h, d in zip(held, domains, strict=True)])
