"""URL filters: rules for hosts and paths, and character models for the rest.

Two smoothed variable-order Markov models over characters, one of accepted and one of
rejected URLs, say how likely each URL is under either. The difference of the two
log-likelihoods, divided by the URL's length, is compared with a threshold calibrated on
the labelled URLs.

URLs are modelled by their shape: host and path in lower case, digits made alike, and
characters that URLs rarely hold made one. Null URLs and URLs without ``://`` have an empty
host and path and are allowed unless a rule says otherwise. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.llm.text import read_corpus
from lodgeline.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdict by host and path prefix; a rule covers the host's subdomains too.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Parts of host names (between dots and hyphens) that mark sites a corpus doesn't want. URLs
# that hold one are the rejected examples from which the model learns such sites' habits.
REJECTED_PARTS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")

# A shape has 32 symbols, so there are at most 32^4 grams of a character and the three
# before it: about a million short rows, small enough to broadcast whatever the corpus.
ORDER = 4
START = "^"
# Weight of the estimate from the next shorter context, in observations.
PRIOR = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both may be empty."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(known, pattern, 1), UPPER, LOWER),
            F.regexp_extract(known, pattern, 2))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null. A rule is a host, a ``/`` and a path prefix."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rest = rule.partition("/")
        inside = (host == rule_host) | host.endswith("." + rule_host)
        found.append(F.when(inside & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_shape(host: Column, path: Column) -> Column:
    """Host and path over 32 symbols: letters, ``0``, ``.``, ``/``, ``-``, ``_`` and ``~`` for others."""
    lower = F.translate(F.concat(host, path), UPPER, LOWER)
    return F.regexp_replace(F.regexp_replace(lower, "[0-9]", "0"), "[^a-z0./_-]", "~")


def _grams(shapes: DataFrame, order: int) -> DataFrame:
    """One row per character of each shape: the gram of it and the ``order`` - 1 before it."""
    padded = F.concat(F.lit(START * (order - 1)), "shape")
    starts = F.sequence(F.lit(1), F.length("shape"))
    return (shapes.filter(F.length("shape") > 0)
            .withColumn("gram", F.explode(F.transform(starts, lambda i: F.substring(padded, i, F.lit(order))))))


def gram_ratios(shapes: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log of a character's probability when rejected over when accepted.

    ``shapes`` has ``shape``, ``accepted`` and ``rejected`` (0 or 1 each; both 0 for URLs
    that are only to be judged). Each order's estimate leans on the next shorter one by
    ``PRIOR`` observations, so an unseen context falls back to what is known of its end.
    """
    counts = (_grams(shapes, ORDER).groupBy("gram")
              .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    estimate = None
    for order in range(1, ORDER + 1):
        level = (counts.groupBy(F.right("gram", F.lit(order)).alias("gram"))
                 .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
        context = Window.partitionBy(F.left("gram", F.lit(order - 1)))
        if estimate is None:
            shorter = level.withColumns({"p_accepted": F.lit(1 / 32), "p_rejected": F.lit(1 / 32)})
        else:
            shorter = level.join(estimate.withColumnRenamed("gram", "end"),
                                 F.right("gram", F.lit(order - 1)) == F.col("end")).drop("end")
        estimate = shorter.select("gram", *[
            ((F.col(side) + PRIOR * F.col(f"p_{side}")) / (F.sum(side).over(context) + PRIOR)).alias(f"p_{side}")
            for side in ("accepted", "rejected")])
    return estimate.select("gram", F.log(F.col("p_rejected") / F.col("p_accepted")).alias("ratio"))


def score_shapes(shapes: DataFrame) -> DataFrame:
    """Add ``score`` to each shape: the mean log ratio of its characters, above 0 when more like rejected ones."""
    ratios = F.broadcast(gram_ratios(shapes))
    return (_grams(shapes, ORDER).join(ratios, "gram")
            .groupBy("shape", "accepted", "rejected").agg(F.avg("ratio").alias("score")))


def calibrate(scored: DataFrame) -> float:
    """Threshold halfway between the accepted URLs' 99th percentile and the rejected ones' 1st.

    Without examples of both kinds nothing can be told apart, and the threshold is infinite.
    """
    ends = scored.select(
        F.percentile_approx(F.when(F.col("accepted") == 1, F.col("score")), 0.99).alias("accepted"),
        F.percentile_approx(F.when(F.col("rejected") == 1, F.col("score")), 0.01).alias("rejected")).first()
    if ends["accepted"] is None or ends["rejected"] is None:
        return float("inf")
    return (ends["accepted"] + ends["rejected"]) / 2


def judge_urls(urls: DataFrame, accepted: Column, rejected: Column, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict for every row of ``urls`` (``url`` and any other columns).

    ``accepted`` and ``rejected`` are conditions on ``host`` and ``path`` that mark the
    labelled examples. Adds a struct ``verdict``: ``host``, ``path``, ``rule`` (null when
    none fits), ``score`` and ``verdict`` (``allow`` or ``block``). Each distinct shape is
    modelled and scored once, however many URLs share it.
    """
    host, path = host_and_path(F.col("url"))
    parsed = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("shape", url_shape(F.col("host"), F.col("path")))
    shapes = parsed.groupBy("shape").agg(F.max(accepted.cast("int")).alias("accepted"),
                                         F.max(rejected.cast("int")).alias("rejected"))
    scored = materialize(score_shapes(shapes), "url-scores")
    threshold = calibrate(scored)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == text, F.lit(verdict)) for text, verdict in rules.items()],
                         F.when(F.col("score") > threshold, "block").otherwise("allow"))
    return (parsed.join(scored.select("shape", "score"), "shape", "left").withColumn("rule", rule)
            .select("row.*", F.struct("host", "path", "rule", "score", by_rule.alias("verdict")).alias("verdict")))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page.

    Rejected examples are the URLs whose host names an unwanted kind of site, accepted
    ones all others.
    """
    unwanted = F.col("host").rlike(rf"(?:^|[.-])(?:{'|'.join(REJECTED_PARTS)})(?:[.-]|$)")
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, ~unwanted, unwanted).select(
        "page_id", "verdict.host", "verdict.path", "verdict.rule", "verdict.verdict", "verdict.score")
