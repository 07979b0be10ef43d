"""Allowing or blocking URLs, with built-in functions alone.

Rules decide where one fits. The URLs that they decide also train two character models, and the
calibrated difference of the models' log-likelihoods decides all the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from guildhall.llm import markov
from guildhall.llm.columns import sanitize_text
from guildhall.storage.scratch import materialize, materialize_with_metrics

CALIBRATION_FOLDS = 5
MIN_VARIANCE = 1e-4
URL_PATTERN = "(?s)^(.*?://)([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    order: int = markov.MARKOV_ORDER,
) -> DataFrame:
    """For each row's ``page_id`` and ``url``: ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, the longest wins, and of equal ones that which blocks. Where none fits,
    ``rule`` is null and the URL is blocked if its ``block_probability`` reaches ``threshold``. That
    probability comes from the models' ``log_ratio``. It is null, and the URL allowed, unless the
    rules have given the models an example of either kind.

    The host follows the first ``://``, with A-Z in lower case, and the path ends at ``?`` or ``#``.
    Both are empty for a URL that is null or has no ``://``. The rules see only these two, and the
    models the whole URL, with its host in lower case. Repeated rows are each returned, but teach
    the models once. Other columns are ignored.
    """
    url = sanitize_text("url")
    scheme, host, path, rest = (
        regexp_extract(url, URL_PATTERN, at) for at in (1, 2, 3, 4)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    whole = when(url.contains("://"), concat(scheme, host, path, rest)).otherwise(url)
    ruled = pages.select(
        "page_id", host.alias("host"), path.alias("path"), whole.alias("string")
    ).withColumn("ruling", _match_rule(rules))
    # All URLs of one page share a fold, so that none calibrates what another has taught.
    fold = pmod(xxhash64(concat("host", "path")), lit(CALIBRATION_FOLDS))
    teaches = col("rejected").isNotNull() & ~col("held_out")
    urls, seen = materialize_with_metrics(
        ruled.withColumns(
            {
                "rejected": col("ruling.verdict") == "block",
                "held_out": fold == 0,
                "row": monotonically_increasing_id(),
            }
        ),
        accepted=count_if(teaches & ~col("rejected")),
        rejected=count_if(teaches & col("rejected")),
    )
    examples = urls.filter(teaches).select("string", "rejected").distinct()
    scored = materialize(
        urls.join(markov.compute_log_likelihood_ratios(examples, urls, order), "row")
    )

    probability = (
        _calibrate_scores(scored) if all(seen.values()) else lit(None).cast("double")
    )
    by_models = when(probability >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", by_models).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted = concat(lit("."), "host")
    rulings = [
        when(
            dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*rulings, lit(None).cast("struct<rule: string, verdict: string>"))


def _calibrate_scores(scored: DataFrame) -> Column:
    """The chance of being rejected, by a logistic curve fitted to URLs that the models never saw.

    The curve is that of two normal distributions with one variance. While those URLs aren't of
    both kinds, the ratio itself serves as the log-odds.
    """
    ratio = log_odds = col("log_ratio")
    kinds = (
        scored.filter(col("held_out") & col("rejected").isNotNull())
        .select("string", "rejected", ratio)
        .distinct()
        .groupBy("rejected")
        .agg(
            count("*").alias("n"),
            avg(ratio).alias("mean"),
            var_pop(ratio).alias("spread"),
        )
        .collect()
    )
    if len(kinds) == 2:
        good, bad = sorted(kinds)
        variance = (good.n * good.spread + bad.n * bad.spread) / (good.n + bad.n)
        slope = max(bad.mean - good.mean, 0) / max(variance, MIN_VARIANCE)
        log_odds = slope * (ratio - (good.mean + bad.mean) / 2) + log(bad.n / good.n)
    return 1 / (1 + exp(-log_odds))
