"""Variable-order character Markov models of accepted and rejected strings, stored as DataFrames.

Each order is interpolated with the next lower order using Witten-Bell smoothing, so a long context
is weighted by its observations and an unseen one has no weight. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sequence,
    struct,
    substring,
    try_divide,
)

from guildhall.storage.scratch import materialize

MARKOV_ORDER = 4
BROADCAST_NGRAMS = 10_000
CLASSES = ("accepted", "rejected")
BEGIN, END = "\x02", "\x03"
NUM_CODE_POINTS = 0x110000


def compute_log_likelihood_ratios(
    examples: DataFrame,
    strings: DataFrame,
    order: int = MARKOV_ORDER,
    common: int = BROADCAST_NGRAMS,
) -> DataFrame:
    """Compute the rejected-to-accepted log-likelihood ratio for each ``row`` of ``strings``.

    Both inputs have a ``string`` column, and ``examples`` also has a boolean ``rejected``.
    ``log_ratio`` is in nats per character, counting the end marker as a character. The ``common``
    most frequent n-grams are broadcast to keep hot keys out of the shuffle join for the rest.
    """
    occurrences = strings.select("row", _extract_ngrams(order))
    training_counts = examples.select(
        _extract_ngrams(order),
        (~col("rejected")).cast("long").alias("accepted"),
        col("rejected").cast("long").alias("rejected"),
        lit(0).alias("uses"),
    )
    scoring_counts = occurrences.select("gram", lit(0), lit(0), lit(1))
    model = materialize(
        compute_ngram_log_ratios(
            _sum_ngram_counts(training_counts.union(scoring_counts)), order
        )
    )

    frequent_ngrams = broadcast(
        materialize(model.orderBy(desc("uses"), "gram").limit(common))
    )
    rare_occurrences = occurrences.join(frequent_ngrams, "gram", "anti").join(
        model, "gram"
    )
    # Decimal sums are order-independent, so identical strings get identical scores.
    total = F.sum(col("log_ratio").cast("decimal(18, 12)")).cast("double")
    scored_occurrences = occurrences.join(frequent_ngrams, "gram").unionByName(
        rare_occurrences
    )
    return scored_occurrences.groupBy("row").agg(
        (total / count("*")).alias("log_ratio")
    )


def compute_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the log-likelihood ratio of each n-gram's last character given its context.

    Only n-grams with ``uses`` greater than zero are returned.
    """
    lengths = explode(sequence(lit(1), lit(order + 1)))
    suffixes = counts.withColumn("length", lengths).withColumn(
        "gram", right("gram", "length")
    )
    # The alphabet size bounds the number of rows per window partition and per join key.
    context_window = Window.partitionBy(left("gram", F.length("gram") - 1))
    smoothing_terms = {}
    for label in CLASSES:
        num_successors = count_if(col(label) > 0).over(context_window)
        denominator = F.sum(label).over(context_window) + num_successors
        smoothing_terms[f"{label}_own"] = coalesce(
            try_divide(label, denominator), lit(0.0)
        )
        smoothing_terms[f"{label}_escape"] = coalesce(
            try_divide(num_successors, denominator), lit(1.0)
        )
    ngram_stats = materialize(
        _sum_ngram_counts(suffixes).withColumns(smoothing_terms).filter(col("uses") > 0)
    )

    def interpolate(
        ngrams: DataFrame, lower_order_probs: dict[str, Column]
    ) -> DataFrame:
        probs = (
            col(f"{c}_own") + col(f"{c}_escape") * lower_order_probs[c] for c in CLASSES
        )
        prob_columns = (prob.alias(label) for prob, label in zip(probs, CLASSES))
        return ngrams.select("gram", "uses", struct(*prob_columns).alias("chance"))

    uniform_probs = dict.fromkeys(CLASSES, lit(1 / NUM_CODE_POINTS))
    model = interpolate(ngram_stats.filter(F.length("gram") == 1), uniform_probs)
    for length in range(2, order + 2):
        ngrams = ngram_stats.filter(F.length("gram") == length)
        ngrams = ngrams.withColumn("ending", substring("gram", 2, length))
        lower_order_model = model.select(col("gram").alias("ending"), "chance")
        lower_order_probs = {label: col("chance")[label] for label in CLASSES}
        model = interpolate(ngrams.join(lower_order_model, "ending"), lower_order_probs)
    log_ratio = log(col("chance.rejected") / col("chance.accepted"))
    return model.select("gram", "uses", log_ratio.alias("log_ratio"))


def _extract_ngrams(order: int) -> Column:
    """Extract overlapping n-grams of ``order + 1`` characters in linear time using a lookahead."""
    padded = concat(lit(BEGIN * order), "string", lit(END))
    pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, pattern, 1)).alias("gram")


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in (*CLASSES, "uses"))
    )
