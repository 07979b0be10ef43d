"""An exact similarity self-join for strings within edit distance two, without a cross join.

Two edits leave one of a string's three segments intact at nearly the same offset, so only strings
that share such a segment are compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Strings
that share a skewed segment, such as a common first name, are joined on a much more selective key
instead: their deletion neighbourhood, the variants obtained by deleting up to two characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    levenshtein,
    lit,
    sequence,
    transform,
    xxhash64,
)

from guildhall.operators.joins import spread, union_all
from guildhall.storage.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1
# The number of deletion keys is quadratic in the string length, so above this length the skew
# threshold must rise for them to remain cheaper than pairwise comparison.
_TYPICAL_LENGTH = 16
# Positions at which a longer string can contain an intact segment of a shorter one. There is always
# such a segment with at most one edit per segment before it, and one per segment after.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_texts(texts_df: DataFrame, skew_threshold: int = 100) -> DataFrame:
    """Find pairs of distinct ``text`` values within ``MAX_EDITS`` edits in the same ``block``.

    Returns ``block``, ``left``, ``right`` and ``distance`` in code points, with each pair listed
    once and self-pairs included. A segment is skewed if more than ``skew_threshold`` strings of
    typical length share it. The threshold bounds comparisons per string but never affects results.
    """
    texts_df = spread(texts_df.select("block", "text").distinct())
    texts_df = materialize(texts_df.withColumn("length", F.length("text")))
    index_df = _segment_keys(
        texts_df, [(0, segment, 0) for segment in range(_SEGMENTS)]
    )
    probes_df = _segment_keys(texts_df, _PROBES)
    scaled_threshold = (
        skew_threshold * greatest(col("size") / _TYPICAL_LENGTH, lit(1)) ** 2
    )
    skewed_keys_df, observed = materialize_with_metrics(
        index_df.groupBy("key", "size").count().filter(col("count") > scaled_threshold),
        keys=count("*"),
    )
    if observed["keys"]:
        skewed_texts_df = (
            probes_df.join(skewed_keys_df, "key", "semi")
            .select("block", "text")
            .distinct()
        )
        deletion_keys_df = materialize(_deletion_keys(skewed_texts_df))
        index_df = union_all(
            [index_df.join(skewed_keys_df, "key", "anti"), deletion_keys_df]
        )
        probes_df = union_all(
            [probes_df.join(skewed_keys_df, "key", "anti"), deletion_keys_df]
        )

    shorter_df = index_df.select("block", "key", col("text").alias("left"))
    longer_df = probes_df.select("block", "key", col("text").alias("right"))
    is_ordered_pair = (F.length("left") < F.length("right")) | (
        (F.length("left") == F.length("right")) & (col("left") <= col("right"))
    )
    edit_distance = levenshtein("left", "right", MAX_EDITS)
    # Force a sort-merge join: Spark estimates size from before the explode and would broadcast.
    return (
        shorter_df.join(longer_df.hint("merge"), ["key", "block"])
        .filter(is_ordered_pair)
        .select("block", "left", "right", edit_distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _segment_keys(texts_df: DataFrame, probes: list[tuple[int, int, int]]) -> DataFrame:
    """Emit the segment ``key`` at each probe for a string ``length_diff`` characters shorter."""

    def build_key_expr(length_diff: int, segment: int, shift: int) -> str:
        size = f"(length - {length_diff})"
        start, end = (f"({size} * {n} div {_SEGMENTS})" for n in (segment, segment + 1))
        substring = f"substring(text, {start} + {shift + 1}, {end} - {start})"
        return f"struct(xxhash64(block, {size}, {segment}, {substring}) AS key, {size} AS size)"

    key_exprs = ", ".join(build_key_expr(*probe) for probe in probes)
    return texts_df.selectExpr("block", "text", f"inline(array({key_exprs}))")


def _deletion_keys(texts_df: DataFrame) -> DataFrame:
    """Emit a ``key`` for each variant of a string with up to two characters deleted.

    A position past the end deletes nothing. Keys are deduplicated because a repetitive string
    yields the same variant many times, which would fan out in the join.
    """
    length = col("length")

    def hash_variant(first_pos: Column, second_pos: Column) -> Column:
        variant = concat(
            F.substring("text", lit(1), first_pos - 1),
            F.substring("text", first_pos + 1, second_pos - first_pos - 1),
            F.substring("text", second_pos + 1, length),
        )
        return xxhash64("block", variant)

    def hash_variants_from(first_pos: Column) -> Column:
        second_positions = sequence(first_pos + 1, greatest(first_pos, length) + 1)
        return transform(
            second_positions, lambda second_pos: hash_variant(first_pos, second_pos)
        )

    keys = array_distinct(
        flatten(transform(sequence(lit(1), length + 1), hash_variants_from))
    )
    with_length_df = texts_df.withColumn("length", F.length("text"))
    return with_length_df.select("block", "text", explode(keys).alias("key"))
