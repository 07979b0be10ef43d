"""Column expressions on texts and their spans, from built-in functions alone.

A span has a ``start`` and an exclusive ``end``, counted in code points from zero.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(name: str) -> Column:
    """A text column in which null is empty and bytes that aren't UTF-8 are U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def digest(text: Column) -> Column:
    """The first 128 bits of SHA-256: short enough to shuffle, long enough to stand for a text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where a lambda reads it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of non-negative integers, by doubling, in n log n steps."""

    def double(sofar: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            sofar,
            lambda value, at: combine(value, coalesce(get(sofar, at - reach), lit(0))),
        )

    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(steps, values, double)


def replace_spans(
    text: Column,
    spans: Column,
    filler: Callable[[Column], Column] = lambda span: lit(""),
) -> Column:
    """``text`` with ``filler(span)`` in place of each span, and unchanged if there are none.

    Overlapping spans are replaced together, by the filler of the one that starts first. The text is
    sliced in a fixed-width encoding, so the cost doesn't multiply its length by their number.
    """

    def rebuild(wide: Column, ordered: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = substring(wide, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), part), "UTF-32")

        def up_to_filler(span: Column, at: Column) -> Column:
            done = coalesce(get(reached, at - 1), lit(0))
            return when(
                span.start >= done, concat(between(done, span.start), span.filler)
            )

        tail = between(element_at(reached, -1), length(text))
        return concat(array_join(transform(ordered, up_to_filler), ""), tail)

    def sortable(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("longest_first"),
            span.end.alias("end"),
            filler(span).alias("filler"),
        )

    def replaced(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered.end, greatest),
            lambda reached: let(
                encode(text, "UTF-32"), lambda w: rebuild(w, ordered, reached)
            ),
        )

    ordered = sort_array(transform(spans, sortable))
    return when(size(spans) > 0, let(ordered, replaced)).otherwise(text)
