"""Detect and mask personal data (PII) using only built-in Spark functions, without a shuffle.

Regular expressions find candidate spans, checksums or range checks validate them, and context words
raise or lower their scores. Every pattern runs in linear time and constant stack space, so
pathological input such as a megabyte of digits is safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    format_string,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from guildhall.llm.columns import let, replace_spans, prefix_scan, sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, -0.2

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG QA UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data. Context words are space-separated."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: str
    doubting_words: str
    needs_digit: bool = True
    needs_character: str = ""


def passes_luhn(number: Column) -> Column:
    """Validate the Luhn checksum of a payment card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
        )

    return _weighted_digit_sum(reverse(number), weight_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's mod-97 checksum: first four characters moved to the end, A read as 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substring(iban, 5, 64), substring(iban, 1, 4))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def passes_routing_checksum(number: Column) -> Column:
    """Validate the checksum of a US bank routing number."""
    weights = lit([3, 7, 1])
    return (
        _weighted_digit_sum(number, lambda digit, i: digit * weights[i % 3]) % 10 == 0
    )


def _weighted_digit_sum(
    number: Column, weight_digit: Callable[[Column, Column], Column]
) -> Column:
    digits = regexp_extract_all(number, lit("[0-9]"), 0).cast("array<int>")
    return aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x)


def _digit_count(match: Column) -> Column:
    return F.length(regexp_replace(match, "[^0-9]", ""))


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# These base scores are high enough that context never lowers them below MIN_SCORE. The lookbehinds
# only skip start positions inside a run whose first character has already failed to match.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda match: lit(True),
        score=0.8,
        supporting_words="email mail contact write reply",
        doubting_words="noreply placeholder dummy",
        needs_digit=False,
        needs_character="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_has_valid_octets,
        score=0.7,
        supporting_words="ip address host server client login",
        doubting_words="version release build section",
    ),
    Recognizer(
        kind="card",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=lambda match: _digit_count(match).between(16, 19) & passes_luhn(match),
        score=0.7,
        supporting_words="card visa mastercard credit debit cvv expires",
        doubting_words="order invoice tracking serial",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda match: _digit_count(match).between(8, 15),
        score=0.7,
        supporting_words="phone telephone tel mobile call fax",
        doubting_words="total sum balance",
        needs_character="+",
    ),
)
# Most of these patterns are prone to false positives and need a supporting word to reach MIN_SCORE.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        confirms=passes_mod_97,
        score=0.8,
        supporting_words="iban account bank transfer",
        doubting_words="placeholder dummy",
    ),
    Recognizer(
        kind="short_card",
        pattern=r"(?<![0-9][ -])\b[34](?:[ -]?[0-9]){12,14}\b(?![ -][0-9])",
        confirms=passes_luhn,
        score=0.4,
        supporting_words="card amex express diners visa credit debit cvv expires",
        doubting_words="order invoice tracking serial imei",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"\b[0-9]{9}\b",
        confirms=passes_routing_checksum,
        score=0.3,
        supporting_words="routing aba rtn",
        doubting_words="order invoice tracking serial",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        supporting_words="ssn social security taxpayer",
        doubting_words="order invoice part serial",
        needs_character="-",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        confirms=lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.3,
        supporting_words="phone telephone tel mobile call fax",
        doubting_words="order invoice part serial",
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_data``: spans with a ``kind`` and ``score``, ordered by recognizer and start.

    Each recognizer finds leftmost non-overlapping matches; substrings of a match that fails
    validation are not retried. Spans of different kinds may overlap. Null or empty text has no
    spans. All rows are kept, including duplicates, and an existing output column is overwritten.
    """
    return docs.withColumn(
        "personal_data", _find_spans(sanitize_text(text), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. Null text stays null; other columns are unchanged.
    """

    def mask_text(full_text: Column) -> Column:
        return let(
            _find_spans(full_text, recognizers, min_score),
            lambda spans: replace_spans(
                full_text, spans, lambda span: format_string("[%s]", upper(span.kind))
            ),
        )

    return docs.withColumn(
        text, when(col(text).isNotNull(), let(sanitize_text(text), mask_text))
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def apply_recognizers(full_text: Column, has_digit: Column) -> Column:
        span_arrays = [
            when(
                (has_digit | lit(not recognizer.needs_digit))
                & full_text.contains(recognizer.needs_character),
                _find_recognizer_spans(full_text, recognizer),
            )
            for recognizer in recognizers
        ]
        return flatten(array_compact(array(*span_arrays)))

    spans = let(
        text,
        lambda full_text: let(
            full_text.rlike("[0-9]"),
            lambda has_digit: apply_recognizers(full_text, has_digit),
        ),
    )
    return F.filter(spans, lambda span: span.score >= min_score).cast(SPANS_SCHEMA)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per match (null where validation fails), or null if nothing matches.

    Spark returns the matched text but not its offset. The gaps between matches provide both the
    offsets, as a cumulative sum of lengths, and the surrounding context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_BEFORE))
            context = concat_ws(
                " ", left_context, left(gaps[i + 1], lit(CONTEXT_AFTER))
            )
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(context, recognizer).alias("score"),
            )
            return when(recognizer.confirms(matches[i]), span)

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(prefix_scan(segment_lengths, add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def score_context(words: str, adjustment: float) -> Column:
        return when(
            context.rlike(rf"(?i)\b(?:{words.replace(' ', '|')})\b"), adjustment
        ).otherwise(0)

    adjustment = score_context(recognizer.supporting_words, SUPPORT)
    adjustment += score_context(recognizer.doubting_words, DOUBT)
    return least(F.round(adjustment + recognizer.score, 6), lit(1.0))
