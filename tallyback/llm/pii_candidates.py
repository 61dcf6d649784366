"""Candidate PII span extraction and the features used to classify the spans.

The recognizers are tuned for recall and may overlap. Their patterns use possessive quantifiers and match
only from the start of a run, so they take linear time and cannot overflow the stack on long texts.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyback.llm.columns import bind_once, prefix_scan

# PII kinds in canonical order, each mapped to the context keywords that typically precede it.
CONTEXT_PATTERNS = {
    "email": "mail|write to|contact|courriel|correo",
    "ip": r"\bip(v[46])?\b|host|client|address|log(ged |)in",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|fax|whatsapp",
    "ssn": r"\bssn\b|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": r"born|birth|\bdob\b|geboren|née? le|nacid[oa]",
    "secret": r"token|secret|passw|bearer|key\b",
}

# Context keywords indicating that the following number or code is not PII.
_NEGATIVE_CONTEXT_PATTERN = r"order|invoice|isbn|sku|serial|version|build|commit|sha-?[0-9]|checksum|ticket|item|\bref|total|dated"

_CONTEXT_CHARS = 32

# Prefilter: every recognizer requires at least one of these characters.
_PII_HINT_PATTERN = r"[0-9@:\[(]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(char: Column, position: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum_valid = (
        aggregate(terms, lit(0), lambda total, digit: total + digit) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(12, 19), checksum_valid
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Return whether the value matches the IBAN format and passes the mod-97 check."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(regexp_replace(value, " ", ""), "^(.{4})(.*)", "$2$1")
    checksum_valid = aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    return when(
        value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{8,40}$"), checksum_valid
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


class _PatternRecognizer(NamedTuple):
    """A regex for one PII kind. Matches that pass ``certain`` count as PII regardless of the model's prediction."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


_RECOGNIZERS = (
    _PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    _PatternRecognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    _PatternRecognizer("card", r"[0-9](?:[ -]?[0-9]){11,}+", is_card_number),
    _PatternRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    _PatternRecognizer(
        "email",
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    _PatternRecognizer(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    _PatternRecognizer(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    _PatternRecognizer(
        "phone", r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?!\w)"
    ),
    _PatternRecognizer(
        "ssn", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    _PatternRecognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    _PatternRecognizer(
        "birth_date",
        r"[0-9](?<!\w.)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
    ),
    _PatternRecognizer("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of candidate spans, each with ``kind``, ``start``, ``end``, ``certain`` and ``features``."""

    def add_features(span: Column) -> Column:
        span_fields = (
            span[field].alias(field) for field in ("kind", "start", "end", "certain")
        )
        return struct(*span_fields, _build_features(span).alias("features"))

    def run_recognizers(bound_text: Column) -> Column:
        spans = transform(
            concat(*(_matches(bound_text, recognizer) for recognizer in _RECOGNIZERS)),
            add_features,
        )
        return when(bound_text.rlike(_PII_HINT_PATTERN), spans).otherwise(array())

    return bind_once(text, run_recognizers)


def _matches(text: Column, recognizer: _PatternRecognizer) -> Column:
    """Return a recognizer's leftmost matches, deriving offsets and context from the gaps between them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = get(matches, i)
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                recognizer.certain(value).alias("certain"),
                value.alias("value"),
                right(get(gaps, i), lit(_CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            matches, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(prefix_scan(offset_deltas), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind_once(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _build_features(span: Column) -> Column:
    kind, value, before, after = (
        span[field] for field in ("kind", "value", "before", "after")
    )
    kind_features = [kind == name for name in CONTEXT_PATTERNS]
    format_features = [
        length(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", ":")
        ),
        value.rlike(r"^\([0-9]+\)"),
        value.startswith("0"),
        value.rlike("^[3-6]"),
        value.rlike(r"^[\p{XDigit}-]++$"),
        value.contains("::"),
        is_card_number(value),
        is_iban(value),
    ]
    context_features = [
        coalesce(
            *(
                when(kind == name, before.rlike(f"(?iu){pattern}"))
                for name, pattern in CONTEXT_PATTERNS.items()
            )
        ),
        before.rlike(f"(?i){_NEGATIVE_CONTEXT_PATTERN}"),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[0-9][ ().-]{0,2}$"),
        after.rlike("^[ .-]?[0-9]"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in [*kind_features, *format_features, *context_features]
        )
    )
