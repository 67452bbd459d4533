"""High-recall generation of candidate PII spans, and feature extraction for each span.

Generators run independently, so their spans may overlap. All patterns run in linear time and avoid
stack overflows: they use possessive or bounded quantifiers, and only match from the start of a run
of their characters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from feedpulse.llm.columns import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|host|server|client|addr|login",
    "card": "card|visa|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobil|móvil|cell|fax|appel|llam",
    "ssn": "ssn|social|taxpayer|sozial|steuer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|key|secret|passw|bearer|auth|clave|clé",
    "birthdate": "born|birth|dob|geboren|geburt|née? le|naissance|naci",
}

# Keywords that typically precede a non-personal number or code, such as an order id.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|ref|ticket|item|part|sku|version|release|commit|sha|md5|checksum"
    "|total|price|page|rechnung|facture|factura|pedido|commande"
)

# Number of context characters on each side of a span used for feature extraction.
_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether a string contains 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = extract_digits(value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def is_iban(value: Column) -> Column:
    """Return whether an alphanumeric string passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """A rule that generates a candidate span for each match of ``pattern``.

    If ``certain`` is set, a match only has to pass ``is_valid`` to count as PII. ``needs`` names
    the prefilter that a text must match before it is searched.
    """

    kind: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]
    certain: bool = False


_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_LOCAL_PART_PATTERN = r"[\w.+-]{1,64}+"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}+"

# In "me at jo.doe at example.com", a match starting at the first word would split the address.
_EMAIL_LEAD_IN_PATTERN = rf"[A-Za-z]{{1,64}}+ (?:at|AT) {_LOCAL_PART_PATTERN}(?:@|{_AT_PATTERN}){_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}[A-Za-z]"

_PREFILTER_PATTERNS = {
    "digit": "[0-9]",
    "at_sign": "@",
    "spelled_address": _AT_PATTERN,
}

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_validator(""),
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        True,
    ),
    CandidateGenerator(
        "card", "digit", r"[0-9](?:[ -]?[0-9])++", is_card_number, certain=True
    ),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, certain=True
    ),
    CandidateGenerator(
        "email",
        "spelled_address",
        rf"(?<![\w.+-])(?!{_EMAIL_LEAD_IN_PATTERN}){_LOCAL_PART_PATTERN}{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,4}}",
        _make_regex_validator(r"\W[A-Za-z]{2,7}$"),
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _make_regex_validator("::|(:.*){7}"),
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9.-])[0-9]{4}([ .-]?)(?:[0-9]{4}\1){2}[0-9]{4}(?![0-9])",
        is_card_number,
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w.+/-])[+(]{0,2}[0-9][0-9 ()./-]{5,18}[0-9](?!\w)",
        _is_phone_number,
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<!\w)(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        _is_phone_number,
    ),
    CandidateGenerator(
        "ssn",
        "digit",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _make_regex_validator("^(?!000|666|9)"),
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        is_iban,
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w-])[\w-]{16,}+",
        _make_regex_validator("[0-9][A-Za-z]|[A-Za-z][0-9]"),
    ),
    CandidateGenerator(
        "birthdate",
        "digit",
        r"(?<![\w./-])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![\w/-])",
        _make_regex_validator("(19|20)[0-9]{2}"),
    ),
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. ``text`` must not be null.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind`` index into ``PII_KINDS``,
    a ``certain`` flag and a ``features`` vector.
    """

    def run_generators(prefilter_flags: Column) -> Column:
        spans_by_generator = [
            when(
                prefilter_flags[generator.needs], _generate_candidates(text, generator)
            ).otherwise(array())
            for generator in CANDIDATE_GENERATORS
        ]
        return concat(*spans_by_generator)

    def add_features(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return struct(*fields, _extract_features(span).alias("features"))

    prefilter_flags = struct(
        *(
            text.rlike(pattern).alias(name)
            for name, pattern in _PREFILTER_PATTERNS.items()
        )
    )
    return transform(bind_once(prefilter_flags, run_generators), add_features)


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches, with offsets computed from cumulative match and gap lengths."""

    def build_span(
        value: Column, end: Column, gap_before: Column, gap_after: Column
    ) -> Column:
        left_context = lower(F.right(gap_before, lit(_CONTEXT_CHARS)))
        is_valid = generator.is_valid(value)
        return struct(
            (end - length(value)).alias("start"),
            end.alias("end"),
            lit(PII_KINDS.index(generator.kind)).alias("kind"),
            lit(CANDIDATE_GENERATORS.index(generator)).alias("generator"),
            (is_valid & generator.certain).alias("certain"),
            is_valid.alias("is_valid"),
            left_context.rlike(
                rf"(?<!\p{{L}})(?:{CONTEXT_KEYWORDS[generator.kind]})"
            ).alias("has_cue"),
            value.alias("value"),
            left_context.alias("before"),
            F.left(gap_after, lit(_CONTEXT_CHARS)).alias("after"),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        ends = prefix_scan(offset_deltas, lambda left, right: left + right)
        return transform(
            ends, lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1])
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind_once(
            split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )


def _extract_features(span: Column) -> Column:
    """Build a span's feature vector from its shape, surrounding context and source generator."""
    value = span["value"]
    left_context = span.before
    right_context = span.after
    character_classes = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        " ",
        r"\.",
        "-",
        ":",
        "/",
        "[()]",
        "_",
    )
    shape_features = [
        span.is_valid,
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in character_classes),
        length(regexp_extract(value, "^[0-9]*", 0)),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        regexp_count(value, lit("[0-9][A-Za-z]|[a-z][A-Z]")),
        value.rlike("^[+(0]"),
        value.rlike("^[0-9a-fA-F-]++$"),
        # A bare "at" is usually prose after an ordinary word, and always with a pronoun or website.
        value.rlike(r"^(?:[A-Za-z-]++|[0-9.]++) (?:at|AT) \S++$"),
        value.rlike(r"(?i)^(?:me|us|you|him|her|them) at \S++$| at www\."),
    ]
    context_features = [
        span.has_cue,
        left_context.rlike(rf"(?<!\p{{L}})(?:{_NON_PII_KEYWORDS})"),
        left_context.rlike("[=:] ?[\"']?$"),
        left_context.rlike("[/#$€£] ?$"),
        right_context.rlike("(?i)^ ?(?:€|(?:eur|usd|km|kg|units|pm|am|utc)\\b)"),
    ]
    generator_one_hot = [span.generator == i for i in range(len(CANDIDATE_GENERATORS))]
    return array(
        *(
            feature.cast("double")
            for feature in (*shape_features, *context_features, *generator_one_hot)
        )
    )
