"""PII detection in text, using only native column expressions and no shuffle.

For each PII type, a regex finds candidate spans, a validator filters them, and nearby context words raise or
lower their score. The patterns use possessive quantifiers and avoid restarting inside a run that has already failed
to match, so they run in linear time and cannot overflow the stack on long runs of digits or letters.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
# Context words that suggest a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CUMSUM_BLOCK_SIZE = 256


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` or its lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, index)`` over the digits, indexed from 0 at the left."""
    terms = F.transform(
        F.split(digits, ""),
        lambda digit, index: term_fn(F.ascii(digit) - ord("0"), index),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.length(_extract_digits(match)).between(14, 19) & (
        _digit_sum(F.reverse(_extract_digits(match)), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.position(character, F.lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Check the ABA routing checksum: the digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    return (
        _digit_sum(match, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    """Check that every IPv4 octet is at most 255."""
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 10 to 15 digits."""
    return F.length(_extract_digits(match)).between(10, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject US SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one PII type.

    Attributes:
        kind: The label assigned to detected spans.
        pattern: A Java regex. Must not match the empty string.
        is_valid: Validates a match; ``None`` if the pattern alone is sufficient.
        score: The base score of a valid match, before context adjustments.
        cues: Context words that raise the score when they appear near a match.
        needs: A cheap prefilter regex. Must match every text that ``pattern`` matches; other texts are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None
    score: float
    cues: tuple[str, ...]
    needs: str = ""


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)
# Countries whose IBANs end in a full group of four, by length. Only the length separates them from a following uppercase word.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_BODIES = (
    *(
        f"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ),
    "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# High-confidence types, reported regardless of context.
EMAIL = PiiDetector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    None,
    0.9,
    ("contact", "correo", "courriel", "email", "mail"),
    needs="@",
)
IP = PiiDetector(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    is_ip_address,
    0.8,
    ("client", "host", "ip", "login"),
)
CARD = PiiDetector(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    is_card_number,
    0.85,
    ("card", "carte", "credit", "karte", "tarjeta", "visa"),
)
PHONE = PiiDetector(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.8, _PHONE_CONTEXT_WORDS
)
IBAN = PiiDetector(
    "iban",
    "[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:"
    + "|".join(_IBAN_BODIES)
    + ")(?![A-Za-z0-9])",
    is_iban,
    0.85,
    ("account", "bank", "compte", "cuenta", "iban", "konto"),
)
# Types that resemble many other numbers, reported only near a context word.
SOCIAL_SECURITY = PiiDetector(
    "ssn",
    r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    is_social_security_number,
    0.35,
    ("social security", "ssn", "taxpayer"),
)
ROUTING = PiiDetector(
    "routing",
    r"[0-9](?<!\w{2})[0-9]{8}(?!\w)",
    is_routing_number,
    0.25,
    ("aba", "bank", "routing"),
)
LOCAL_PHONE = PiiDetector(
    "local_phone",
    r"(?=[(0-9])(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    None,
    0.3,
    _PHONE_CONTEXT_WORDS,
)
DETECTORS = (EMAIL, IP, CARD, PHONE, IBAN, SOCIAL_SECURITY, ROUTING, LOCAL_PHONE)


def detect_pii(
    docs_df: DataFrame,
    *,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match scoring at least ``min_score``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each detector takes its leftmost
    non-overlapping matches; a match that fails validation is dropped without retrying its substrings. Spans of
    different types may overlap. Spans are sorted by start, then by detector order. The context window extends
    ``CONTEXT_CHARS`` to either side, stopping at an adjacent match of the same pattern.

    Each row is scanned in full and independently, so duplicate rows get identical results and nulls in other columns
    have no effect. Null or empty text yields no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    candidates = F.flatten(
        F.array(
            *(
                _detect_spans(text, detector, index)
                for index, detector in enumerate(detectors)
            )
        )
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        F.sort_array(accepted),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return docs_df.withColumn("spans", spans)


def _cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in blocks because each append copies the array."""

    def scan(items: Column, start: Column) -> Column:
        """Return ``start`` followed by the running total after each item."""
        initial = F.array(start).cast("array<int>")
        return F.aggregate(
            items,
            initial,
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_CUMSUM_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _CUMSUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    scan(block, offset), 2, _CUMSUM_BLOCK_SIZE
                ),
            )
        )

    return _evaluate_once(_evaluate_once(values, split_into_blocks), scan_blocks)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if ``context`` contains any of ``words`` as a whole word (case-insensitive), else 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")


def _detect_spans(text: Column, detector: PiiDetector, detector_index: int) -> Column:
    """Return one detector's valid spans, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            has_positive = _contains_any_word(context, detector.cues)
            has_negative = _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
            score = F.least(
                F.round(
                    detector.score
                    + CONTEXT_BONUS * has_positive
                    - CONTEXT_PENALTY * has_negative,
                    6,
                ),
                F.lit(1.0),
            )
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(detector_index).alias("order"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                score.alias("score"),
            )
            return (
                F.when(detector.is_valid(matches[i]), span)
                if detector.is_valid
                else span
            )

        ends = _cumulative_sums(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.array_compact(F.transform(ends, build_span))

    def matches_to_spans(matches: Column) -> Column:
        spans = _evaluate_once(
            F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    spans = _evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), matches_to_spans
    )
    return (
        F.when(text.rlike(detector.needs), spans).otherwise(F.array())
        if detector.needs
        else spans
    )
