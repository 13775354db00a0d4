"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on both the original text and a normalised version, in which the `disguises`
transducers undo obfuscation (homoglyphs, spelled-out digits, "at" and "dot"). Spans in the
normalised text are mapped back to source offsets and added unless a span of the same kind in the
original text already contains them.

Within a pass, matches of each kind are leftmost and non-overlapping; a match that fails validation
is dropped without trying a shorter one. Spans are 0-based, end-exclusive code point offsets. Null
or empty text has no spans. See `documents` for other edge cases.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from playtally.llm.disguises import Transducer, normalise, standard_transducers
from playtally.llm.documents import elementwise_udf, valid_utf8_text

Span = tuple[int, int]

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match only from the start of a run of digits to keep the search linear.
DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
DIGIT_GROUPS = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}\Z")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _find_emails(text: str) -> Iterator[Span]:
    # Scanning backwards from each domain takes linear time, even within a very long word.
    prev_end = prev_domain_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        min_start = max(prev_end, prev_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in DOTTED_QUAD.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in DIGIT_GROUPS.finditer(text):
        if len(match[0]) >= 13 and 13 <= len(digits := _extract_digits(match)) <= 19:
            luhn_doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
            if (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0:
                yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in PLUS_NUMBER.finditer(text)
        if 9 <= len(_extract_digits(match)) <= 15
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def find_spans(
    text: str, transducers: Sequence[Transducer]
) -> list[tuple[str, int, int, bool]]:
    """Return `(kind, start, end, disguised)` tuples in `DETECTORS` order, then by start offset."""
    normalised, to_source_span = normalise(text, transducers)
    results = []
    for kind, detect in DETECTORS.items():
        plain_spans = list(detect(text))
        spans = [(kind, start, end, False) for start, end in plain_spans]
        for span in detect(normalised) if normalised != text else ():
            # Require a TLD to avoid false positives on prices and times, such as "5 @ 9.99".
            if kind == "email" and not TOP_LEVEL_DOMAIN.search(normalised, *span):
                continue
            start, end = to_source_span(*span)
            insert_idx = bisect_left(plain_spans, (start + 1,))
            if not insert_idx or plain_spans[insert_idx - 1][1] < end:
                spans.append((kind, start, end, True))
        results += sorted(spans)
    return results


def find_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add `personal_data`, an array of PII spans with `kind`, `start`, `end` and `disguised`."""
    transducers = standard_transducers() if transducers is None else transducers
    find_spans_udf = elementwise_udf(
        SPANS_TYPE, lambda text: find_spans(text, transducers)
    )
    return documents.withColumn("personal_data", find_spans_udf(valid_utf8_text()))


def redact_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving nulls.

    Overlapping spans are merged and labelled with the kind of the earliest span (longest on ties).
    """
    transducers = standard_transducers() if transducers is None else transducers

    def redact(text: str) -> str:
        parts, cursor = [], 0
        spans = sorted(
            find_spans(text, transducers), key=lambda span: (span[1], -span[2])
        )
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    redacted = elementwise_udf(pa.string(), redact)(valid_utf8_text())
    return documents.withColumn("text", when(col("text").isNotNull(), redacted))
