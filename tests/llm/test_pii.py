"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.disguises import standard_transducers
from playtally.llm.pii import find_personal_data, find_spans, redact_personal_data
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, read_documents
from tests.support import assert_rows

TRANSDUCERS = standard_transducers()
FRAGMENTS = [
    *"ab@.-+ (0 9\n",
    "a@b.c",
    "255.",
    "256.",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+12345",
]
IDENTIFIERS = {
    "email": "ann.lee@example.org",
    "ip": "192.0.2.17",
    "card": "4111-1111-1111-1111",
    "phone": "+1(555)010-4477",
}


def encoded_variants(character):
    """Return the character and its full-width, HTML-escaped and percent-encoded forms."""
    code = ord(character)
    return [character, chr(code + 0xFEE0), f"&#{code};", f"&#x{code:x};", f"%{code:X}"]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) << index % 2) for index, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map("".join)
)
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_spans(text, TRANSDUCERS)
    assert [span[:3] for span in spans if not span[3]] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "ann.lee [at] example [dot] org"),
        ("email", "ann(AT)mail(DOT)example(DOT)org"),
        ("email", "ann at example dot org"),
        ("email", "ann AT example.org"),
        ("email", "ann.55 at mail4.example.org"),
        ("email", "ann @ example . org"),
        ("email", "ann_at_example_dot_org"),
        ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "аnn@еxаmplе.org"),
        ("email", "an\u200bn@\u200dexample.org"),
        ("email", "&#97;nn&#x40;example&period;or&#103;"),
        ("email", "ann%40example%2Eorg"),
        ("email", "a n n @ e x a m p l e . o r g"),
        ("email", "ann arroba example punto org"),
        ("email", "ann (ät) example (punkt) org"),
        ("email", "ann [arobase] example [point] org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one ninety-eight point fifty one point one hundred point seventeen"),
        (
            "ip",
            "two hundred three dot zero dot one thirteen dot two hundred fifty five",
        ),
        ("card", "forty-one eleven triple one one double one eleven 1111"),
        ("card", "4111 dash 1111 dash 1111 dash 1111"),
        ("card", "vier eins eins eins 1111 uno uno uno uno un un un un"),
        ("phone", "plus one triple five oh one oh double four double seven"),
        ("phone", "+1 5️⃣5️⃣5 0̶10 4477"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "𝟒𝟏𝟏𝟏–1111\u00a01111 1111"),
        ("phone", "plus one five five five zero one zero four four seven seven"),
        ("phone", "+one (555) 010-4477"),
        ("phone", "＋1 555 010 4477"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, written):
    text = f"🎵 so\u200b\u200b one two [dot] is {written}, and {written}\u200b!"
    actual = [
        (span[0], text[span[1] : span[2]], span[3])
        for span in find_spans(text, TRANSDUCERS)
    ]
    assert actual == [(kind, written, True)] * 2


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from(list(IDENTIFIERS.items())))
def test_mixed_character_obfuscations_map_to_source_offsets(data, identifier):
    kind, plain = identifier
    separator = data.draw(st.sampled_from(["", "\u200b"]))
    obfuscated = separator.join(
        data.draw(st.sampled_from(encoded_variants(character))) for character in plain
    )
    text = f"&eacute;🎵 twenty one; {obfuscated}; &lt;"
    spans = {
        (span[0], text[span[1] : span[2]]) for span in find_spans(text, TRANSDUCERS)
    }
    assert (kind, obfuscated) in spans


def test_reports_plain_span_nested_in_obfuscated_span():
    assert find_spans("ann dot lee@example.org", TRANSDUCERS) == [
        ("email", 0, 23, True),
        ("email", 8, 23, False),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Have a look at example.org, or meet me at noon.",
        "One or two people bought 5 @ 9.99 at nine.",
        "They worked at the dot com firm.",
        "Привет, это обычный текст.",
        "Look at this point in the second half, at some point later.",
        "Oh, a double espresso is twenty-five percent off &amp; 50%25 larger.",
        "Un, deux, trois! Eins, zwei, drei. The grades are a b c d e f g.",
        "twenty " * 50_000 + "a " * 100_000 + " @ " + "&#" * 100_000,
        "x" * 300_000 + "@ " + "1" * 300_000 + " " * 300_000,
    ],
    ids=range(9),
)
def test_no_false_positives_in_clean_text(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_redaction_handles_edge_cases_and_overlapping_spans(spark):
    pii_row = (
        40,
        "To 192.0.2.1@example.org or ann [at] example [dot] org, +1 555 010 4477.",
    )
    corpus_df = documents(spark, [*EDGE_CASE_DOCUMENTS, pii_row])
    redacted_df = redact_personal_data(corpus_df)
    assert redacted_df.columns == corpus_df.columns
    expected = [*EDGE_CASE_DOCUMENTS, (40, "To [EMAIL] or [EMAIL], [PHONE].")]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    span_counts_df = find_personal_data(corpus_df).selectExpr(
        "doc_id", "size(personal_data)"
    )
    assert_rows(
        span_counts_df, [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS), (40, 4)]
    )


def test_empty_corpus(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_matches_reference_regexes(spark, typical):
    expected = []
    for doc_id, text in read_documents(typical):
        spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_rows(queries.personal_data_spans(spark, typical), expected)
