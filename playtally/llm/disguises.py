"""Transducers that deobfuscate addresses and numbers while tracking offsets in the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from urllib.parse import unquote

# ASCII lookalikes that Unicode normalization does not map to ASCII: Cyrillic and Greek letters,
# East Asian full stops and the minus sign.
HOMOGLYPHS = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһԁԛԝӏ": "aeopcyxsijhdqwl",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυχ": "aikvopux",
    "。｡−": "..-",
}
# Soft hyphens, zero-width characters and direction marks, followed by underlines, strokes, keycaps
# and variation selectors, which only modify the preceding character.
INVISIBLE_CHARS_PATTERN = r"[­᠎​-‏‪-‮⁠-⁤﻿" r"̲-̸⃣︀-️]+"
# Words for the digits 0-9 in English, German, French and Spanish, and larger numbers in English.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = {
    **{
        word: str(digit)
        for words in DIGIT_WORDS
        for digit, word in enumerate(words.split())
    },
    **{word: str(number) for number, word in enumerate(TEENS, 10)},
    **{word: f"{digit}0" for digit, word in enumerate(TENS, 2)},
    "oh": "0",
    "hundred": "00",
}
REPEAT_WORDS = {"double": 2, "triple": 3}
SIGN_WORDS = {"dash": "-", "hyphen": "-", "point": "."}

_NUMERIC_CONTEXT = re.compile(
    r"(\w\.|\+ ?|plus )#|#\.\w|[0-9)][ -]?#[ -]?[0-9(]", re.IGNORECASE
)
_MAILBOX_END = re.compile(r"(\w[._+]\w+|[a-z][0-9]+[a-z]*)\Z", re.IGNORECASE)


def _alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of `words`, grouped so each first letter is tested only once."""
    by_initial = groupby(sorted(words), key=lambda word: word[0])
    branches = (
        f"{first}(?:{'|'.join(word[1:] for word in group)})"
        for first, group in by_initial
    )
    return f"(?:{'|'.join(branches)})"


def _delimited_word_pattern(word: str) -> str:
    """Build a regex matching `word` in brackets (with adjacent spaces) or between underscores."""
    return rf" {{0,2}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,2}}|_(?:{word})_"


@dataclass
class Alignment:
    """Offset mapping for the spans whose length changed during one rewrite."""

    starts: list[int] = field(default_factory=list)
    # (output end, source start, source end) for each output offset in `starts`.
    stretches: list[tuple[int, int, int]] = field(default_factory=list)

    def _origin(self, offset: int) -> tuple[int, int]:
        index = bisect_right(self.starts, offset)
        end, source_start, source_end = (
            self.stretches[index - 1] if index else (0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces each match of `pattern` with `output(match)`.

    The regex search is skipped for text that does not contain the substring `cue`.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    cue: str = ""

    def rewrite(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with `text`."""
        alignment, shift = Alignment(), 0

        def replace(match: re.Match) -> str:
            nonlocal shift
            replacement, (start, end) = self.output(match), match.span()
            if len(replacement) != end - start:
                alignment.starts.append(start + shift)
                shift += len(replacement) - (end - start)
                alignment.stretches.append((end + shift, start, end))
            return replacement

        return self.pattern.sub(replace, text) if self.cue in text else text, alignment


def _build_ascii_map() -> dict[int, str]:
    """Build a translation table from full-width, styled and non-Latin characters to ASCII."""
    ascii_map = {}
    for code in range(0x80, 0x20000):
        category = unicodedata.category(chr(code))
        normalized = unicodedata.normalize("NFKC", chr(code))
        if category == "Nd":
            ascii_map[code] = str(unicodedata.digit(chr(code)))
        elif category == "Pd":
            ascii_map[code] = "-"
        elif len(normalized) == 1 and normalized.isascii():
            ascii_map[code] = normalized
    for homoglyphs, normalized in HOMOGLYPHS.items():
        ascii_map.update(zip(map(ord, homoglyphs), normalized, strict=True))
    return ascii_map


def _replace_at_word(match: re.Match) -> str:
    """Replace an obfuscated "at" with "@".

    A plain "at" before a plain host name is usually prose, so it is kept unless it is uppercase or
    follows what looks like the local part of an email address.
    """
    prefix = match.string[max(0, match.start() - 64) : match.start()]
    is_prose = (
        match["plain_dot"]
        and not match[0].isupper()
        and not _MAILBOX_END.search(prefix)
    )
    return match[0] if is_prose else "@"


def _number_words_to_digits(words: Sequence[str]) -> str:
    """Convert number words to digits, e.g. "ninety two" to 92 and "double five" to 55."""
    digits, repeats, fillable_zeros = [], 1, 0
    for word in words:
        if word in REPEAT_WORDS:
            repeats, fillable_zeros = REPEAT_WORDS[word], 0
            continue
        value = NUMBER_WORDS[word]
        if len(value) <= fillable_zeros and not value.startswith("0"):
            del digits[-len(value) :]
        digits += value * repeats
        repeats = 1
        fillable_zeros = 2 if word == "hundred" else int(word in TENS)
    return "".join(digits)


def _replace_number_words(match: re.Match) -> str:
    """Replace a sequence of number words with digits.

    A single number word is usually prose, so it is only replaced in a numeric context.
    """
    words, (start, end) = re.split("[, -]+", match[0].lower()), match.span()
    context = f"{match.string[max(0, start - 5) : start]}#{match.string[end : end + 2]}"
    return (
        _number_words_to_digits(words)
        if len(words) > 1 or _NUMERIC_CONTEXT.search(context)
        else match[0]
    )


def _replace_sign_word(match: re.Match) -> str:
    """Replace a word like "dash" with its symbol between two numbers; elsewhere it is prose."""
    prefix = match.string[max(0, match.start() - 16) : match.start()].lower()
    previous_word = re.split("[^a-zéü]", prefix)[-1]
    follows_number = previous_word in NUMBER_WORDS or prefix.endswith(
        tuple("0123456789)")
    )
    return SIGN_WORDS[match[0].strip().lower()] if follows_number else match[0]


def _collapse_spaced_chars(match: re.Match) -> str:
    """Join space-separated characters only if they could form an email address."""
    return match[0].replace(" ", "") if "@" in match[0] else match[0]


def standard_transducers() -> list[Transducer]:
    """Build the default deobfuscation pipeline.

    It handles escapes, invisible characters, homoglyphs, spacing, "at", "dot", and spelled-out
    numbers and signs.
    """
    ascii_map = _build_ascii_map()
    at = _delimited_word_pattern("at|ät|arobase|arroba|@") + "| (?:arobase|arroba|@) "
    dot = (
        _delimited_word_pattern(r"dot|punkt|point|punto|\.")
        + r"| (?:dot|punkt|punto|\.) "
    )
    host_lookahead = rf"(?!the |a )(?=[\w-]{{1,63}}(?:{dot}|(?P<plain_dot>\.))\w)"
    number = f"(?:{_alternation_pattern(REPEAT_WORDS)}[ -])?{_alternation_pattern(NUMBER_WORDS)}"
    initials = "".join(sorted({word[0] for word in (*REPEAT_WORDS, *NUMBER_WORDS)}))
    rules = (
        (
            r"&(?:#[0-9]{1,7}|#[xX]\w{1,6}|\w{2,8});",
            lambda match: html.unescape(match[0]),
        ),
        (r"%[2-7][0-9A-Fa-f]", lambda match: unquote(match[0])),
        (INVISIBLE_CHARS_PATTERN, lambda match: ""),
        (r"[^\x00-\x7f\xc0-\xff]+", lambda match: match[0].translate(ascii_map)),
        (r"\b\w(?: [\w@.+-]){6,}\b", _collapse_spaced_chars, " @ "),
        (rf"(?i)(?=[ \[({{<_])(?:{at}| at {host_lookahead})", _replace_at_word),
        (rf"(?i)(?=[ \[({{<_])(?:{dot})", lambda match: "."),
        (
            rf"(?i) {_alternation_pattern(SIGN_WORDS)} (?=[0-9]|{number}\b)",
            _replace_sign_word,
        ),
        (
            rf"(?i)\b(?=[{initials}]){number}(?:(?:,? |-){number})*\b",
            _replace_number_words,
        ),
        (r"(?i)(?:plus|\+) (?=[0-9])", lambda match: "+"),
    )
    return [
        Transducer(re.compile(pattern, re.ASCII), *rest) for pattern, *rest in rules
    ]


def normalise(
    text: str, transducers: Sequence[Transducer]
) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Apply `transducers` in order; return the result and a function mapping its spans to `text`."""
    alignments = []
    for transducer in transducers:
        text, alignment = transducer.rewrite(text)
        alignments.append(alignment)

    def source_span(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        return start, end

    return text, source_span
