"""Detect PII, including obfuscated PII, and report its exact offsets in the original text.

The detectors first run on the raw text. A chain of transducers then normalizes escapes, homoglyphs,
spaced-out email addresses, spelled-out digits and "at"/"dot" obfuscation, each recording its edits.
The detectors run again on the normalized text, and the edits are used to map each new match back to
its original offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html import unescape
from operator import itemgetter
from string import ascii_letters, digits
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import iter_texts

PII_KINDS = ("email", "ip", "card", "phone")

_SINGLE_WORD_PATTERN = re.compile(r" [^\W\d]+")


class Span(NamedTuple):
    """A PII match at ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of the PII in ``text``, sorted by start and kind, without a shuffle.

    Each span has a ``kind`` from ``PII_KINDS``, ``start``, ``end`` (code points, exclusive) and
    ``disguised``. Plain spans of the same kind never overlap. An obfuscated span may overlap them, but
    is never contained in one. It also never extends one by just the next word, since "un" or "one"
    after a complete number is ordinary prose.

    Null or empty text has no spans, and long texts are scanned in full in linear time. Rows are
    processed independently and keep their columns, except that an existing ``spans`` column is
    replaced. Empty input returns an empty result.
    """
    span_fields = {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "disguised": "bool",
    }

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(iter_pii_spans(texts)), pa.list_(pa.struct(span_fields)))

    return docs.withColumn("spans", detect_spans("text"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text and other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = pa.array(
            list(map(_redact_spans, iter_texts(texts), iter_pii_spans(texts))),
            pa.string(),
        )
        return pc.if_else(texts.is_valid(), redacted, None)

    return docs.withColumn("text", redact_texts("text"))


def iter_pii_spans(texts: pa.Array) -> Iterator[list[Span]]:
    """Iterate over each text's spans. A fast prefilter skips the transducers where they would be no-ops."""
    obfuscation_hints = pc.match_substring_regex(
        texts, _OBFUSCATION_HINT_PATTERN
    ).to_pylist()
    return map(find_spans, iter_texts(texts), obfuscation_hints)


def find_spans(text: str, may_be_obfuscated: bool = True) -> list[Span]:
    spans = list(_detect_plain_pii(text))
    normalized, edit_history = text, []
    for transducer in _TRANSDUCERS if may_be_obfuscated else ():
        normalized, edits = transducer.apply(normalized)
        if edits:
            edit_history.append(edits)
    if edit_history:
        plain_spans = sorted(spans)
        for kind, start, end, _ in _detect_plain_pii(normalized):
            for edits in reversed(edit_history):
                start = _source_span(start, edits)[0]
                end = _source_span(end - 1, edits)[1]
            prev_idx = (
                bisect_right(plain_spans, (kind, start), key=itemgetter(0, 1)) - 1
            )
            prev_end = (
                plain_spans[prev_idx].end
                if prev_idx >= 0 and plain_spans[prev_idx].kind == kind
                else 0
            )
            if prev_end <= start or (
                prev_end < end
                and not _SINGLE_WORD_PATTERN.fullmatch(text, prev_end, end)
            ):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind only prevents the search from restarting at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    number = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return (
        12 <= len(number) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)


def _detect_plain_pii(text: str) -> Iterator[Span]:
    """Yield spans of unobfuscated PII. Email matching starts from the @ to keep the search linear."""
    last_email_end = search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        search_start = max(search_start, last_email_end)
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)
        search_start = domain.start()
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


class Edit(NamedTuple):
    """A transducer edit in which ``output[start:end]`` replaces ``source[source_start:source_end]``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites the matches of a pattern and tracks the alignment between input and output."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def _source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Map an output position to the range of input characters that produced it."""
    if idx := bisect_right(edits, position, key=itemgetter(0)):
        edit = edits[idx - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


# HTML character references, and percent-encoded "@", "." and "+".
_ESCAPE_PATTERN = (
    r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});|&(?:commat|period|plus);|%(?:40|2[BbEe])"
)

# Any character other than ASCII and accented Latin letters may be a homoglyph or invisible.
_UNUSUAL_CHAR_PATTERN = r"[^\x00-\x7FÀ-ɏ]"

# Cyrillic and Greek letters, dashes and periods that resemble ASCII but that NFKC does not map to it.
_HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικορυν", "aikopuv")),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    **dict(zip("‐‑‒–−。", "-----.")),
}

# Letters that resemble digits.
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    word: digit for words in _DIGIT_WORDS for word, digit in zip(words.split(), digits)
}
_WORD_TO_DIGIT["oh"] = "0"
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}
_DIGIT_WORD_PATTERN = f"(?:double |triple )?(?:{'|'.join(_WORD_TO_DIGIT)})"
_NUMBER_BEFORE = re.compile(
    rf"(?:[0-9]|\b(?:{_DIGIT_WORD_PATTERN}|dot|plus))\W{{0,4}}\Z", re.IGNORECASE
)
_NUMBER_AFTER = re.compile(
    rf"\W{{0,4}}(?:[0-9]|(?:{_DIGIT_WORD_PATTERN}|dot)\b)", re.IGNORECASE
)

# Symbol names in the same languages. Non-English names are only recognized inside brackets.
_WORD_TO_SYMBOL = {
    **dict.fromkeys(("at", "ät", "arobase", "arroba"), "@"),
    **dict.fromkeys(("dot", "punkt", "point", "punto"), "."),
    "plus": "+",
}
_BRACKETED_SYMBOL_PATTERN = (
    rf" {{0,3}}[\[({{<] ?(?P<sign>{'|'.join(_WORD_TO_SYMBOL)}|@|\.) ?[\])}}>] {{0,3}}"
)
_OBFUSCATED_DOMAIN = re.compile(
    rf"(?!(?:the|a|this|that) )[a-z0-9.-]{{1,253}}(?:[ _-]dot[ _-]|{_BRACKETED_SYMBOL_PATTERN})[a-z]",
    re.IGNORECASE,
)
_LOCAL_PART_BEFORE = re.compile(
    r"(?:[A-Za-z][._+]?[0-9]+|[A-Za-z0-9][._+][A-Za-z0-9]+)\Z"
)


def _decode_escape(match: re.Match) -> str:
    return unescape(unquote(match[0]))


def _remove_email_spaces(match: re.Match) -> str:
    return match[0].replace(" ", "") if " @ " in match[0] else match[0]


def _normalize_number(match: re.Match) -> str:
    return match[0] if match[0].isalpha() else match[0].translate(_LETTER_TO_DIGIT)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _normalize_digit_word(match: re.Match) -> str:
    """Convert a spelled-out digit only next to another part of a number, as it may be an ordinary word."""
    text = match.string
    start = match.start()
    end = match.end("name")
    in_number = _NUMBER_AFTER.match(text, end) or _NUMBER_BEFORE.search(
        text, max(0, start - 12), start
    )
    multiplier, _, word = match["name"].lower().rpartition(" ")
    is_known = word in _WORD_TO_DIGIT and multiplier in _REPEAT_COUNTS
    return (
        _WORD_TO_DIGIT[word] * _REPEAT_COUNTS[multiplier]
        if in_number and is_known
        else match[0]
    )


def _normalize_symbol(match: re.Match) -> str:
    """Convert an obfuscated symbol to "@", "." or "+".

    A bare "at" is treated as prose unless it precedes an obfuscated domain or follows a word that
    looks like an email local part.
    """
    symbol = match[match.lastgroup]
    text = match.string
    start = match.start()
    if match["bare"] in ("at", "At", "aT") and not (
        _OBFUSCATED_DOMAIN.match(text, match.end())
        or _LOCAL_PART_BEFORE.search(text, max(0, start - 64), start)
    ):
        return match[0]
    return _WORD_TO_SYMBOL.get(symbol.lower(), symbol)


_TRANSDUCERS = (
    Transducer(re.compile(_ESCAPE_PATTERN), _decode_escape),
    Transducer(re.compile(_UNUSUAL_CHAR_PATTERN), _normalize_character),
    Transducer(
        re.compile(r"\b\w(?: [\w.+@-](?!\w)){6,}", re.ASCII), _remove_email_spaces
    ),
    Transducer(re.compile(r"\b[0-9OoIl]{2,19}\b"), _normalize_number),
    Transducer(
        re.compile(
            rf"\b(?P<name>{_DIGIT_WORD_PATTERN})\b(?:(?:,? |-)(?=(?:{_DIGIT_WORD_PATTERN})\b))?",
            re.IGNORECASE,
        ),
        _normalize_digit_word,
    ),
    Transducer(
        re.compile(
            rf"{_BRACKETED_SYMBOL_PATTERN}|[ _-](?P<bare>at|@|dot)[ _-]|(?P<plus>\bplus|\+) (?=[0-9])",
            re.IGNORECASE,
        ),
        _normalize_symbol,
    ),
)

# Prefilter matching every text a transducer would change, with few false positives. Runs on Arrow's RE2.
_OBFUSCATION_HINT_PATTERN = "|".join(
    (
        _ESCAPE_PATTERN,
        _UNUSUAL_CHAR_PATTERN,
        r"[0-9][OoIl]|[OoIl][0-9]",
        rf"(?i:(?:[0-9]|{_DIGIT_WORD_PATTERN}|dot|plus)\W{{1,4}}(?:{_DIGIT_WORD_PATTERN})\b)",
        rf"(?i:\b(?:{_DIGIT_WORD_PATTERN})\W{{1,4}}(?:[0-9]|dot))",
        rf"(?i:{_BRACKETED_SYMBOL_PATTERN}|[ _-](?:@|dot)[ _-]|(?:plus|\+) [0-9])",
        r"[ _-]AT[ _-]|(?i:(?:[0-9]|[._+][a-z0-9]+)[ _-]at[ _-])",
    )
)
