"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and cue words such as
"account". At each anchor, a small parser expands to the candidate's boundaries and validates it, so
ordinary prose is scanned only once regardless of the number of PII kinds.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.llm import spans
from playmart.llm.blocks import map_blocks
from playmart.llm.texts import Texts

REDACTION_MARKER = "[PERSONAL]"

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX = frozenset(string.hexdigits)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]+)+"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_COLON_GROUPS = re.compile(r"(?::+\w+)+(?:(?:\.[0-9]+){3})?|:+")
_URL_CREDENTIALS = re.compile(r"[^\s/@:]{1,128}(?::[^\s/@]{0,128})?(?=@[A-Za-z0-9\[])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}\Z")
_LABEL = r"(?i:\.? ?(?:number|no\.?|id|is|#))?[ :=#]{1,3}"
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")


class Span(NamedTuple):
    """A PII match, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's bounds and the end of its previous match (``floor``). It
# returns the candidate's bounds and whether it is valid. Invalid candidates are not rescanned.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]


def _find_left_boundary(
    text: str, pos: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_card_number(value: str) -> bool:
    digits = _digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Scoped names in source code, such as "add::face", parse as addresses too.
    return len(value) >= 7 and bool(_digits(value))


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_digits(value)) <= max_digits


def _is_ssn(value: str) -> bool:
    area = int(value[:3])
    group = int(value[3:-4].strip(" -"))
    serial = int(value[-4:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_anchor_parser(pattern: re.Pattern, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that start at their anchor."""

    def parse(text: str, start: int, _end: int, _floor: int) -> ParseResult:
        match = pattern.match(text, start)
        return match and (start, match.end(), is_valid(match[0]))

    return parse


def _make_cue_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that follow a cue word, as in "account no. 12345678"."""
    labelled_pattern = re.compile(rf"{_LABEL}({pattern})\b")

    def parse(text: str, start: int, end: int, _floor: int) -> ParseResult:
        match = (
            None
            if text[start - 1 : start].isalpha()
            else labelled_pattern.match(text, end)
        )
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _make_email_parser(domain_pattern: re.Pattern) -> Parser:
    """Build a parser that matches a local part before the anchor and a domain after it."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        # Match the domain first: a local part can contain other anchors, and each would rescan it.
        match = domain_pattern.match(text, end)
        span_start = (
            _find_left_boundary(text, start, floor, _LOCAL_PART_CHARS)
            if match
            else start
        )
        return (span_start, match.end(), True) if span_start < start else None

    return parse


def _parse_ipv6(text: str, start: int, _end: int, floor: int) -> ParseResult:
    left = _find_left_boundary(text, start, floor, _HEX)
    right = _COLON_GROUPS.match(text, start).end()
    return (
        left,
        right,
        not text[left - 1 : left].isalnum() and _is_ipv6(text[left:right]),
    )


def _parse_url_credentials(
    text: str, _start: int, end: int, _floor: int
) -> ParseResult:
    match = _URL_CREDENTIALS.match(text, end)
    return match and (end, match.end(), True)


def _parse_iban(text: str, start: int, _end: int, _floor: int) -> ParseResult:
    """Parse an IBAN anchored at its check digits, dropping trailing words that look like groups."""
    match = _IBAN.match(text, start - 2) if start >= 2 else None
    value = match[0] if match else ""
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4]))
            % 97
            == 1
        ):
            return start - 2, start - 2 + len(value), True
        value = value.rpartition(" ")[0]
    return None


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _ADDRESS_PREFIX.search(text, max(floor, start - 80), start)
    return match and (match.start(), end, not text[end : end + 1].isalpha())


def _case_variants(*cues: str) -> list[str]:
    return [variant for cue in cues for variant in {cue, cue.title(), cue.upper()}]


_OBFUSCATED_AT_SIGNS = _case_variants("[at]", "(at)", " [at]", " (at)", "%40")

# Maps each PII kind to its anchors and parser.
_PII_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _make_email_parser(_DOMAIN)),
    "ip": (string.digits, _make_anchor_parser(_DOTTED_NUMBERS, _is_ipv4)),
    "card": (string.digits, _make_anchor_parser(_GROUPED_DIGITS, _is_card_number)),
    "phone": ("+", _make_anchor_parser(_PHONE, _make_digit_count_validator(9, 15))),
    "spelled_email": (_OBFUSCATED_AT_SIGNS, _make_email_parser(_OBFUSCATED_DOMAIN)),
    "local_phone": (
        _case_variants("tel", "telephone", "phone", "mobile", "fax", "sms"),
        _make_cue_parser(
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    "ipv6": (":", _parse_ipv6),
    "login": (["://"], _parse_url_credentials),
    "iban": (string.digits, _parse_iban),
    "account": (
        _case_variants("account", "acct", "routing", "passport"),
        _make_cue_parser(
            r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,24}", _make_digit_count_validator(6, 20)
        ),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_cue_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_ssn),
    ),
    "street": ([f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address),
}
PII_KINDS = tuple(_PII_DETECTORS)
_PARSERS = [parser for _, parser in _PII_DETECTORS.values()]


def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and the indices of its PII kinds."""
    automaton = ahocorasick.Automaton()
    for kind_idx, (anchors, _) in enumerate(_PII_DETECTORS.values()):
        for anchor in anchors:
            _, kind_indices = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kind_indices, kind_idx)))
    automaton.make_automaton()
    return automaton


_ANCHOR_AUTOMATON = _build_anchor_automaton()


def personal_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted in ``PII_KINDS`` order and then by position."""
    floors, matches = [0] * len(PII_KINDS), []
    for last_pos, (anchor_length, kind_indices) in _ANCHOR_AUTOMATON.iter(text):
        start = last_pos + 1 - anchor_length
        for kind_idx in kind_indices:
            floor = floors[kind_idx]
            if start >= floor and (
                candidate := _PARSERS[kind_idx](text, start, last_pos + 1, floor)
            ):
                span_start, floors[kind_idx], is_valid = candidate
                if is_valid:
                    matches.append((kind_idx, span_start, floors[kind_idx]))
    return [
        Span(PII_KINDS[kind_idx], start, end)
        for kind_idx, start, end in sorted(matches)
    ]


def redaction_edits(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, replacement)`` edits that redact PII, merging overlapping spans."""
    edits = []
    for _, start, end in sorted(personal_spans(text), key=lambda span: span.start):
        if edits and start < edits[-1][1]:
            start, prev_end, _ = edits.pop()
            end = max(end, prev_end)
        edits.append((start, end, REDACTION_MARKER))
    return edits


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_spans`` (``kind``, ``start``, ``end``) and ``redacted_text`` to ``docs``.

    Spans of the same kind never overlap; spans of different kinds may. Card numbers must pass the
    Luhn check, IBANs their checksum, and IP addresses a range check. Null or empty text has no
    spans and is left unchanged.

    Duplicate rows are preserved, as are other columns unless they share a name with an output
    column. Empty input returns no rows.
    """

    def scan_block(strings: pa.Array) -> list[list[list[Span]]]:
        return [[personal_spans(text) for text in Texts(strings).strings()]]

    output_schema = "personal_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    redacted = spans.replace_spans(col("text"), col("personal_spans"), REDACTION_MARKER)
    return map_blocks(docs, ["text"], scan_block, output_schema).withColumn(
        "redacted_text", redacted
    )
