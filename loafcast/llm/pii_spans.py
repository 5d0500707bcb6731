"""PII span detection in a single text, and feature extraction for the span classifier."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every span contains a match and no span crosses a line break, so lines without a match can be skipped.
TRIGGER_PATTERN = r"[0-9@]|[\[(](?:at|AT)[\])]"

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]++(?:[ -][0-9]++)*"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# These patterns favour recall: they also match dates, prices, versions and order numbers, and may overlap.
_AT = r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?)"
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,8}}"
        ),
    ),
    (
        "ip",
        re.compile(
            rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
    ),
    ("card", re.compile(r"[0-9](?<![0-9]{2})(?:[ ./_-]{0,2}[0-9]){12,18}(?![0-9])")),
    ("card", re.compile(r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ ./_-]?[0-9]{4}){3}(?![0-9])")),
    ("phone", re.compile(r"[+(0-9](?<![\w+].)(?:[ ()./+-]{0,3}[0-9]){6,15}(?![0-9])")),
)

# Keywords that often appear near each kind of PII, and near false positives ("other").
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "login"),
    "card": ("card", "visa", "mastercard", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "other": (
        "order",
        "isbn",
        "version",
        "invoice",
        "total",
        "date",
        "serial",
        "ref",
        "build",
        "page",
    ),
}
_CONTEXT_LENGTH = 32


class Span(NamedTuple):
    """A half-open range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping those that fail validation.

    An IP address needs four octets of at most 255, a card number 13 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 9 to 15 digits. Runs in time linear in the text length.
    """
    validators = {
        "ip": _is_ipv4_address,
        "card": _is_card_number,
        "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    }
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in pattern.finditer(text)
        if validators[kind](match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the distinct spans matched by any candidate pattern. Spans may overlap."""
    return sorted(
        {
            Span(kind, *match.span())
            for kind, pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate span's feature vector from its kind, format, and surrounding characters and words."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_LENGTH, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_LENGTH]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    tokens = re.findall(r"\w+", value)
    context_words = [
        set(re.findall(r"\w+", context.lower()))
        for context in (left_context, right_context)
    ]
    features = [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            sum(map(str.isalpha, value)),
            len(tokens),
            len(tokens[-1]) * tokens[-1].isalpha(),
        ),
        *(
            sum(group_lengths),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(value.count(separator) for separator in " .-/:([@"),
        *(
            "+" in value[:2],
            value[0] == "0",
            "::" in value,
            len(re.findall(_DOT, value)),
        ),
        *(
            _is_card_number(value),
            _is_ipv4_address(value),
            bool(re.search(r"\b(?:19|20)[0-9]{2}\b", value)),
        ),
        *(
            _character_kind(left_context[-1:]),
            _character_kind(right_context[:1]),
            _character_kind(right_context[1:2]),
        ),
        *(
            not words.isdisjoint(keywords)
            for words in context_words
            for keywords in (CONTEXT_KEYWORDS[span.kind], CONTEXT_KEYWORDS["other"])
        ),
    ]
    return [float(feature) for feature in features]


def luhn_sum(number: str) -> int:
    """Return the Luhn checksum of a digit string, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(number))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, as matching the mailbox first is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card_number(value: str) -> bool:
    number = _extract_digits(value)
    return 13 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _character_kind(character: str) -> int:
    """Return 0 for empty or whitespace, 1 for sentence punctuation, 2 for other symbols, 3 for letters, 4 for digits."""
    if character.isalnum():
        return 3 + character.isdigit()
    return 0 if not character.strip() else 1 + (character not in ".,;:!?()\"'")
