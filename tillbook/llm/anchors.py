"""Anchor-based PII detection and redaction for a single text.

A single Aho-Corasick pass finds all anchors: at-signs, URL schemes, digits and keywords such as
"IBAN". The parser for each PII kind expands the anchor to a candidate span and validates it. Each
candidate is parsed once: valid or not, the next candidate of the same kind must start after it.
There is no backtracking, so the running time is linear in the text length.
"""

import ipaddress
from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick

_ALPHANUMERIC = ascii_letters + digits
_MAILBOX = _ALPHANUMERIC + "._%+-"
_LABEL = _ALPHANUMERIC + "-"
_PHONE_CHARS = digits + " ().-"
_USER_INFO_CHARS = _ALPHANUMERIC + "-._~%!$&'()*+,;=:"
_SECRET_CHARS = _ALPHANUMERIC + "-_.+/=~!@#$%^&*"
# Characters allowed between a keyword and its value.
_SEPARATOR_CHARS = " \t:=#.\"'"

# Common obfuscations used to hide email addresses from scrapers.
_OBFUSCATED_ATS = ("[at]", "(at)", "{at}")
_OBFUSCATED_DOTS = (
    ".",
    "[dot]",
    "(dot)",
    "{dot}",
    " [dot] ",
    " (dot) ",
    " {dot} ",
    " dot ",
)
# Lowercase keywords that precede a sensitive value.
_PHONE_KEYWORDS = ("tel:", "tel.", "sms:", "phone", "phone number", "mobile", "fax")
_ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "routing number",
)
_SSN_KEYWORDS = ("ssn", "social security number")
_SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "api-key",
    "apikey",
    "_key",
)
_STREET_TYPES = (
    " street",
    " avenue",
    " road",
    " boulevard",
    " lane",
    " drive",
    " ave",
    " rd",
)
_STREET_NAME_WORDS = 3
_IBAN_LENGTHS = range(15, 35)


class Anchor(NamedTuple):
    """An anchor match in a text. `floor` is the earliest offset at which a candidate may start."""

    text: str
    start: int
    end: int
    floor: int

    def right(self, pos: int, allowed: str) -> int:
        """Scan right from `pos` over allowed characters and return the end offset."""
        while pos < len(self.text) and self.text[pos] in allowed:
            pos += 1
        return pos

    def left(self, pos: int, allowed: str) -> int:
        """Scan left from `pos` over allowed characters and return the start offset."""
        while pos > self.floor and self.text[pos - 1] in allowed:
            pos -= 1
        return pos

    def groups(
        self, pos: int, allowed: str, separators: Sequence[str], most: int | None = None
    ) -> list[int]:
        """Return the end offsets of character groups from `pos`, joined by single separators."""
        ends: list[int] = []
        while len(ends) != most and (end := self.right(pos, allowed)) > pos:
            ends.append(end)
            pos = end + next(
                (len(sep) for sep in separators if self.text.startswith(sep, end)), 0
            )
        return ends

    def digits_in(self, start: int, end: int) -> str:
        return "".join(filter(digits.__contains__, self.text[start:end]))

    def stands_alone(self, start: int, end: int) -> bool:
        return not (
            self.text[start - 1 : start].isalnum() or self.text[end : end + 1].isalnum()
        )


class Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


def _email(anchor: Anchor) -> Candidate | None:
    start = anchor.left(anchor.start, _MAILBOX)
    ends = anchor.groups(anchor.end, _LABEL, ".")
    return (
        Candidate(start, ends[-1]) if start < anchor.start and len(ends) > 1 else None
    )


def _parse_ipv4(anchor: Anchor) -> Candidate | None:
    start = anchor.left(anchor.start, digits)
    ends = anchor.groups(start, digits, ".", most=4)
    if len(ends) < 4:
        return None
    parts = [
        part.lstrip("0").zfill(3) for part in anchor.text[start : ends[-1]].split(".")
    ]
    return Candidate(
        start, ends[-1], all(len(part) == 3 and part <= "255" for part in parts)
    )


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _parse_card(anchor: Anchor) -> Candidate:
    end = anchor.groups(anchor.start, digits, " -")[-1]
    number = anchor.digits_in(anchor.start, end)
    return Candidate(
        anchor.start, end, 12 <= len(number) <= 19 and _passes_luhn(number)
    )


def _parse_phone_digits(
    anchor: Anchor, start: int, first_digit: int, fewest: int
) -> Candidate:
    end = anchor.left(anchor.right(first_digit, _PHONE_CHARS), " ().-")
    return Candidate(start, end, fewest <= len(anchor.digits_in(start, end)) <= 15)


def _parse_international_phone(anchor: Anchor) -> Candidate:
    return _parse_phone_digits(anchor, anchor.start, anchor.start + 1, fewest=9)


def _parse_local_phone(anchor: Anchor) -> Candidate:
    start = anchor.right(anchor.end, _SEPARATOR_CHARS)
    return _parse_phone_digits(anchor, start, start, fewest=7)


def _parse_obfuscated_email(anchor: Anchor) -> Candidate | None:
    mailbox_end = anchor.left(anchor.start, " ")
    start = anchor.left(mailbox_end, _MAILBOX)
    ends = anchor.groups(anchor.right(anchor.end, " "), _LABEL, _OBFUSCATED_DOTS)
    return Candidate(start, ends[-1]) if start < mailbox_end and len(ends) > 1 else None


def _parse_ipv6(anchor: Anchor) -> Candidate:
    """Accept only global and local addresses, whose full first hextet is rare in source code."""
    start = anchor.left(anchor.start, hexdigits)
    end = anchor.right(anchor.end, hexdigits + ":")
    address = anchor.text[start:end]
    try:
        is_assigned = int(ipaddress.IPv6Address(address)) >> 124 in (0x2, 0xF)
    except ValueError:
        is_assigned = False
    return Candidate(start, end, is_assigned and anchor.stands_alone(start, end))


def _parse_street_address(anchor: Anchor) -> Candidate | None:
    """Parse a house number, a few capitalised words or ordinals, and a capitalised street type."""
    text, end = anchor.text, anchor.start
    if not (text[end + 1].isupper() and anchor.stands_alone(end + 1, anchor.end)):
        return None
    for n_words in range(_STREET_NAME_WORDS + 1):
        start = anchor.left(end, _ALPHANUMERIC)
        word = text[start:end]
        if n_words and word.isdigit():
            return Candidate(start, anchor.end)
        if not word or word[0].islower() or text[start - 1 : start] != " ":
            break
        end = start - 1
    return None


def _parse_url_credentials(anchor: Anchor) -> Candidate:
    """Parse the username and password between a URL's scheme and its host."""
    end = anchor.right(anchor.end, _USER_INFO_CHARS)
    is_valid = end > anchor.end and anchor.text.startswith("@", end)
    return Candidate(anchor.end, end if is_valid else anchor.end, is_valid)


def _is_iban(code: str) -> bool:
    if len(code) not in _IBAN_LENGTHS or not (
        code[:2].isalpha() and code[2:4].isdigit()
    ):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _parse_iban(anchor: Anchor) -> Candidate | None:
    """Parse an IBAN, using its checksum to exclude trailing uppercase words or numbers."""
    start = anchor.right(anchor.end, _SEPARATOR_CHARS)
    ends = anchor.groups(start, ascii_uppercase + digits, " ", most=9)
    valid_ends = [
        end for end in ends if _is_iban(anchor.text[start:end].replace(" ", ""))
    ]
    return (
        Candidate(start, max(valid_ends, default=ends[0]), bool(valid_ends))
        if ends
        else None
    )


def _parse_account_number(anchor: Anchor) -> Candidate | None:
    start = anchor.right(anchor.end, _SEPARATOR_CHARS)
    if not (ends := anchor.groups(start, digits, " -")):
        return None
    is_valid = 7 <= len(anchor.digits_in(start, ends[-1])) <= 20
    return Candidate(start, ends[-1], is_valid and anchor.stands_alone(start, ends[-1]))


def _parse_ssn(anchor: Anchor) -> Candidate | None:
    start = anchor.right(anchor.end, _SEPARATOR_CHARS)
    if not (ends := anchor.groups(start, digits, " -", most=3)):
        return None
    number = anchor.digits_in(start, ends[-1])
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_issued = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return Candidate(start, ends[-1], len(number) == 9 and is_issued)


def _parse_secret(anchor: Anchor) -> Candidate | None:
    """Parse an assigned value of at least eight characters with both letters and digits."""
    start = anchor.right(anchor.end, _SEPARATOR_CHARS)
    if not {":", "="} & set(anchor.text[anchor.end : start]):
        return None
    value = anchor.text[start : anchor.right(start, _SECRET_CHARS)].rstrip(".")
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return Candidate(
        start, start + len(value), len(value) >= 8 and has_letters_and_digits
    )


class Kind(NamedTuple):
    anchors: Sequence[str]
    parse: Callable[[Anchor], Candidate | None]


# This order breaks ties between spans with the same start offset.
KINDS = {
    "email": Kind(["@"], _email),
    "ip": Kind([f"{digit}." for digit in digits], _parse_ipv4),
    "card": Kind(digits, _parse_card),
    "phone": Kind([f"+{digit}" for digit in digits], _parse_international_phone),
    "spelt_email": Kind(_OBFUSCATED_ATS, _parse_obfuscated_email),
    "ipv6": Kind([f"{digit}:" for digit in digits + "abcdef"], _parse_ipv6),
    "street": Kind(_STREET_TYPES, _parse_street_address),
    "local_phone": Kind(_PHONE_KEYWORDS, _parse_local_phone),
    "login": Kind(["://"], _parse_url_credentials),
    "iban": Kind(["iban"], _parse_iban),
    "account": Kind(_ACCOUNT_KEYWORDS, _parse_account_number),
    "ssn": Kind(_SSN_KEYWORDS, _parse_ssn),
    "secret": Kind(_SECRET_KEYWORDS, _parse_secret),
}


class Span(NamedTuple):
    """A PII match covering code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Scanner:
    """Detects and redacts PII for a subset of `KINDS`."""

    def __init__(self, kinds: Sequence[str]):
        self._kinds = [name for name in KINDS if name in kinds]
        self._automaton = ahocorasick.Automaton()
        for name in self._kinds:
            for anchor in KINDS[name].anchors:
                self._automaton.add_word(anchor, (name, len(anchor), KINDS[name].parse))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return PII spans sorted by start offset. Only spans of different kinds can overlap."""
        matches = []
        min_starts = dict.fromkeys(self._kinds, 0)
        # Lowercase only ASCII letters to preserve code point offsets.
        for last, (name, length, parse) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last + 1 - length
            min_start = min_starts[name]
            if start >= min_start and (
                candidate := parse(Anchor(text, start, last + 1, min_start))
            ):
                min_starts[name] = candidate.end
                if candidate.is_valid:
                    matches.append(Span(name, candidate.start, candidate.end))
        return sorted(
            matches, key=lambda span: (span.start, self._kinds.index(span.kind))
        )

    def redacted(self, text: str) -> str:
        """Replace each span with a tag such as <EMAIL>. Overlapping spans share the first tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
