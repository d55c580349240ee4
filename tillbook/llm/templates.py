"""Convert texts to templates with typed slots for numbers, names and units.

"Alice ran 3 miles" and "Bob ran 12 km" both become "<name> ran <number> <unit>". Case, spacing and
punctuation are ignored. Names are detected by capitalization, which may differ between copies, so
each text produces two templates: one with names as slots and one with names as plain words.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PLAIN, NUMBER, UNIT, NAME = range(4)

# A token is a run of letters, of digits with their separators, or of unit signs. In scripts
# written without spaces between words, each letter is a token.
_OTHER, _LETTER, _DIGIT, _SEPARATOR, _SIGN, _UNSPACED = range(6)
_SEPARATORS, _UNIT_SIGNS = ".,", "$€£¥°%"
# Unicode blocks for Thai to Myanmar, Khmer, kana, Han, and their compatibility forms and extensions.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x323AF),
)
_HAN_NUMERALS = "〇零一二两三四五六七八九十百千万亿"

# English numerals.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
"""
# Units of length, mass, volume, time, speed, money, temperature and proportion.
_UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min h hr mph kph"
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    gram kilogram ton ounce pound liter litre cup gallon second minute hour day week month year
    cent dollar euro degree
"""
_IRREGULAR_UNITS = "inch inches foot feet yen percent"
# Common sentence-initial words, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after an and are as at before but by calculate can do does each every find for from given he
    her his how if in is it its of on she so suppose that the their then there these they this to
    we what when where which while who why with you
"""

_TOKEN_TYPE_BY_WORD = (
    dict.fromkeys(_SENTENCE_STARTERS.split(), PLAIN)
    | dict.fromkeys(_NUMBER_WORDS.split(), NUMBER)
    | dict.fromkeys(f"{_UNIT_SYMBOLS} {_IRREGULAR_UNITS}".split(), UNIT)
    | {noun + suffix: UNIT for noun in _UNIT_NOUNS.split() for suffix in ("", "s")}
)
_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """The kind and case-insensitive hash of each token in a text."""

    kinds: np.ndarray
    values: np.ndarray

    def between(self, start: int, end: int) -> "Tokens":
        return Tokens(self.kinds[start:end], self.values[start:end])

    def is_word(self) -> np.ndarray:
        return (self.kinds == PLAIN) | (self.kinds == NAME)

    def readings(self) -> list[np.ndarray]:
        """Return two templates: one with names as slots and one with names as words."""
        literal_masks = self.kinds == PLAIN, self.is_word()
        return [
            np.where(is_literal, self.values, self.kinds)
            for is_literal in literal_masks
        ]

    def shape(self) -> bytes:
        """Serialize the tokens, zeroing numeric values since `find_consistent_matches` ignores them."""
        values = np.where(self.kinds == NUMBER, 0, self.values)
        return values.tobytes() + self.kinds.astype(np.uint8).tobytes()

    @staticmethod
    def from_shape(shape: bytes) -> "Tokens":
        values = np.frombuffer(shape, np.uint64, len(shape) // 9)
        return Tokens(np.frombuffer(shape, np.uint8, offset=values.nbytes), values)


class TemplateTokenizer:
    """Converts texts to tokens and template window hashes using Unicode lookup tables."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = codes.view("U1")
        self._is_upper = np.char.isupper(characters)
        self._is_lower = np.char.islower(characters)
        self._classes = np.where(np.char.isalpha(characters), _LETTER, _OTHER).astype(
            np.uint8
        )
        for first, last in _UNSPACED_SCRIPT_RANGES:
            block = self._classes[first : last + 1]
            block[block == _LETTER] = _UNSPACED
        self._classes[np.char.isdecimal(characters)] = _DIGIT
        self._classes[list(map(ord, _HAN_NUMERALS))] = _DIGIT
        self._classes[list(map(ord, _SEPARATORS))] = _SEPARATOR
        self._classes[list(map(ord, _UNIT_SIGNS))] = _SIGN
        cased_codes = np.flatnonzero(self._is_upper | self._is_lower).tolist()
        self._folded = codes.copy()
        self._folded[cased_codes] = [
            ord(chr(code).casefold()[0]) for code in cased_codes
        ]
        self._powers = self._inverse_powers = np.empty(0, np.uint64)
        _, vocab_hashes = self._tokens(" ".join(_TOKEN_TYPE_BY_WORD))
        order = np.argsort(vocab_hashes)
        self._known = vocab_hashes[order]
        self._known_kinds = np.array(list(_TOKEN_TYPE_BY_WORD.values()))[order]

    def _hashes(self, symbols: np.ndarray, starts, ends) -> np.ndarray:
        """Compute polynomial hashes for slices of a sequence using prefix sums."""
        if len(self._powers) < len(symbols):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(2 * len(symbols), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=sums[1:])
        hashes = (
            (sums[ends] - sums[starts])
            * self._inverse_powers[starts]
            * np.uint64(_HASH_BASE)
        )
        return hashes ^ hashes >> np.uint64(32)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's kind, inferred from characters alone, and case-insensitive hash."""
        padded = f" {text.replace('ß', 'ss')} "
        codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.intp)
        classes = self._classes[codes]
        sep_indices = np.flatnonzero(classes == _SEPARATOR)
        in_number = (classes[sep_indices - 1] == _DIGIT) & (
            classes[sep_indices + 1] == _DIGIT
        )
        classes[sep_indices] = np.where(in_number, _DIGIT, _OTHER)
        bounds = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _UNSPACED))
            + 1
        )
        token_runs = np.flatnonzero(classes[bounds] != _OTHER)
        starts = bounds[token_runs]
        ends = bounds[token_runs + 1]
        is_name = self._is_upper[codes[starts]] & self._is_lower[codes[starts + 1]]
        kinds = np.where(is_name, NAME, PLAIN).astype(np.uint64)
        kinds[classes[starts] == _DIGIT], kinds[classes[starts] == _SIGN] = NUMBER, UNIT
        return kinds, self._hashes(self._folded[codes], starts, ends)

    def read(self, text: bytes) -> Tokens:
        kinds, values = self._tokens(text.decode(errors="replace"))
        vocab_indices = np.searchsorted(self._known[:-1], values)
        in_vocab = self._known[vocab_indices] == values
        kinds[in_vocab] = self._known_kinds[vocab_indices[in_vocab]]
        return Tokens(kinds, values)

    def windows(self, symbols: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of `window_size` symbols."""
        starts = slice(max(len(symbols) - window_size + 1, 0))
        return self._hashes(symbols, starts, slice(window_size, None)).view(np.int64)

    def templates(self, tokens: Tokens, window_size: int) -> list[np.ndarray]:
        return [self.windows(template, window_size) for template in tokens.readings()]


def stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """Return the half-open (start, stop) range of each run of true values."""
    if not flags.any():
        return []
    bounds = np.flatnonzero(np.diff(flags != 0, prepend=False, append=False)).tolist()
    return list(zip(bounds[::2], bounds[1::2]))


def _has_consistent_substitutions(passage: Tokens, item: Tokens) -> bool:
    is_name_or_unit = (item.kinds == NAME) | (item.kinds == UNIT)
    old = item.values[is_name_or_unit].tolist()
    new = passage.values[is_name_or_unit].tolist()
    return len(set(zip(old, new))) == len(set(old))


def _count_evidence_tokens(passage: Tokens, item: Tokens, is_full_match: bool) -> int:
    same_word = item.is_word() & (passage.values == item.values)
    is_run_start = np.concatenate(([True], item.kinds[1:] != item.kinds[:-1]))
    return np.count_nonzero(
        same_word | is_run_start if is_full_match and same_word.any() else same_word
    )


def find_consistent_matches(
    passage: Tokens, item: Tokens, offset: int, window_size: int, min_words: int
) -> Iterator[int]:
    """Yield the start positions of passage windows that match an item aligned at `offset`.

    A match is a run of windows that each match the item's template. Within a match, each name or
    unit in the item must map to a single replacement. Numbers are unconstrained because they are
    often equal by chance. A match must also preserve at least `min_words` of the item's words. If
    it spans the whole item and preserves any word, each run of same-kind slots also counts as one.
    """
    low = max(offset, 0)
    high = min(len(passage.kinds), len(item.kinds) + offset)
    aligned = passage.between(low, high), item.between(low - offset, high - offset)
    kernel = np.ones(window_size, bool)
    template_pairs = zip(*map(Tokens.readings, aligned))
    match_counts = sum(
        ~np.convolve(left != right, kernel, "valid") for left, right in template_pairs
    )
    for start, stop in stretches(match_counts):
        match = [tokens.between(start, stop + window_size - 1) for tokens in aligned]
        is_full_match = len(match[1].kinds) == len(item.kinds)
        if _count_evidence_tokens(
            *match, is_full_match
        ) >= min_words and _has_consistent_substitutions(*match):
            yield from range(low + start, low + stop)
