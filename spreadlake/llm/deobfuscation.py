"""Text transducers that deobfuscate identifiers and track character offsets back to the source."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

# Cyrillic and Greek letters and punctuation that resemble ASCII but are not folded by Unicode normalization.
_HOMOGLYPH_TABLE = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυıɡ。｡·•−",
    "ABEKMHOPCTYXSIJaeopcyxsijhdqwABEZHIKMNOPTYXaikvopuig....-",
)
# Names of the digits 0-9 in English, German, French and Spanish, with accents stripped.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Words for "@" and "." in the same languages.
_AT = "(?:at|arobase|arroba)"
_DOT = "(?:dot|punkt|point|punto)"
# Top-level domains that rarely follow the word "dot" in ordinary prose.
_COMMON_TLD = "(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|ch|ca|mx)"
_REPEAT_COUNTS = {"double": 2, "triple": 3, "treble": 3}


class Alignment:
    """Maps a transducer's output offsets to input offsets.

    Only length-changing rewrites are recorded; all other characters map one to one.
    """

    def __init__(self):
        self.starts = [0]
        self.rewrites = [(0, 0, 0)]

    def add(self, source_start: int, source_end: int, length: int) -> None:
        """Record that an input span was rewritten to `length` characters. Spans must be added in order."""
        last_end, _, last_source_end = self.rewrites[-1]
        self.starts.append(last_end + source_start - last_source_end)
        self.rewrites.append((self.starts[-1] + length, source_start, source_end))

    def _source_of(self, position: int) -> tuple[int, int]:
        end, source_start, source_end = self.rewrites[
            bisect_right(self.starts, position) - 1
        ]
        source_position = source_end + position - end
        return (
            (source_start, source_end)
            if position < end
            else (source_position, source_position + 1)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest input span that produced the given output span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of `pattern` from left to right, leaving the rest of the text unchanged.

    If `context` is set, only matches inside a `context` match are rewritten.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    context: re.Pattern | None = None

    def __call__(self, text: str) -> tuple[str, Alignment]:
        scopes = (
            (scope.span() for scope in self.context.finditer(text))
            if self.context
            else [(0, len(text))]
        )
        parts, cursor, alignment = [], 0, Alignment()
        for scope in scopes:
            for match in self.pattern.finditer(text, *scope):
                (start, end), replacement = match.span(), self.rewrite(match[0])
                parts += text[cursor:start], replacement
                cursor = end
                if len(replacement) != end - start:
                    alignment.add(start, end, len(replacement))
        return "".join([*parts, text[cursor:]]), alignment


class _CharacterFoldCache(dict):
    """Lazily maps each character to its lowercase ASCII equivalent, or to itself if it has none."""

    def __missing__(self, character: str) -> str:
        category = unicodedata.category(character)
        decomposed = (
            unicodedata.normalize("NFKD", character)
            .translate(_HOMOGLYPH_TABLE)
            .casefold()
        )
        folded = "".join(
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        if category == "Nd":
            folded = str(unicodedata.decimal(character))
        elif category == "Pd":
            folded = "-"
        self[character] = folded if folded.isascii() else character
        return self[character]


def _bracketed_pattern(name: str) -> str:
    return rf" ?(?:[\[({{<] ?{name} ?[\])}}>]) ?"


def _decode_address_symbol(written: str) -> str:
    return "@" if re.search(rf"@|\b{_AT}\b", written) else "."


def _decode_number_word(written: str) -> str:
    word = written.strip(" ,-")
    return "+" if word == "plus" else _DIGIT_BY_NAME.get(word, ".")


def _unescape(written: str) -> str:
    return html.unescape(written) if written.startswith("&") else unquote(written)


def _expand_repeated_digit(written: str) -> str:
    multiplier, digit = re.split("[ -]", written)
    return " ".join([digit] * _REPEAT_COUNTS[multiplier])


_DIGIT_NAME = rf"(?:{'|'.join(_DIGIT_BY_NAME)})(?![a-z])"
_NUMERAL = rf"(?:{_DIGIT_NAME}|[0-9]++)"
_DIGIT_SEPARATOR = rf"(?: {_DOT} |[ ,().-]{{0,3}})"
_DOMAIN_LABEL = "[a-z0-9-]++"
_WHITESPACE = r"\s{1,4}+"
_JOINED_AT, _JOINED_DOT = (f"(?:{name}|[_-](?i:{name})[_-])" for name in ("AT", "DOT"))

# HTML character references, and URL percent-encoding of space, "+", "." and "@".
ESCAPES = Transducer(
    re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-z]{2,8});|%(?:2[0BbEe]|40)"),
    _unescape,
)
# Single-word addresses such as "joATexampleDOTcom" or "jo_at_example_dot_com". Must run before case folding.
JOINED_ADDRESSES = Transducer(
    re.compile(f"{_JOINED_AT}|{_JOINED_DOT}"),
    lambda written: _decode_address_symbol(written.strip("_-").lower()),
    context=re.compile(
        rf"(?=[AD_-])(?<=[a-z0-9])(?:{_JOINED_DOT}[a-z0-9]++){{0,8}}+{_JOINED_AT}"
        rf"(?:[a-z0-9]++(?:[.-][a-z0-9]++)??{_JOINED_DOT}){{1,4}}{_COMMON_TLD}(?![\w@-])"
    ),
)
HOMOGLYPHS = Transducer(
    re.compile(r"[A-Z\x80-\U0010ffff]"), _CharacterFoldCache().__getitem__
)
LETTERS_FOR_DIGITS = Transducer(
    re.compile("[oil]"),
    {"o": "0", "i": "1", "l": "1"}.__getitem__,
    context=re.compile(r"\b[oil]*+[0-9][0-9oil]*+\b(?!@)"),
)
BRACKETED_SYMBOLS = Transducer(
    re.compile(_bracketed_pattern(rf"(?:{_AT}|{_DOT}|[@.])")), _decode_address_symbol
)
SPACED_ADDRESSES = Transducer(
    re.compile(" "),
    lambda written: "",
    context=re.compile(
        r"\b(?:[a-z0-9._+-] ){1,64}+@(?: [a-z0-9.-](?![a-z0-9])){3,253}(?<=[a-z] [a-z])"
    ),
)
# Bare "at" and "dot" are ordinary words, so they are only decoded inside a complete email address: either the
# TLD follows a spelled-out dot, or the local part contains a digit or symbol, which ordinary words do not.
SPOKEN_ADDRESSES = Transducer(
    re.compile(rf"{_WHITESPACE}(?:{_AT}|{_DOT}|[@.]){_WHITESPACE}"),
    _decode_address_symbol,
    context=re.compile(
        rf"(?<![a-z0-9._%+-])(?=(?P<handle>[a-z]++[0-9._+]++(?:[a-z]|(?<=[0-9])))?)"
        rf"[a-z0-9._%+-]++(?:{_WHITESPACE}{_DOT}{_WHITESPACE}[a-z0-9._%+-]++){{0,8}}+(?<!\.)"
        rf"(?:{_WHITESPACE}{_AT}{_WHITESPACE}|(?P<sign>{_WHITESPACE}@{_WHITESPACE}|@))"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_WHITESPACE}(?:{_DOT}|\.){_WHITESPACE}){_DOMAIN_LABEL})*"
        rf"(?:{_WHITESPACE}(?:{_DOT}|\.){_WHITESPACE}|(?(handle)\.|(?(sign)\.|(?!)))){_COMMON_TLD}\b"
    ),
)
REPEATED_DIGITS = Transducer(
    re.compile(rf"(?:{'|'.join(_REPEAT_COUNTS)})[ -]{_DIGIT_NAME}"),
    _expand_repeated_digit,
)
# A number word that only precedes or follows digits is treated as prose, as in "one 4111 1111 1111 1111".
SPELLED_DIGITS = Transducer(
    re.compile(rf"plus | {_DOT} |{_DIGIT_NAME}(?:[ ,-]++(?={_DIGIT_NAME}))?"),
    _decode_number_word,
    context=re.compile(
        rf"\b(?:plus {_NUMERAL}|[0-9]++|{_DIGIT_NAME}(?! [0-9]))"
        rf"(?:(?!(?<=[0-9]),? {_DIGIT_NAME}(?!{_DIGIT_SEPARATOR}{_NUMERAL})){_DIGIT_SEPARATOR}{_NUMERAL})++"
    ),
)
# Four groups of four digits with the same separator. Requiring a payment card prefix (3-6) excludes lists of years.
CARD_GROUPS = Transducer(
    re.compile("[^0-9]+"),
    lambda written: written if written == "-" else " ",
    context=re.compile(
        r"[3-6](?<![0-9]{2})[0-9]{3}([ \t./_*|-]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
)
CASCADE = (
    ESCAPES,
    JOINED_ADDRESSES,
    HOMOGLYPHS,
    BRACKETED_SYMBOLS,
    SPACED_ADDRESSES,
    SPOKEN_ADDRESSES,
    LETTERS_FOR_DIGITS,
    REPEATED_DIGITS,
    SPELLED_DIGITS,
    CARD_GROUPS,
)


class DeobfuscatedText:
    """Lowercased, deobfuscated `text` whose spans can be mapped back to the source."""

    def __init__(self, source: str, cascade: Sequence[Transducer] = CASCADE):
        self.text, self._alignments = source, []
        for transducer in cascade:
            self.text, alignment = transducer(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of `text` to the corresponding source span, in code point offsets."""
        for alignment in reversed(self._alignments):
            start, end = alignment.source_span(start, end)
        return start, end
