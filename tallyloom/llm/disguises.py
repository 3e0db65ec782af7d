"""Transducers that reverse common identifier obfuscations and track offsets back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?i:{'|'.join(_DIGIT_BY_NAME)})"
_bracketed_pattern = r" ?[\[({{<] ?(?i:{}) ?[\])}}>] ?".format
_OBFUSCATED_DOT_PATTERN = (
    "(?:"
    + _bracketed_pattern(r"dot|punkt|point|punto|\.")
    + r"| (?i:dot|punkt|punto|\.) )"
)


class Edit(NamedTuple):
    """Maps the output span `[start, end)` to the input span `[source_start, source_end)` that it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Replaces the first capture group of each regex match. The rest of the pattern is context and is not consumed.

    Patterns avoid lookarounds so that a linear-time regex engine can check whether any of them matches a text.
    """

    def __init__(self, pattern: str, output: str | Callable[[str], str]):
        self.pattern = re.compile(pattern, re.ASCII)
        self._output = output

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, input_pos, output_pos = [], [], 0, 0
        while match := self.pattern.search(text, input_pos):
            start, end = match.span(1)
            replacement = (
                self._output
                if isinstance(self._output, str)
                else self._output(match[1])
            )
            output_start = output_pos + start - input_pos
            parts += text[input_pos:start], replacement
            edits.append(
                Edit(output_start, output_start + len(replacement), start, end)
            )
            input_pos = end
            output_pos = output_start + len(replacement)
        return "".join([*parts, text[input_pos:]]), edits


def map_to_source_span(edits: Sequence[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a non-empty span of a transducer's output back to the corresponding input span."""

    def map_position(pos: int) -> tuple[int, int]:
        index = bisect_right(edits, pos, key=lambda edit: edit.start)
        edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
        source_pos = edit.source_end + pos - edit.end
        return (
            (edit.source_start, edit.source_end)
            if pos < edit.end
            else (source_pos, source_pos + 1)
        )

    return map_position(start)[0], map_position(end - 1)[1]


def build_deobfuscation_cascade() -> list[Transducer]:
    """Build the transducers in application order: homoglyphs, "at", "dot", then spelled-out digits."""
    ascii_mapping = _build_ascii_mapping()
    bmp_chars = "".join(char for char in ascii_mapping if char <= "\uffff")
    host_pattern = r"[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}\b"
    return [
        Transducer(
            f"([{bmp_chars}\U00010000-\U0001ffff])",
            lambda char: ascii_mapping.get(char, char),
        ),
        Transducer(f"({_bracketed_pattern('at|arroba|@')})", "@"),
        # A bare "at" is common in prose, so replace it only before an obfuscated dot or between a username and a host.
        Transducer(
            rf"\w( (?i:at|arroba|@) )[\w.-]+{_OBFUSCATED_DOT_PATTERN}[A-Za-z]{{2}}", "@"
        ),
        Transducer(rf"(?:\d|[._][A-Za-z]+)( at ){host_pattern}", "@"),
        Transducer(rf"\w( AT | @ |_at_){host_pattern}", "@"),
        Transducer(rf"\w({_OBFUSCATED_DOT_PATTERN})\w", "."),
        Transducer(
            rf"\b({_DIGIT_NAME_PATTERN}[ ,-]{{1,2}}){_DIGIT_NAME_PATTERN}\b",
            _parse_spelled_digit,
        ),
        Transducer(
            rf"\b({_DIGIT_NAME_PATTERN})[ ().-]{{1,2}}(?:\d|{_DIGIT_NAME_PATTERN}\b)",
            _parse_spelled_digit,
        ),
        Transducer(rf"\d[ ().-]{{0,2}}({_DIGIT_NAME_PATTERN})\b", _parse_spelled_digit),
        Transducer(r"\b((?i:plus) )\d", "+"),
    ]


def _parse_spelled_digit(name: str) -> str:
    return _DIGIT_BY_NAME[name.rstrip(" ,-").lower()]


def _build_ascii_mapping() -> dict[str, str]:
    """Map homoglyphs, full-width and styled forms, digits and dashes to ASCII, and invisible characters to ''."""
    mapping = {
        char: letter
        for letter, homoglyphs in _HOMOGLYPHS.items()
        for char in homoglyphs
    } | {"。": ".", "−": "-"}
    for char in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(char)
        normalized = unicodedata.normalize("NFKC", char)
        if category == "Nd":
            mapping[char] = str(unicodedata.decimal(char))
        elif category in ("Cf", "Pd"):
            mapping[char] = "-" if category == "Pd" else ""
        elif normalized.isascii():
            mapping[char] = normalized
    return mapping
