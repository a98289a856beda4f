"""Character folding to normalize obfuscated spellings used to evade word filters."""

import re
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Cyrillic letters, Greek letters and Latin small capitals, keyed by the ASCII letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑᴀ",
    "b": "вВΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "l": "ӏʟł",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏø",
    "p": "рРρΡᴘ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}

# Digits and symbols used as letters in leetspeak. "1" can be either "i" or "l".
LEET_CHARS = "01345789@$!"
LEET_REPLACEMENTS = ("oieastbgasi", "oleastbgasi")

_LEET_PATTERN = re.compile(f"[{LEET_CHARS}]")

# Covers the first two Unicode planes. Higher code points are rare and clip to the last entry, a word separator.
_TABLE_SIZE = 0x20000
_DROP_MARKER = "\0"


class FoldingTables(NamedTuple):
    """Lookup tables mapping each code point to its normalized (``plain``) and deobfuscated (``unmasked``) form."""

    plain: np.ndarray
    unmasked: np.ndarray

    def words(self, text: str) -> list[str]:
        """Split ``text`` into lowercase alphanumeric tokens, removing invisible characters."""
        return _translate(unicodedata.normalize("NFC", text), self.plain).split()

    def readings(self, text: str) -> list[list[str]]:
        """Return the distinct tokenizations of ``text``: as written, then with accents, homoglyphs and digits folded.

        The original spelling is always included, because accents and scripts also distinguish legitimate words.
        """
        folded = _translate(text, self.unmasked)
        variants = [self.words(text)]
        for replacements in (
            LEET_REPLACEMENTS if _LEET_PATTERN.search(folded) else [None]
        ):
            words = (
                _decode_leetspeak(
                    folded.split(), str.maketrans(LEET_CHARS, replacements)
                )
                if replacements
                else folded.split()
            )
            if words not in variants:
                variants.append(words)
        return variants


@cache
def folding() -> FoldingTables:
    """Build the folding tables from the Unicode database."""
    homoglyph_map = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }
    forms = (
        _fold_character(chr(code_point), homoglyph_map)
        for code_point in range(_TABLE_SIZE)
    )
    return FoldingTables(
        *(np.array([ord(form) for form in column], "<u4") for column in zip(*forms))
    )


def _fold_character(character: str, homoglyph_map: dict[str, str]) -> tuple[str, str]:
    category = unicodedata.category(character)
    if category == "Cf":
        return _DROP_MARKER, _DROP_MARKER
    if category.startswith("M"):
        return character, _DROP_MARKER
    normalized = unicodedata.normalize("NFKC", character)
    normalized = normalized if len(normalized) == 1 else character
    if not normalized.isalnum():
        return " ", normalized if normalized in LEET_CHARS else " "
    base, *marks = unicodedata.normalize("NFD", normalized)
    base = base if all(map(unicodedata.combining, marks)) else normalized
    return (
        normalized.lower()[0],
        homoglyph_map.get(character) or homoglyph_map.get(base) or base.lower()[0],
    )


def _translate(text: str, table: np.ndarray) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (
        table.take(code_points, mode="clip")
        .tobytes()
        .decode("utf-32-le")
        .replace(_DROP_MARKER, "")
    )


def _decode_leetspeak(words: list[str], table: dict[int, int]) -> list[str]:
    """Decode leetspeak, leaving plain numbers unchanged and stripping surrounding ``!`` as punctuation."""
    return [
        (
            word
            if word.isalpha() or not any(map(str.isalpha, word))
            else word.strip("!").translate(table)
        )
        for word in words
    ]
