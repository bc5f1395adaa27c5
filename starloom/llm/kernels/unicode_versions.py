"""Match the Unicode versions used by the ``tokenizers`` library, so that rare characters get the same token ids.

That library uses Unicode 9 for normalization, Unicode 16 for letter and number categories, and Unicode 17 for
lowercasing. Python and the ``regex`` package use other versions, which differ only in the characters listed here.
"""

import re
import unicodedata

# Code points of the combining marks added after Unicode 9.
NEWER_MARKS = """
    07FD 0897-089F 08CA-08D3 09FE 0C3C 0D3B-0D3C 0EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC
    10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 1193D-1193E 11943 119E0 11A34 11A47
    11A99 11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE 1E2EC-1E2EF 1E4EC-1E4EF
"""
# Code points of the letters and numbers added after Unicode 16.
NEWER_LETTERS_AND_NUMBERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Uppercase code point ranges added in Unicode 16 and 17, each mapped to the start of its lowercase range.
NEWER_UPPERCASE = {
    "1C89": "1C8A",
    "A7CB": "0264",
    "A7CC": "A7CD",
    "A7CE": "A7CF",
    "A7D2": "A7D3",
    "A7D4": "A7D5",
    "A7DA": "A7DB",
    "A7DC": "019B",
    "10D50-10D65": "10D70",
    "16EA0-16EB8": "16EBB",
}


def _parse_code_point_range(hex_range: str) -> range:
    first, _, last = hex_range.partition("-")
    return range(int(first, 16), int(last or first, 16) + 1)


def _build_character_class(*tables: str) -> str:
    ranges = [
        _parse_code_point_range(hex_range)
        for table in tables
        for hex_range in table.split()
    ]
    return (
        "["
        + "".join(
            f"{chr(code_points[0])}-{chr(code_points[-1])}" for code_points in ranges
        )
        + "]"
    )


_NEWER_MARK_PATTERN = re.compile(f"({_build_character_class(NEWER_MARKS)})")
_NEWER_CHAR_CLASS = _build_character_class(
    NEWER_MARKS, NEWER_LETTERS_AND_NUMBERS, *NEWER_UPPERCASE
)
# The first character class is a fast path that skips Latin, Greek and Cyrillic, where all versions agree.
_NEWER_CHAR_PATTERN = re.compile(rf"[^\x00-\u052f](?<={_NEWER_CHAR_CLASS})")
_LOWERCASE_MAP = {
    upper: lower
    for hex_range, lower_start in NEWER_UPPERCASE.items()
    for lower, upper in enumerate(
        _parse_code_point_range(hex_range), int(lower_start, 16)
    )
}


def has_newer_characters(text: str) -> bool:
    """Return whether the text contains a character that needs the version-specific handling below."""
    return not text.isascii() and _NEWER_CHAR_PATTERN.search(text) is not None


def normalize_nfc(text: str) -> str:
    """Normalize to NFC, treating combining marks added after Unicode 9 as barriers to reordering and composition."""
    return "".join(
        unicodedata.normalize("NFC", part) for part in _NEWER_MARK_PATTERN.split(text)
    )


def lowercase_newer_letters(text: str) -> str:
    """Lowercase the letters that ``str.lower`` may not support yet."""
    return text.translate(_LOWERCASE_MAP)


def exclude_newer_letters(pattern: str) -> str:
    """Rewrite a ``regex`` pattern so that its letter and number categories exclude characters added after Unicode 16."""
    excluded_class = _build_character_class(NEWER_LETTERS_AND_NUMBERS)
    return "(?V1)" + re.sub(
        r"\\p\{[LN]\}", lambda category: f"[{category[0]}--{excluded_class}]", pattern
    )
