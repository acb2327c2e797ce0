"""Plain-Python text helpers used inside Arrow-batched Spark UDFs.

These are the per-row pieces Spark SQL has no built-in for: Unicode NFKC
normalisation, splitting on Unicode letter/digit classes, and greedy
longest-match segmentation of unspaced Han runs against a dictionary.
They run on executors, one Arrow batch at a time; nothing here touches
Spark itself.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import regex

# Maximal runs of Unicode letters (general category L) or digits (category N).
TOKEN_PATTERN = regex.compile(r"[\p{L}\p{N}]+")
# Maximal runs of Han-script characters inside a token.
HAN_RUN_PATTERN = regex.compile(r"\p{Script=Han}+")
HAN_CHAR_PATTERN = regex.compile(r"\p{Script=Han}")
# Unicode White_Space characters (the property, as code points).
UNICODE_WHITE_SPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)
# White space plus the byte-order mark, which feeds also use as padding.
WHITESPACE_CHARS = UNICODE_WHITE_SPACE + "\ufeff"
_NO_WHITE_SPACE = str.maketrans("", "", UNICODE_WHITE_SPACE)


def normalize(text: str | None) -> str:
    """NFKC-normalise and fully lower-case; null becomes empty."""
    if text is None:
        return ""
    return unicodedata.normalize("NFKC", text).lower()


def tokenize(text: str | None) -> list[str]:
    """Ordered runs of letters and digits of the normalised text."""
    return TOKEN_PATTERN.findall(normalize(text))


def clean_word(word: str | None) -> str:
    """Dictionary or stop-word cleaning: drop BOMs, NFKC, lower-case, trim."""
    if word is None:
        return ""
    word = unicodedata.normalize("NFKC", word.replace("\ufeff", "")).lower()
    return word.strip(WHITESPACE_CHARS)


def segment_run(run: str, words: frozenset[str] | set[str], max_word: int) -> list[str]:
    """Greedy longest match from the left; unmatched characters stand alone."""
    out: list[str] = []
    i, n = 0, len(run)
    while i < n:
        step = 1
        for k in range(min(max_word, n - i), 1, -1):
            if run[i : i + k] in words:
                step = k
                break
        out.append(run[i : i + step])
        i += step
    return out


def segment_token(token: str, words, max_word: int) -> list[str]:
    """Split the Han runs of one token; other parts of it stay whole and in place."""
    if not HAN_CHAR_PATTERN.search(token):
        return [token]
    out: list[str] = []
    last = 0
    for m in HAN_RUN_PATTERN.finditer(token):
        if m.start() > last:
            out.append(token[last : m.start()])
        out.extend(segment_run(m.group(0), words, max_word))
        last = m.end()
    if last < len(token):
        out.append(token[last:])
    return out


def segment(tokens: Iterable[str], words, max_word: int) -> list[str]:
    out: list[str] = []
    for t in tokens:
        out.extend(segment_token(t, words, max_word))
    return out


def prepare(
    text: str | None,
    words=None,
    max_word: int = 0,
    stopwords=None,
) -> list[str]:
    """Tokenize, optionally segment with a dictionary, optionally drop stop words."""
    tokens = tokenize(text)
    if words is not None:
        tokens = segment(tokens, words, max_word)
    if stopwords:
        tokens = [t for t in tokens if t not in stopwords]
    return tokens


def shingle_text(text: str | None) -> str:
    """Text used for shingling: NFKC, lower-cased, every Unicode White_Space character removed."""
    return normalize(text).translate(_NO_WHITE_SPACE)
