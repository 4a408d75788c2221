"""String Column expressions: labels, Unicode-aware stripping, title case, accent folding.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and run on executors next to the scan.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as white space when stripping text: the Unicode white
# space characters plus the information separators U+001C..U+001F.
_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
SPACE_CHARS = "".join(chr(cp) for cp in _SPACE_CODE_POINTS)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and separators included.

    Plain ``trim`` only removes the ASCII space; typed text here also carries
    tabs, line breaks and no-break spaces, so every white-space character is
    given to ``trim`` as the set to remove.
    """
    return F.trim(c, F.lit(SPACE_CHARS))


def label(first: Column, second: Column) -> Column:
    """Join two texts with one space; null when either part is null."""
    return F.concat(first, F.lit(" "), second)


@lru_cache(maxsize=1)
def _title_forms() -> tuple[tuple[str, str], ...]:
    """Letters whose title-case form differs from their upper-case form, with the former."""
    letters = map(chr, range(0x80, 0x10000))
    return tuple((c, c.title()) for c in letters if c.isalpha() and c.title() != c.upper())


def title_case(c: Column) -> Column:
    """Capitalise every letter that starts the text or follows a non-letter.

    Other letters are lower-cased.  Letters whose title-case form is not their
    upper-case form (``ß``, ``ﬁ``, ``ǆ``) take the former.  Digits and punctuation split words, so
    ``3m`` becomes ``3M`` and ``s/e`` becomes ``S/E``.
    """
    special = F.create_map(*[F.lit(x) for pair in _title_forms() for x in pair])
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def cap(piece: Column) -> Column:
        head = F.substring(piece, 1, 1)
        tail = F.lower(F.substring(piece, 2, 1 << 30))
        return F.concat(F.coalesce(F.element_at(special, head), F.upper(head)), tail)

    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(F.transform(pieces, cap), ""))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter they decompose to.

    Built from the Unicode database: every code point of the Basic Multilingual
    Plane whose canonical decomposition is one base character followed only by
    combining marks.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) > 1 and not unicodedata.combining(dec[0]) and all(unicodedata.combining(m) for m in dec[1:]):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


def fold_accents(c: Column) -> Column:
    """Drop accents: decompose precomposed letters and remove combining marks."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{M}+", "")
