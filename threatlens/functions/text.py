"""Text helpers built from Spark's own string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when text is trimmed: the Unicode
# White_Space set plus the ASCII information separators. Zero-width
# characters are not white space.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Characters that are not printable: controls, formats, private use,
# unassigned code points and every separator except the plain space.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Cs}[\p{Zs}&&[^ ]]]"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank(col: Column) -> Column:
    """True when the text is null or only white space."""
    return col.isNull() | (strip(col) == "")


def digest(*texts: Column) -> Column:
    """SHA-256 of several texts that are not null; their lengths lead, so ``ab, c`` and ``a, bc`` differ."""
    lengths = [F.octet_length(text).cast("string") for text in texts]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *texts), 256))


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter is lower-cased, so ``d-link`` becomes ``D-Link`` and
    ``BSR`` becomes ``Bsr``.
    """
    pieces = F.split(col, r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def printable(col: Column) -> Column:
    """Delete characters that are not printable."""
    return F.regexp_replace(col, NON_PRINTABLE, "")
