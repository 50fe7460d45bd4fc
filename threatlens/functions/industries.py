"""Sector classification of free-text organisation types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.sqltext import first_match, map_literal, quote
from threatlens.functions.text import strip, title_case

# Sector codes, matched exactly in any case.
SECTOR_CODES = {
    "MED": "Healthcare",
    "BSF": "Financial Services",
    "BSO": "Business / Other",
    "EDU": "Education",
    "GOV": "Government / Military",
    "NGO": "Non-Profit",
    "RET": "Retail",
    "TEC": "Technology",
    "TECH": "Technology",
    "INS": "Insurance",
    "LEG": "Legal",
    "ENE": "Energy / Utilities",
    "TRA": "Transportation",
    "HOS": "Hospitality",
    "MFG": "Manufacturing",
}

# Keywords searched for in the lower-cased text, in priority order.
SECTOR_KEYWORDS = [
    ("health", "Healthcare"), ("hospital", "Healthcare"), ("medical", "Healthcare"),
    ("clinic", "Healthcare"), ("pharma", "Healthcare"),
    ("bank", "Financial Services"), ("financial", "Financial Services"),
    ("finance", "Financial Services"),
    ("insurance", "Insurance"),
    ("credit", "Financial Services"),
    ("school", "Education"), ("university", "Education"), ("college", "Education"),
    ("education", "Education"),
    ("government", "Government / Military"), ("federal", "Government / Military"),
    ("retail", "Retail"), ("store", "Retail"),
    ("tech", "Technology"), ("software", "Technology"), ("telecom", "Technology"),
    ("military", "Government / Military"),
]

UNKNOWN = "Unknown"


def with_sector(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the sector of the organisation type in ``col``.

    Blank text is Unknown; else an exact code in any case, else the first
    keyword found in the lower-cased text, else the text in title case.
    """
    codes = F.expr(f"try_element_at({map_literal(SECTOR_CODES.items())}, upper(_sector_text))")
    keyword = first_match([(f"contains(lower(_sector_text), {quote(w)})", sector)
                           for w, sector in SECTOR_KEYWORDS])
    text = F.col("_sector_text")
    decided = F.when(text.isNull() | (text == ""), F.lit(UNKNOWN)) \
        .otherwise(F.coalesce(codes, keyword, title_case(text)))
    return df.withColumn("_sector_text", strip(F.col(col))).withColumn(out, decided).drop("_sector_text")
