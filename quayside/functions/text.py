"""Text cleaning and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_upper(text: Column | str) -> Column:
    """Normalize a code or flag by stripping whitespace and converting to uppercase."""
    return F.upper(strip(text))


def title_case(text: Column | str) -> Column:
    """Convert each sequence of letters to title case: 'sea-AIR' becomes 'Sea-Air'.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each sequence.
    """
    spaced = F.regexp_replace(text, r"(\p{L}+)", " $1")
    return F.regexp_replace(F.initcap(spaced), r" (\p{L})", "$1")


def strip_title(text: Column | str) -> Column:
    """Normalize a status or mode by stripping whitespace and applying ``title_case``."""
    return title_case(strip(text))


def format_fixed_point(number: Column, scale: int) -> Column:
    """Format a number to ``scale`` decimals, rounding half away from zero. Zero has no sign."""
    return F.round(number, scale).cast(f"decimal(38,{scale})").cast("string")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    return F.concat_ws("", *[F.lit(part) for part in parts])
