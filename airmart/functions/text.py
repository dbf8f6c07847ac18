"""String trimming, cleaning and hashing helpers for telemetry data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs).
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
# Space separators plus tabs, line breaks and record separators.
WHITESPACE = SPACE_SEPARATORS + "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"


def trim_spaces(text: Column | str) -> Column:
    """Trim Unicode space separators, preserving tabs and line breaks. ASCII text uses the much cheaper `trim`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def strip_white_space(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_content(line: Column | str) -> Column:
    """Check whether a log line contains anything other than spaces and tabs."""
    return F.rlike(line, F.lit(r"[^ \t]"))


def fingerprint(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to compare long values without shuffling them."""
    return F.unhex(F.sha2(value, 256))
