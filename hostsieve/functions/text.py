"""String normalization and validation shared by list files, presets and requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab through carriage return, the Unicode separators (category Z) and the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# List names are used in file names, so they are restricted to path-safe characters.
VALID_NAME_PATTERN = r"\A[a-zA-Z0-9_-]+\z"


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use at the top level of a `select`.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Wrapping
    the expression in a generator prevents this, because generator output is not inlined.
    """
    return F.explode(F.array(value))


def trim(text: Column) -> Column:
    """Remove leading and trailing `WHITE_SPACE`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_line(line: Column) -> Column:
    """Equivalent to `trim`, but faster when most values start and end with visible ASCII."""
    last_byte = F.substring(line.cast("binary"), -1, 1)
    is_trimmed = line.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, line).otherwise(trim(line))


def remove_substring(text: Column, substring: str) -> Column:
    """Remove all occurrences of `substring`."""
    return F.replace(text, F.lit(substring), F.lit(""))


def remove_carriage_returns(text: Column) -> Column:
    """Remove all carriage returns. Checking first is much cheaper than a no-op replace."""
    return F.when(text.contains("\r"), remove_substring(text, "\r")).otherwise(text)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return text.isNull() | (text == "")


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only single-byte (ASCII) characters."""
    return F.octet_length(text) == F.length(text)


def is_valid_name(name: Column) -> Column:
    """Return whether a list name is safe to use in a path; false for null."""
    return name.isNotNull() & name.rlike(VALID_NAME_PATTERN)


def clean_names(names: Column) -> Column:
    """Trim an array of names, drop null and empty entries, and deduplicate, preserving order."""
    trimmed = F.transform(F.coalesce(names, F.array()), trim)
    return F.array_distinct(F.filter(trimmed, lambda name: name != ""))


def join_sorted(names: Column) -> Column:
    """Join names with commas in code-point order, giving each set a canonical representation."""
    return F.array_join(F.sort_array(names), ",")


def defang(text: Column) -> Column:
    """Replace dots with `[.]` so that a malicious host in an alert is not rendered as a link."""
    return F.replace(text, F.lit("."), F.lit("[.]"))


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a possibly empty capture group from the first match, or null if there is no match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
