"""Host name normalisation, label extraction, validation and Punycode encoding."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hostsieve.functions.feeds import DOMAIN_CHARACTER
from hostsieve.functions.text import remove_substring

# Length limits of DNS names and labels (RFC 1035).
MAX_NAME_LENGTH = 253
MAX_LABEL_LENGTH = 63


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Most names have no uppercase letters and skip `translate`."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Normalise a name for matching by lowercasing ASCII letters and stripping trailing dots."""
    lowered = lower_ascii(name)
    return F.when(name.endswith("."), F.rtrim(lowered, F.lit("."))).otherwise(lowered)


def label_count(name: Column) -> Column:
    """Count the labels in a name, as the number of dots plus one."""
    return F.octet_length(name) - F.octet_length(remove_substring(name, ".")) + 1


def last_labels(name: Column, count: Column) -> Column:
    """Return the last `count` labels, or the whole name if it has fewer."""
    return F.call_function("substring_index", name, F.lit("."), -count)


def site(name: Column) -> Column:
    """Return the last two labels, as an approximation of the registrable domain."""
    return F.substring_index(name, ".", -2)


def is_within_dns_limits(name: Column) -> Column:
    """Check that the name and each of its labels are within the DNS length limits."""
    has_long_label = name.rlike(f"[^.]{{{MAX_LABEL_LENGTH + 1}}}")
    length = F.length(name)
    return (length <= MAX_LABEL_LENGTH) | (
        (length <= MAX_NAME_LENGTH) & ~has_long_label
    )


def detect_name_problem(entry: Column) -> Column:
    """Return the first reason an entry is not a valid domain, or null. Allows one trailing dot."""
    name = F.when(entry.endswith("."), F.left(entry, F.length(entry) - 1)).otherwise(
        entry
    )
    dot_padded = F.concat(F.lit("."), name, F.lit("."))
    return (
        F.when(~name.rlike(rf"\A{DOMAIN_CHARACTER}*+\z"), "bad_character")
        .when(name.rlike(r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"), "ip_address")
        .when(dot_padded.contains(".."), "empty_label")
        .when(~name.contains("."), "single_label")
        .when(~is_within_dns_limits(name), "too_long")
        .when(dot_padded.contains(".-") | dot_padded.contains("-."), "hyphen_edge")
    )


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Normalise names to Unicode NFC. Pass only non-ASCII names to limit Python UDF overhead."""
    return names.str.normalize("NFC")


@F.pandas_udf(StringType())
def punycoded(names: pd.Series) -> pd.Series:
    """Normalise to NFC and encode each non-ASCII label as `xn--` plus its Punycode (RFC 3492)."""

    def encode(name: str) -> str:
        labels = unicodedata.normalize("NFC", name).split(".")
        return ".".join(
            (
                label
                if label.isascii()
                else "xn--" + label.encode("punycode").decode("ascii")
            )
            for label in labels
        )

    return names.map(encode, na_action="ignore")
