"""Feed parsing and validation. Each line holds one domain, a `#` comment, both, or nothing.

Validation is deliberately lenient. It distinguishes plain lists from hosts files, adblock filters
and error pages; it does not guarantee that a token is resolvable, and it applies no normalisation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsieve.functions.text import is_blank, is_valid_name, remove_carriage_returns

# Whitespace allowed around a domain, and characters allowed within one.
PADDING = " \t\v\f"
DOMAIN_CHARACTER = r"[\p{L}\p{M}\p{Nd}._-]"

TOKEN = f"{DOMAIN_CHARACTER}++"
HOSTS_ADDRESS = r"(?:0\.0\.0\.0|127\.0\.0\.1)"

# Multiline patterns that apply the same format to a CR-free body. LF is the only line terminator.
_BODY_DOMAIN = f"(?md)^[{PADDING}]*+({TOKEN})"
_BODY_INVALID_LINE = (
    f"(?md)^(?![{PADDING}]*+{DOMAIN_CHARACTER}*+[{PADDING}]*+(?:#|$)).+"
)


def remainder(line: Column) -> Column:
    """Strip carriage returns, any comment and surrounding padding from a line."""
    return F.btrim(
        F.substring_index(remove_carriage_returns(line), "#", 1), F.lit(PADDING)
    )


def classify_line(line: Column, stripped_line: Column) -> Column:
    """Classify a line as `blank`, `comment`, `domain` or `invalid`, given its `remainder`."""
    return (
        F.when(
            stripped_line == "",
            F.when(line.contains("#"), "comment").otherwise("blank"),
        )
        .when(stripped_line.rlike(rf"\A{TOKEN}\z"), "domain")
        .otherwise("invalid")
    )


def verdict(
    name: Column,
    http_status: Column,
    is_empty: Column,
    any_invalid: Column,
    any_domain: Column,
) -> Column:
    """Return the first applicable rejection reason for a download, or `ok`."""
    return (
        F.when(~is_valid_name(name), "invalid_name")
        .when(~http_status.eqNullSafe(200), "fetch_error")
        .when(is_empty, "empty")
        .when(any_invalid, "invalid_syntax")
        .when(~any_domain, "no_domains")
        .otherwise("ok")
    )


def validate_body(name: Column, http_status: Column, body: Column) -> Column:
    """Return the verdict for a CR-free body without splitting it into lines."""
    return verdict(
        name,
        http_status,
        is_blank(body),
        body.rlike(_BODY_INVALID_LINE),
        body.rlike(_BODY_DOMAIN),
    )


def extract_domains(body: Column) -> Column:
    """Extract the distinct domains from a CR-free body that has no invalid lines."""
    return F.array_distinct(F.regexp_extract_all(body, F.lit(_BODY_DOMAIN), 1))


def extract_invalid_lines(body: Column) -> Column:
    """Extract the invalid lines from a CR-free body, preserving their order."""
    return F.regexp_extract_all(body, F.lit(_BODY_INVALID_LINE), 0)


def detect_syntax_style(stripped_line: Column) -> Column:
    """Detect which unsupported format an invalid line resembles, given its `remainder`."""
    return (
        F.when(stripped_line.rlike(rf"\A{HOSTS_ADDRESS}[ \t]"), "hosts")
        .when(stripped_line.rlike(r"\A(?:\|\||@@|!)"), "adblock")
        .when(stripped_line.startswith("*."), "wildcard")
        .when(stripped_line.startswith("<"), "markup")
        .when(stripped_line.contains("/"), "url")
        .otherwise("other")
    )


def convert_rule_to_domains(stripped_line: Column) -> Column:
    """Return the domains in a simple hosts, adblock or wildcard rule, or null for anything else."""
    fields = F.split(stripped_line, r"[ \t]+")
    hosts_pattern = rf"\A{HOSTS_ADDRESS}[ \t][ \t{DOMAIN_CHARACTER}]++\z"
    single_domain_pattern = rf"\A(?:\|\|{TOKEN}\^|\*\.{TOKEN})\z"
    return F.when(
        stripped_line.rlike(hosts_pattern), F.slice(fields, 2, F.size(fields))
    ).when(
        stripped_line.rlike(single_domain_pattern),
        F.array(F.regexp_extract(stripped_line, rf"\A..({TOKEN})", 1)),
    )
