"""Lenient URL parsing. Logged URLs are often malformed, which makes `parse_url` fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsieve.functions.hosts import lower_ascii

# Captures the five RFC 3986 URI components, each including its delimiter.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def form_decode(text: Column) -> Column:
    """URL-decode like a browser: `+` is a space, a lone `%` stays, invalid bytes become U+FFFD."""
    percent_escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java decodes an escaped surrogate to one replacement character; browsers emit one per byte.
    return F.url_decode(F.regexp_replace(percent_escaped, "(?i)%ED(?=%[AB])", "%FF"))


def get_query_parameter(url: Column, key: str) -> Column:
    """Return the first decoded value for `key` (ASCII letters only), or empty if it is absent."""
    key_pattern = "".join(f"(?:{letter}|(?i:%{ord(letter):02X}))" for letter in key)
    query_start, preceding_params = r"\A[^?#]*+\?", "(?:[^#]*?&)??"
    pattern = rf"{query_start}{preceding_params}{key_pattern}(?:=([^&#]*+)|[&#]|\z)"
    value = F.regexp_extract(url, pattern, 1)
    return F.when(url.contains("%") | url.contains("+"), form_decode(value)).otherwise(
        value
    )


def url_host(url: Column) -> Column:
    """Return the lowercased host after the first `://`, or an empty string if there is none."""
    return lower_ascii(F.regexp_extract(url, "://([^/:?#]*)", 1))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against `base` per RFC 3986, without further normalization.

    A base without a scheme defaults to HTTP.
    """
    base = F.when(base.contains("://"), base).otherwise(
        F.concat(F.lit("http://"), base)
    )
    scheme, authority, path, query, fragment = _split_url(reference)
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base)
    overrides_host = (scheme != "") | (authority != "")
    inherits_path = ~overrides_host & (path == "")
    base_dir = F.when(base_path == "", "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    merged_path = F.when(overrides_host | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(overrides_host, authority).otherwise(base_authority),
        F.when(inherits_path, base_path).otherwise(_remove_dot_segments(merged_path)),
        F.when(inherits_path & (query == ""), base_query).otherwise(query),
        fragment,
    )


def _split_url(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(1)))
        pushed = F.array_append(stack, segment)
        return (
            F.when(segment == ".", stack)
            .when(segment == "..", popped)
            .otherwise(pushed)
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
