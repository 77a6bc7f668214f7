"""DuckDB common table expressions (CTEs) shared by the SQL versions of the queries."""

import string

from hostsieve.operators import redirects
from hostsieve.queries.dataset import RUN_AT

RUN_TIMESTAMP_SQL = f"TIMESTAMPTZ '{RUN_AT.isoformat()}'"
DOMAIN_TOKEN_PATTERN = r"[\pL\pM\p{Nd}._-]+"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{FEFF}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def lower_ascii_sql(expr: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_domain_sql(domain: str) -> str:
    """Return SQL that normalizes a domain for matching: ASCII lowercase, no trailing dots."""
    return f"rtrim({lower_ascii_sql(domain)}, '.')"


def is_valid_name_sql(list_name: str) -> str:
    """Return a SQL predicate that checks whether a list name is valid."""
    return f"coalesce(regexp_full_match({list_name}, '[A-Za-z0-9_-]+'), false)"


def domain_suffixes_sql(domain: str) -> str:
    """Return SQL that unnests a domain into itself and all of its parent domains."""
    labels = f"string_split({domain}, '.')"
    return f"unnest([array_to_string({labels}[i:], '.') FOR i IN range(1, len({labels}) + 1)])"


def utc_day_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def hours(start: str, end: str) -> str:
    """Return SQL that computes the fractional hours between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


def _classify_lines_cte(cte_name: str, source_table: str) -> str:
    return f"""
{cte_name} AS (
    SELECT *, CASE WHEN kind = 'domain' THEN rest END AS domain
    FROM (
        SELECT *, CASE WHEN rest = '' THEN if(contains(line, '#'), 'comment', 'blank')
                       WHEN regexp_full_match(rest, '{DOMAIN_TOKEN_PATTERN}') THEN 'domain'
                       ELSE 'invalid' END AS kind
        FROM (
            SELECT DISTINCT *, trim(split_part(replace(line, chr(13), ''), '#', 1),
                                    ' ' || chr(9) || chr(11) || chr(12)) AS rest
            FROM {source_table})))"""


PUBLISHED = "published AS (SELECT DISTINCT list_name FROM published_lines)"

ENTRIES = f"""
entries AS (
    SELECT DISTINCT list_name, {trim_sql("line")} AS domain
    FROM published_lines WHERE domain <> '' AND NOT starts_with(domain, '#'))"""

RULES = f"""{ENTRIES},
rules AS (SELECT *, {normalize_domain_sql("domain")} AS rule FROM entries WHERE rule <> '')"""

SOURCES = """
sources AS (
    SELECT * FROM registry WHERE list_name IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY list_name))"""

# Requires WITH RECURSIVE. Redirect locations with dot segments are not supported.
DOWNLOADS = f"""{SOURCES},
answers AS (
    SELECT *, coalesce(http_status IN (301, 302, 303, 307, 308) AND location <> '', false) AS moves,
           if(contains(url, '://'), url, 'http://' || url) AS base
    FROM http_responses),
hops AS (
    SELECT list_name, url AS start, url, 0 AS n, 0::BIGINT AS spent, true AS lasts FROM sources
    UNION ALL
    SELECT list_name, start,
           CASE WHEN regexp_matches(location, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN ''
                WHEN location LIKE '//%' THEN regexp_extract(base, '^[^/]*')
                WHEN location LIKE '/%' THEN regexp_extract(base, '^[^/]*//[^/?]*')
                ELSE regexp_extract(base, '^[^?]*/') END || location,
           n + 1, spent + header_ms + body_ms, lasts AND http_status IN (301, 308)
    FROM hops JOIN answers USING (url) WHERE moves AND n < 50),
downloads AS (
    SELECT list_name, start AS url, if(moves, NULL, hops.url) AS final_url,
           if(moves, NULL, n) AS n_redirects, if(moves OR n = 0, NULL, lasts) AS is_permanent,
           CASE WHEN start IS NULL THEN '{redirects.NO_URL}'
                WHEN moves THEN '{redirects.TOO_MANY_REDIRECTS}'
                WHEN base IS NULL THEN '{redirects.UNREACHABLE}'
                WHEN a.http_status IS NULL THEN '{redirects.TRANSFER_INTERRUPTED}'
                WHEN spent + header_ms + body_ms > 120000 THEN '{redirects.TIMED_OUT}' END AS error,
           if(error IS NULL, a.http_status, NULL) AS http_status,
           if(error IS NULL, coalesce(a.body, ''), NULL) AS body
    FROM hops LEFT JOIN answers a USING (url) WHERE {is_valid_name_sql("list_name")}
    QUALIFY n = max(n) OVER (PARTITION BY list_name))"""

CREDITS = """
credits AS (
    SELECT list_name, coalesce(nullif(full_name, ''), list_name) AS name, license, license_url
    FROM registry QUALIFY pos = min(pos) OVER (PARTITION BY list_name))"""

MANIFEST = rf"""
heads AS (
    SELECT list_name, list({trim_sql("line")} ORDER BY line_no)[:4] AS head
    FROM (SELECT DISTINCT * FROM published_lines) GROUP BY list_name),
manifest AS (
    SELECT list_name,
           CASE WHEN starts_with(head[1], '# Blocklist: ') THEN head[1][14:] END AS header_name,
           CASE WHEN starts_with(head[2], '# Source: ') THEN head[2][11:] END AS url,
           CASE WHEN has_terms THEN regexp_extract(head[3], '(?s): (.*) \(', 1) END AS license,
           CASE WHEN has_terms THEN regexp_extract(head[3], '(?s).* \((.*)\)', 1)
           END AS license_url,
           CASE WHEN regexp_full_match(head[4], '# Processed: \d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN to_timestamp(epoch(try_strptime(head[4][14:], '%Y-%m-%dT%H:%M:%SZ')))
           END AS processed_at
    FROM (SELECT *, regexp_full_match(head[3], '(?s)# License: .* \(.*\)') AS has_terms
          FROM heads))"""

LINES = _classify_lines_cte("lines", "raw_lines")

VERDICTS = f"""{LINES},
verdicts AS (
    SELECT r.pos, r.list_name, count(l.line_no) AS n_lines,
           count(*) FILTER (l.kind = 'invalid') AS n_invalid,
           count(*) FILTER (l.kind = 'domain') AS n_domain_lines,
           CASE WHEN NOT {is_valid_name_sql("r.list_name")} THEN 'invalid_name'
                WHEN f.http_status IS DISTINCT FROM 200 THEN 'fetch_error'
                WHEN n_lines = 0 THEN 'empty'
                WHEN n_invalid > 0 THEN 'invalid_syntax'
                WHEN n_domain_lines = 0 THEN 'no_domains'
                ELSE 'ok' END AS verdict
    FROM registry r
    LEFT JOIN fetches f ON f.list_name = r.list_name
    LEFT JOIN lines l ON l.list_name = r.list_name
    WHERE NOT EXISTS (FROM registry later WHERE later.list_name = r.list_name AND later.pos > r.pos)
    GROUP BY r.pos, r.list_name, f.http_status),
accepted_lines AS (SELECT l.* FROM lines l JOIN verdicts USING (list_name) WHERE verdict = 'ok'),
rejected_lines AS (
    SELECT l.* FROM lines l JOIN verdicts USING (list_name) WHERE verdict = 'invalid_syntax'),
fresh AS (SELECT DISTINCT list_name, domain FROM accepted_lines WHERE kind = 'domain')"""

REFRESHED = f"""{VERDICTS}, {ENTRIES},
refreshed AS (
    SELECT * FROM fresh UNION ALL SELECT * FROM entries ANTI JOIN fresh USING (list_name))"""

PUBLISHED_AFTER_RUN = """
published AS (SELECT list_name FROM published_lines UNION SELECT list_name FROM fresh)"""

# Must be preceded by a `published` CTE, either PUBLISHED or PUBLISHED_AFTER_RUN.
PRESETS = f"""
preset_names AS (
    SELECT preset_id, preset, {trim_sql("element")} AS list_name,
           row_number() OVER (PARTITION BY preset_id ORDER BY min(place)) AS pos
    FROM (SELECT preset_id, preset, unnest(lists) AS element,
                 generate_subscripts(lists, 1) AS place FROM presets)
    WHERE list_name <> '' GROUP BY 1, 2, 3),
preset_members AS (
    SELECT *, bool_and(published AND {is_valid_name_sql("list_name")} AND pos <= 20)
              OVER (PARTITION BY preset_id) AS usable
    FROM (SELECT *, list_name IN (FROM published) AS published FROM preset_names)),
members AS (SELECT preset_id, pos, list_name FROM preset_members WHERE usable)"""

# Match a percent-encoded UTF-8 character, or the longest prefix of a truncated one (RFC 3629).
_UTF8_CONTINUATION = "%[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_UTF8_CONTINUATION})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[1-3]{_UTF8_CONTINUATION})"
)
_VALID_ESCAPE_PATTERN = (
    f"(?i)%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION}"
    f"|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
)
_INVALID_ESCAPE_PATTERN = f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|%[0-9A-F][0-9A-F]"


def _url_decode_sql(expr: str) -> str:
    return f"""array_to_string([
        CASE WHEN regexp_full_match(piece, '{_VALID_ESCAPE_PATTERN}') THEN url_decode(piece)
             WHEN piece LIKE '\\%_%' ESCAPE '\\' THEN chr(65533)
             ELSE replace(piece, '+', ' ') END
        FOR piece IN regexp_extract_all({expr}, '{_VALID_ESCAPE_PATTERN}|{_INVALID_ESCAPE_PATTERN}|[^%]+|%')], '')"""


REQUESTS = f"""
log AS (SELECT DISTINCT * FROM requests),
parameters AS (
    SELECT request_id, unnest(pieces) AS parameter, generate_subscripts(pieces, 1) AS place
    FROM (SELECT request_id, string_split(
              regexp_extract(split_part(url, '#', 1), '(?s)[?](.*)', 1), '&') AS pieces FROM log)),
asked AS (
    SELECT request_id, regexp_extract(arg_min(parameter, place), '(?s)=(.*)', 1) AS encoded
    FROM parameters WHERE {_url_decode_sql("split_part(parameter, '=', 1)")} = 'lists' GROUP BY 1),
names AS (
    SELECT request_id, {trim_sql("element")} AS list_name,
           row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS pos
    FROM (SELECT request_id, unnest(pieces) AS element, generate_subscripts(pieces, 1) AS place
          FROM (SELECT request_id, string_split({_url_decode_sql("encoded")}, ',') AS pieces FROM asked))
    WHERE list_name <> '' GROUP BY 1, 2),
screened AS (
    SELECT *,
           CASE WHEN method IS DISTINCT FROM 'GET' THEN 'method_not_allowed'
                WHEN n_lists = 0 THEN 'no_lists'
                WHEN n_lists > 20 THEN 'too_many_lists'
                WHEN illegal IS NOT NULL THEN 'invalid_name' END AS error,
           CASE WHEN error IS NULL THEN 200 WHEN error LIKE 'method%' THEN 405 ELSE 400
           END AS status,
           CASE error WHEN 'too_many_lists' THEN n_lists::VARCHAR
                      WHEN 'invalid_name' THEN illegal END AS detail
    FROM (SELECT request_id, requested_at, client_id, method, count(pos) AS n_lists,
                 list(list_name ORDER BY pos) AS lists,
                 arg_min(list_name, pos) FILTER (NOT {is_valid_name_sql("list_name")}) AS illegal
          FROM log LEFT JOIN names USING (request_id) GROUP BY ALL)),
passed AS (SELECT * FROM screened WHERE status = 200),
subscriptions AS (
    SELECT * FROM passed WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id
                               ORDER BY requested_at DESC, request_id DESC) = 1)"""

SERVED = f"""{REQUESTS}, {PUBLISHED},
not_found AS (
    SELECT request_id, string_agg(list_name, ',' ORDER BY pos) AS missing_lists
    FROM passed JOIN names USING (request_id) ANTI JOIN published USING (list_name) GROUP BY 1),
served AS (SELECT * FROM passed ANTI JOIN not_found USING (request_id))"""

VERSION_LINES = """
version_lines AS (
    SELECT list_name, run_id, line_no, line
    FROM (SELECT list_name, run_id, len(pieces) AS n_pieces, unnest(pieces) AS line,
                 generate_subscripts(pieces, 1) AS line_no
          FROM (SELECT DISTINCT list_name, run_id,
                       string_split(replace(body, chr(13), ''), chr(10)) AS pieces
                FROM feed_versions))
    WHERE line <> '' OR line_no < n_pieces)"""

VERSIONS = f"""{VERSION_LINES}, {_classify_lines_cte("version_kinds", "version_lines")},
version_verdicts AS (
    SELECT list_name, run_id, run_ts, count(DISTINCT domain) AS n_domains,
           CASE WHEN NOT {is_valid_name_sql("list_name")} THEN 'invalid_name'
                WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_error'
                WHEN count(line_no) = 0 THEN 'empty'
                WHEN bool_or(kind = 'invalid') THEN 'invalid_syntax'
                WHEN n_domains = 0 THEN 'no_domains'
                ELSE 'ok' END AS verdict
    FROM feed_versions LEFT JOIN version_kinds USING (list_name, run_id)
    GROUP BY list_name, run_id, run_ts, http_status),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY run_ts, run_id) AS n
    FROM version_verdicts WHERE verdict = 'ok'),
held AS (
    SELECT DISTINCT list_name, run_id, run_ts, n, domain
    FROM versions JOIN version_kinds USING (list_name, run_id) WHERE kind = 'domain')"""

CONNECTIONS = f"""
connections AS (SELECT DISTINCT *, {normalize_domain_sql("remote_host")} AS host FROM traffic),
connection_zones AS (SELECT *, {domain_suffixes_sql("host")} AS rule FROM connections WHERE host <> '')"""

HITS = f"""{RULES}, {CONNECTIONS},
hits AS (SELECT * FROM connection_zones JOIN rules USING (rule)),
blocked AS (
    SELECT conn_id, seen_at, client_id, process, host, arg_max(rule, length(rule)) AS rule,
           count(DISTINCT list_name) AS n_lists
    FROM hits GROUP BY ALL)"""

ALERT_STEPS = """
alert_steps AS (
    SELECT list_name, kind, run_id, run_ts, verdict <> 'ok' AS raised,
           lag(verdict <> 'ok', 1, false)
               OVER (PARTITION BY list_name, kind ORDER BY run_ts, run_id) AS was_open
    FROM (SELECT DISTINCT * FROM run_log)
    JOIN (VALUES ('fetch', 'fetch_error'), ('fetch', 'ok'),
                 ('format', 'invalid_syntax'), ('format', 'ok')) kinds(kind, verdict)
    USING (verdict))"""
