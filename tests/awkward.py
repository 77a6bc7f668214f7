"""Edge-case data for every table, with ties, duplicates, nulls and malformed text.

All data is synthetic, including the corrupted lines and JSON files. Values are drawn from small
pools so that otherwise rare collisions occur often.
"""

import json
import random
from pathlib import Path

from hostsieve import schemas
from tests.helpers import at, write_parquet

SCHEMAS = {
    "registry": schemas.REGISTRY,
    "presets": schemas.PRESETS,
    "config_files": schemas.CONFIG_FILES,
    "fetches": schemas.FETCHES,
    "raw_lines": schemas.LINES,
    "published_lines": schemas.LINES,
    "feed_versions": schemas.FEED_VERSIONS,
    "run_log": schemas.RUN_LOG,
    "alert_issues": schemas.ALERT_ISSUES,
    "requests": schemas.REQUESTS,
    "traffic": schemas.TRAFFIC,
    "allowlist": schemas.ALLOWLIST,
    "http_responses": schemas.HTTP_RESPONSES,
    "reviewed_versions": schemas.REVIEWED_VERSIONS,
    "tamper_reports": schemas.TAMPER_REPORTS,
}

PUBLISHED_NAMES = [
    *(
        "veltrop-full",
        "ombrask-ads",
        "ombrask-malware",
        "drevlin-tracking",
        "ulmerin-ads",
    ),
    *("ulmerin-phishing", "_house", "0042", "Ads", "ads", "ads-malware", "a", "b", "c"),
]
UNPUBLISHED_NAMES = ["new-ads", "adz", "_mouse", "42"]
INVALID_LIST_NAMES = ["../up", "two words", "", "a\n", "é"]

EDGE_CASE_DOMAINS = [
    *("test", "ab.test", "cab.test", "x.ab.test", "y.x.ab.test", "AB.test", "ab.test."),
    *("ab.test..", ".ab.test", "a..test", "...", "."),
    *("192.0.2.1", "localhost", "-a.example", "a-.example"),
    *(
        "münchen.example",
        "mu\u0308nchen.example",
        "MÜNCHEN.example",
        "中国.example",
        "भारत.example",
    ),
    *(
        "\U00020000.example",
        "ｚ.example",
        "straße.example",
        "x" * 64 + ".example",
        "a." * 130 + "b",
    ),
]
PLAIN_DOMAINS = [
    f"{sub}site{n}.example" for n in range(25) for sub in ("", "www.", "a.www.")
]
INVALID_LINES = [
    *(
        "0.0.0.0 a.example\tb.example",
        "127.0.0.1 c.example # why",
        "0.0.0.0 a/b",
        "||d.example^",
    ),
    *(
        "@@||e.example^",
        "||f.example^$third-party",
        "! title",
        "*.g.example",
        "*.",
        "<html>",
    ),
    *(
        "https://h.example/x",
        "two words",
        "\ufeffi.example",
        "j.example\u00a0",
        "k\u2028l",
        "::1",
    ),
]
LINE_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "  {}\t",
    "{}\r",
    "{} # note",
    "{}#\u2028x y",
    "\v{}\f",
    "\r{}",
]
BLANK_AND_COMMENT_LINES = ["", "  ", "\r", "# comment", "  #", "#\ufeff *"]
TIMESTAMPS = ["2025-03-01T03:10:00Z"] * 3 + ["2025-02-30T03:00:00Z", "x"]
URL_TEMPLATES = [
    *["?lists={}"] * 12,
    *(
        "?v=1&lists={}&lists=a",
        "?%6Cist%73={}",
        "?lists=+{}%C2%A0,,",
        "?lists={}#lists=b",
    ),
    *(
        "?lists&lists={}",
        "#?lists={}",
        "?x=?lists={}",
        "?Lists={}",
        "?lists={},50%",
        "?lists={}=1",
    ),
    *(
        "?lists={},%FF%E2%82",
        "?lists={}%252Ca",
        "?lists={}%2Ca",
        "?lists={},%ED%A0%80",
        "{}",
    ),
]
VERDICTS = [
    "ok",
    "ok",
    "fetch_error",
    "fetch_error",
    "invalid_syntax",
    "empty",
    "OK",
    None,
]
CLIENT_IDS = [None, -1, 0, 1, 1, 1, *range(2, 12)]


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each table that satisfy only that table's guaranteed constraints."""
    rng = random.Random(seed)
    tables_allowing_duplicates = {
        "raw_lines": _make_raw_lines(rng),
        "published_lines": _make_published_lines(rng),
        "feed_versions": _make_feed_versions(rng),
        "run_log": _make_run_log(rng),
        "requests": _make_requests(rng),
        "traffic": _make_traffic(rng),
    }
    tables = {
        **{
            name: rows + rng.choices(rows, k=len(rows) // 8)
            for name, rows in tables_allowing_duplicates.items()
        },
        "registry": _make_registry(rng),
        "presets": _make_presets(rng),
        "config_files": _make_config_files(rng),
        "fetches": [
            (name, rng.choice([200] * 12 + [404, 206, None]))
            for name in PUBLISHED_NAMES[:-1]
            + UNPUBLISHED_NAMES
            + INVALID_LIST_NAMES
            + ["gone"]
        ],
        "alert_issues": _make_alert_issues(rng),
        "allowlist": [
            (
                n,
                rng.choice([None, *CLIENT_IDS]),
                _make_host(rng),
                at(hours=rng.randrange(40)),
            )
            for n in range(60)
        ],
        "http_responses": [
            ("https://one.example/a", 301, "b?é", None, 60_000, 0),
            (
                "https://one.example/b?é",
                200,
                "/ignored",
                "b.test\r\na.test # why",
                59_000,
                1000,
            ),
            ("HTTP://ONE.example:80", 200, None, "a.test", 1, 120_000),
            ("two.example", 302, "//two.example/loop", None, 0, 0),
            ("http://two.example/loop", 307, "/loop", None, 0, 0),
        ],
    }
    return {
        name: rng.sample(rows, len(rows)) for name, rows in tables.items()
    } | _make_reviews(rng)


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> None:
    """Write each table as two Parquet files so that duplicates span partitions."""
    for name, rows in tables.items():
        for part in (0, 1):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, SCHEMAS[name], rows[part::2])


def _make_domains(rng):
    edge_cases = rng.sample(EDGE_CASE_DOMAINS[1:], rng.randrange(6))
    return edge_cases + rng.sample(PLAIN_DOMAINS[:30], rng.randrange(14))


def _make_host(rng):
    return rng.choice(
        [None, "", " ab.test", "Z.Y.X.AB.TEST.", *EDGE_CASE_DOMAINS, *PLAIN_DOMAINS]
    )


def _make_feed(rng, domains):
    lines = [
        rng.choice(LINE_TEMPLATES).format(domain)
        for domain in domains + domains[: rng.randrange(3)]
    ]
    lines += rng.sample(BLANK_AND_COMMENT_LINES, rng.randrange(3))
    if rng.random() < 0.25:
        lines += rng.choices(INVALID_LINES, k=rng.choice([1, 12]))
    return rng.sample(lines, len(lines))


def _number_lines(rng, list_name, lines):
    line_numbers = sorted(rng.sample(range(-9000, 40_000), len(lines)))
    return [(list_name, line_no, line) for line_no, line in zip(line_numbers, lines)]


def _make_raw_lines(rng):
    feeds = {
        name: _make_feed(rng, _make_domains(rng))
        for name in PUBLISHED_NAMES + UNPUBLISHED_NAMES + INVALID_LIST_NAMES
    }
    feeds.update({"a": [], "b": ["# nothing", "\r"]})
    return [
        row for name, lines in feeds.items() for row in _number_lines(rng, name, lines)
    ]


def _make_published_lines(rng):
    domains_by_list = {
        name: _make_domains(rng) for name in PUBLISHED_NAMES + INVALID_LIST_NAMES[:2]
    }
    domains_by_list.update(
        {
            "a": [],
            "b": domains_by_list["ads"],
            "c": domains_by_list["ads"],
            "Ads": domains_by_list["ads"][1:],
        }
    )
    domains_by_list["_house"] += [
        '"quoted"\\.example',
        "k.example # kept",
        "mid\rline",
        "\x85next.example",
    ]
    rows = []
    for name, domains in domains_by_list.items():
        header = [
            rng.choice(["", "\ufeff"]) + f"# Blocklist: {name}",
            rng.choice(
                ["# Source: https://one.example/a"] * 4
                + ["# Source: null", "# Source: "]
            ),
            "# License: "
            + rng.choice(["MIT (Unknown)"] * 4 + [" ()", "A (b) (c (d))", "MIT"]),
            "# Processed: " + rng.choice(TIMESTAMPS),
        ]
        padded = [
            rng.choice(["{}", "{}", "{}\r", "\u00a0{}\u3000"]).format(d)
            for d in domains
        ]
        body = (
            sorted(padded)
            + padded[: rng.randrange(2)]
            + rng.sample(BLANK_AND_COMMENT_LINES, rng.randrange(2))
        )
        rows += _number_lines(rng, name, header[rng.choice([0, 0, 0, 1]) :] + body)
    return rows


def _make_feed_versions(rng):
    rows = []
    for name in PUBLISHED_NAMES[4:9] + ["new-ads", "../up"]:
        domains = _make_domains(rng)
        for step, run_id in enumerate(rng.sample(range(-5, 30), 14)):
            retained = rng.sample(
                domains, int(len(domains) * rng.choice([1, 1, 0.9, 0.7, 0.1]))
            )
            domains = retained + rng.sample(
                PLAIN_DOMAINS[20:] + EDGE_CASE_DOMAINS, rng.choice([0, 2, 4, 25])
            )
            text = "\n".join(_make_feed(rng, domains))
            body = rng.choice([text] * 8 + [text + "\n"] * 8 + [None, "", "\r\r", "\n"])
            run_ts = at(
                days=step // 2 * 3 + (10 if name == "new-ads" else 0),
                hours=step % 3 // 2,
            )
            status = rng.choice([200] * 12 + [503, None])
            rows.append(
                (name, run_id, run_ts, status, body, at(days=rng.randrange(40)))
            )
    return rows + [
        (f"{prefix}-mirror", *row[1:]) for row in rows[:14] for prefix in "az"
    ]


def _make_reviews(rng):
    names = PUBLISHED_NAMES[:6] + ["new-ads", "../up"]
    versions = [
        (
            name,
            run_id,
            at(minutes=500 * rng.randrange(6)),
            200,
            "\n".join(_make_feed(rng, _make_domains(rng))),
        )
        for name in names
        for run_id in rng.sample(range(-5, 30), 8)
    ]
    reports = [
        (n, rng.choice([None, *names]), _make_host(rng), at()) for n in range(300)
    ]
    return {"reviewed_versions": versions + versions[::7], "tamper_reports": reports}


def _make_run_log(rng):
    return [
        (
            (name, run_id, at(hours=24 * rng.randrange(16)), rng.choice(VERDICTS))
            if run_id % 9
            else (name, run_id, at(hours=run_id), "fetch_error")
        )
        for name in PUBLISHED_NAMES + INVALID_LIST_NAMES[:1]
        for run_id in rng.sample(range(30), rng.randrange(1, 30))
    ]


def _make_selection(rng):
    names = rng.sample(PUBLISHED_NAMES[: rng.choice([5, None])], rng.randrange(1, 5))
    oversized_selection = [f"list{n}" for n in range(21)]
    return rng.choice(
        [names] * 12
        + [
            names + rng.sample(UNPUBLISHED_NAMES, 2),
            names * 21,
            oversized_selection,
            [],
        ]
    )


def _make_requests(rng):
    rows = []
    for request_id in range(-3, 200):
        url = "https://rules.example/" + rng.choice(URL_TEMPLATES).format(
            ",".join(_make_selection(rng))
        )
        method = rng.choice(["GET"] * 20 + ["get", "POST", None])
        request_fields = (
            at(minutes=100 * rng.randrange(30)),
            rng.choice(CLIENT_IDS),
            method,
        )
        rows.append((request_id, *request_fields, rng.choice([url] * 30 + [None])))
    return rows


def _make_traffic(rng):
    def make_timestamp():
        seconds = rng.choice([0, 0, 150, 300, 600, 900.000001, 1200])
        return at(minutes=500 * rng.randrange(5), seconds=seconds)

    processes = [None, "(unknown)", "mail", "Mail", ""]
    return [
        (
            n,
            make_timestamp(),
            rng.choice(CLIENT_IDS),
            rng.choice(processes),
            _make_host(rng),
        )
        for n in range(-3, 600)
    ]


def _make_source(rng):
    edge_case_urls = ["HTTP://ONE.example:80", "two.example", "x://", "", None]
    urls = ["https://one.example/a"] * 6 + edge_case_urls
    texts = [None, "", 'Ünï "code" \\']
    licenses = ["MIT", "MIT", "mit", "Unknown", "", None]
    return [rng.choice(pool) for pool in (texts, urls, texts, licenses, texts)]


def _make_registry(rng):
    names = (
        PUBLISHED_NAMES[:5]
        + PUBLISHED_NAMES[6:]
        + UNPUBLISHED_NAMES
        + INVALID_LIST_NAMES
        + PUBLISHED_NAMES[:3]
        + [None, None]
    )
    return [
        (pos, name, *_make_source(rng))
        for pos, name in zip(rng.sample(range(99), 99), names)
    ]


def _make_presets(rng):
    edge_cases = [
        None,
        [],
        ["a"],
        [" _house", None, "0042\t", "", "_house"],
        ["../up"],
        ["new-ads", "b"],
    ]
    selections = edge_cases + [_make_selection(rng) for _ in range(5)]
    return [
        (n, rng.choice(["Same", None]), None, lists)
        for n, lists in enumerate(selections)
    ]


def _make_config_files(rng):
    registry_keys = ("name", "fullName", "url", "description", "license", "license_url")
    names = [None, "a", "b", "c", " a"]
    malformed_json = [
        None,
        "",
        " ",
        "{}",
        "[1]",
        "[{},null]",
        "[{},]",
        "[] []",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    rows = []
    for file_id in range(70):
        kind = rng.choice(["registry", "registry", "presets", "other"])
        items = [
            (
                {
                    "name": rng.choice(names),
                    "lists": rng.choice([rng.choices(names, k=3), None, "a"]),
                }
                if kind == "presets"
                else {
                    **dict(zip(registry_keys, (rng.choice(names), *_make_source(rng)))),
                    "URL": [1],
                }
            )
            for _ in range(rng.randrange(4))
        ]
        text = json.dumps(items, indent=rng.choice([None, 2]))
        content = rng.choice(
            [text, f"\n{text} ", text[:-1], rng.choice(malformed_json), text]
        )
        rows.append(
            (file_id, rng.choice("xy"), kind, at(days=rng.randrange(6)), content)
        )
    return rows


def _make_alert_issues(rng):
    title_prefixes = [
        "Error fetching blocklist: ",
        "Invalid Blocklist Format: ",
        "error fetching blocklist: ",
    ]
    return [
        (
            n,
            rng.choice(title_prefixes) + rng.choice(PUBLISHED_NAMES),
            None,
            rng.choice(["open", "closed"]),
            at(),
        )
        for n in range(50)
    ]
