"""Tests for feed parsing and validation. All bodies are synthetic, some deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve import schemas
from hostsieve.operators import feeds, versions
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import START, make_downloads, frame, make_registry_df

CASES = {
    "plain": (
        "# top\nb.example\na.example\n  # aside\nc.example",
        "ok",
        "a.example b.example c.example",
    ),
    "scripts": (
        "münchen.example\n中国.example\nभारत.example\n",
        "ok",
        "münchen.example भारत.example 中国.example",
    ),
    "comments": (
        "a.example # why\nb.example#why\n\t c.example \t\n",
        "ok",
        "a.example b.example c.example",
    ),
    "crlf": ("a.example\r\nb.example\r\n", "ok", "a.example b.example"),
    "inner-cr": ("a.example\rb.example", "ok", "a.exampleb.example"),
    "repeats": (
        "b.example\na.example\nb.example # again\n",
        "ok",
        "a.example b.example",
    ),
    "blanks": ("\n   \na.example\n\n\n  \n", "ok", "a.example"),
    "lenient": ("192.0.2.1\n...\nlocalhost\n", "ok", "... 192.0.2.1 localhost"),
    "spellings": (
        "A.test\na.test\na.test.\nwww.a.test",
        "ok",
        "A.test a.test a.test. www.a.test",
    ),
    "only-comments": ("# one\n# two\n", "no_domains", ""),
    "lone-lf": ("\n", "no_domains", ""),
    "nothing": ("", "empty", ""),
    "adblock": ("good.example\n||bad.example^\n", "invalid_syntax", ""),
    "hosts": ("127.0.0.1 bad.example\n", "invalid_syntax", ""),
    "wildcard": ("*.bad.example\n", "invalid_syntax", ""),
    "path": ("bad.example/page\n", "invalid_syntax", ""),
    "bom": ("\ufeffa.example\n", "invalid_syntax", ""),
    "no-break-space": ("a.example\u00a0\n", "invalid_syntax", ""),
    "../outside": ("a.example\n", "invalid_name", ""),
    "newline\n": ("a.example\n", "invalid_name", ""),
}
EXPECTED_ENTRIES = [
    (name, domain) for name, case in CASES.items() for domain in case[2].split()
]


def test_each_feed_is_accepted_or_rejected_in_full_and_independently(spark):
    downloads = make_downloads(
        spark, {"gone": 404, **{name: case[0] for name, case in CASES.items()}}
    )
    registry = make_registry_df(spark, ["gone", "silent", *CASES])
    verdicts = feeds.verdicts(registry, downloads.fetches, downloads.lines)
    fetch_errors = [("gone", "fetch_error"), ("silent", "fetch_error")]
    assert_rows_equal(
        verdicts.drop("pos"),
        fetch_errors + [(name, case[1]) for name, case in CASES.items()],
    )
    assert_rows_equal(
        feeds.get_accepted_entries(downloads.lines, verdicts).distinct(),
        EXPECTED_ENTRIES,
    )


def test_whole_body_validation_returns_same_verdicts_and_domains(spark):
    rows = [(name, 1, START, 200, case[0]) for name, case in CASES.items()]
    downloads = frame(spark, schemas.FEED_VERSIONS, rows)
    verdicts = versions.validate_downloads(downloads).select("list_name", "verdict")
    assert_rows_equal(verdicts, [(name, case[1]) for name, case in CASES.items()])
    entries = versions.explode_domains(versions.get_accepted_versions(downloads))
    assert_rows_equal(entries.select("list_name", "domain"), EXPECTED_ENTRIES)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aB7.é\u0301  \t\v\r\n\n\n##*\x85\u2028", max_size=12), min_size=100
    )
)
def test_whole_body_validation_matches_line_by_line_reference(spark, bodies):
    rows = [("feed", n, START, 200, body) for n, body in enumerate(bodies)]
    validated = versions.validate_downloads(frame(spark, schemas.FEED_VERSIONS, rows))
    for body, verdict, domains in to_tuples(
        validated.select("body", "verdict", "domains")
    ):
        assert (verdict, sorted(domains or [])) == brute_force.validate_feed(body)


def test_validation_regexes_handle_very_long_lines(spark):
    bodies = ["a" * 500_000, "\U00020000é." * 100_000, "a" + " " * 500_000 + "b"]
    rows = [("feed", n, START, 200, body) for n, body in enumerate(bodies)]
    validated = versions.validate_downloads(frame(spark, schemas.FEED_VERSIONS, rows))
    assert_rows_equal(
        validated.select("run_id", "verdict"), enumerate(["ok", "ok", "invalid_syntax"])
    )


def test_sample_invalid_lines_returns_first_five_defanged(spark):
    downloads = make_downloads(
        spark, {"bad": "".join(f"ok.test\n||h{n}.test^\r\n" for n in range(7))}
    )
    lines = downloads.lines.union(downloads.lines)
    verdicts = feeds.verdicts(
        make_registry_df(spark, ["bad"]), downloads.fetches, lines
    )
    expected = [("bad", n + 1, 2 * n + 2, f"||h{n}[.]test^") for n in range(5)]
    assert_rows_equal(feeds.sample_invalid_lines(lines, verdicts), expected)
