"""Tests for replaying downloads from synthetic recorded HTTP responses."""

import pytest
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.analytics.reliability import classify_redirected_sources
from hostsieve.functions.urls import resolve_url
from hostsieve.operators import redirects
from hostsieve.sources.downloads import replay_feeds
from tests.compare import assert_rows_equal
from tests.helpers import frame, recorded_plans

# Examples from RFC 3986, section 5.4: references resolved against the base "http://a/b/c/d;p?q".
URL_RESOLUTION_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_resolve_url_follows_rfc_3986(spark):
    cases = [
        ("http://a/b/c/d;p?q", *example) for example in URL_RESOLUTION_EXAMPLES.items()
    ]
    cases += [
        ("https://A:8?x/y", "g", "https://A:8/g"),
        ("a.test/b", "/c?to=http://d/", "http://a.test/c?to=http://d/"),
        ("http://a/b", "HTTPS://B/x/..//é", "HTTPS://B//é"),
    ]
    df = frame(spark, "base STRING, reference STRING", cases)
    assert_rows_equal(
        df.withColumn("target", resolve_url(F.col("base"), F.col("reference"))), cases
    )


@pytest.mark.parametrize("large", [False, True])
def test_replay_feeds_resolves_redirect_chains(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("as_if_large")
    body = "﻿é.test\r\n"
    base_url = "https://feeds.example/"
    responses = [(f"chain/{n}", 308, f"{n - 1}", "moved", 1, 1) for n in range(1, 71)]
    responses += [
        ("chain/0", 200, "/ignored", body, 0, 0),
        ("old/place/list", 301, "../../chain/./1", None, 0, 0),
        ("ping", 302, "//feeds.example/pong", None, 0, 0),
        ("pong", 303, f"{base_url}ping", None, 0, 0),
        ("just-in-time", 307, "/slow", None, 30_000, 30_000),
        ("just-too-late", 307, "/slow", None, 30_000, 30_001),
        ("slow", 200, None, None, 59_999, 1),
        ("stalled", 200, None, body, 2**63 - 1, 2**63 - 1),
        ("to-nowhere", 301, "/absent", None, 0, 0),
        ("to-broken", 301, "/broken", None, 0, 0),
        ("broken", None, "/chain/0", body, 0, 0),
        ("no-location", 302, "", "found", 0, 0),
        ("not-modified", 304, "/chain/0", None, 0, 0),
    ]
    outcomes = {
        "chain/0": (200, 12, None, 0, body),
        "chain/50": (200, 12, None, 50, body),
        "chain/51": (None, None, redirects.TOO_MANY_REDIRECTS, None, None),
        "chain/70": (None, None, redirects.TOO_MANY_REDIRECTS, None, None),
        "old/place/list": (200, 12, None, 2, body),
        "ping": (None, None, redirects.TOO_MANY_REDIRECTS, None, None),
        "just-in-time": (200, 0, None, 1, ""),
        "just-too-late": (None, None, redirects.TIMED_OUT, 1, None),
        "stalled": (None, None, redirects.TIMED_OUT, 0, None),
        "to-nowhere": (None, None, redirects.UNREACHABLE, 1, None),
        "to-broken": (None, None, redirects.TRANSFER_INTERRUPTED, 1, None),
        "no-location": (302, 5, None, 0, "found"),
        "not-modified": (304, 0, None, 0, ""),
        "Chain/0": (None, None, redirects.UNREACHABLE, 0, None),
    }
    sources = [
        ("list0", "replaced"),
        ("../illegal", f"{base_url}slow"),
        ("unaddressed", None),
    ]
    sources += [(f"list{n}", base_url + path) for n, path in enumerate(outcomes)]
    registry_df = frame(
        spark,
        schemas.REGISTRY,
        [(n, name, None, url) for n, (name, url) in enumerate(sources)],
    )
    responses_df = frame(
        spark,
        schemas.HTTP_RESPONSES,
        [(base_url + row[0], *row[1:]) for row in responses],
    )
    expected = [(base_url + path, *outcome) for path, outcome in outcomes.items()]
    expected.append((None, None, None, redirects.NO_URL, 0, None))

    with recorded_plans() as plans:
        downloads_df = replay_feeds(registry_df, responses_df, str(tmp_path))
    assert_rows_equal(
        downloads_df.drop("list_name", "final_url", "is_permanent"), expected
    )
    assert len(plans) <= 8 and "Arrow" not in "".join(plans)
    rerun_df = replay_feeds(registry_df, responses_df.limit(0), str(tmp_path))
    assert_rows_equal(rerun_df.drop("list_name", "final_url", "is_permanent"), expected)


def test_classifies_redirected_sources(spark, as_if_large, tmp_path):
    hops = {
        "https://old/": (301, "//mid/"),
        "https://mid/": (308, "//new/"),
        "https://away/": (301, "//mirror/"),
        "https://mirror/": (302, "/today"),
        "HTTPS://safe/": (301, "http://plain/"),
        "https://one/": (301, "//both/"),
        "https://two/": (301, "//both/"),
        "https://sold/": (301, "//parking/"),
        "https://loop/": (301, "/"),
    }
    feed_urls = [
        "https://new/",
        "https://mirror/today",
        "http://plain/",
        "https://both/",
    ]
    responses = [(url, *hop, None, 0, 0) for url, hop in hops.items()]
    responses += [(url, 200, None, "a.test", 0, 0) for url in feed_urls]
    responses.append(("https://parking/", 200, None, "<html>", 0, 0))
    expected = [
        ("https://old/", "https://new/", 2, True, "ok", 1, "update"),
        ("https://old/", "https://new/", 2, True, "ok", 1, "update"),
        ("https://away/", "https://mirror/today", 2, False, "ok", 1, "keep"),
        ("HTTPS://safe/", "http://plain/", 1, True, "ok", 1, "insecure"),
        ("https://one/", "https://both/", 1, True, "ok", 2, "shared"),
        ("https://two/", "https://both/", 1, True, "ok", 2, "shared"),
        ("https://sold/", "https://parking/", 1, True, "invalid_syntax", 1, "dead"),
        ("https://loop/", None, None, None, "fetch_error", None, "dead"),
    ]
    urls = [row[0] for row in expected] + ["https://new/", "https://absent/", None]
    registry_df = frame(
        spark, schemas.REGISTRY, [(n, f"l{n}", None, url) for n, url in enumerate(urls)]
    )
    downloads_df = replay_feeds(
        registry_df, frame(spark, schemas.HTTP_RESPONSES, responses), str(tmp_path)
    )
    assert_rows_equal(
        classify_redirected_sources(downloads_df).drop("list_name"), expected
    )
