"""Tests for parsing and validating list merge requests."""

import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve.functions.text import WHITE_SPACE
from hostsieve.operators import requests
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import frame

LIST_NAMES = [f"n{n}" for n in range(21)]
URLS_WITHOUT_LIST_NAMES = [None, "", "?lists=", "?lists=,,", "#?lists=a"]
REQUEST_CASES = [
    *[
        (method, "?lists=a", 405, "method_not_allowed", None)
        for method in ("POST", "get", None)
    ],
    *[("GET", url, 400, "no_lists", None) for url in URLS_WITHOUT_LIST_NAMES],
    (
        "GET",
        "?lists=" + ",".join([*LIST_NAMES[1:], "../x"]),
        400,
        "too_many_lists",
        "21",
    ),
    ("GET", "?lists=a,../../secret,b c", 400, "invalid_name", "../../secret"),
    ("GET", "?lists=a%252Cb", 400, "invalid_name", "a%2Cb"),
    ("GET", "?lists=z,a,A,z", 404, "missing_lists", "z,A"),
    ("POST", "?lists=z,a,A,z", 405, "method_not_allowed", None),
    ("GET", "?lists=" + ",".join(LIST_NAMES[1:]), 200, None, None),
    ("GET", "?lists=" + "a," * 21, 200, None, None),
    ("GET", "?lists=%20a%20,,,+b&lists=z", 200, None, None),
]

# Synthetic tokens used to generate deliberately malformed URLs.
URL_TOKENS = [
    *"?&=#aB,+%é",
    *"lists lists= %6Cists= %2 %2C %25 %C2%A0 %C3 %ED %A0 %F0%9F".split(),
]


def test_first_failed_validation_determines_outcome(spark):
    published_df = frame(
        spark, "list_name STRING", [(name,) for name in ["a", "b", *LIST_NAMES]]
    )
    requests_df = frame(spark, "method STRING, url STRING", REQUEST_CASES)
    assert_rows_equal(
        requests.outcomes(requests_df, published_df).drop("lists"), REQUEST_CASES
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(URL_TOKENS), max_size=9).map("".join), min_size=80
    )
)
def test_urls_are_decoded_like_form_data(spark, suffixes):
    urls = [
        (prefix + suffix,) for suffix in suffixes for prefix in ("/m?", "/m?lists=")
    ]
    for url, names in to_tuples(requests.normalize(frame(spark, "url STRING", urls))):
        assert names == brute_force.parse_requested_names(url)


def test_white_space_includes_all_unicode_separators():
    characters = map(chr, range(sys.maxunicode))
    separators = {c for c in characters if unicodedata.category(c).startswith("Z")}
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\ufeff")
