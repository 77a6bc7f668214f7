"""Tests for the tamper exposure query. All feeds and injected domains are synthetic."""

import pytest

from hostsieve import schemas
from hostsieve.queries.history import tamper_exposure
from tests.compare import assert_rows_equal
from tests.helpers import at, write_parquet


def compute_exposure(spark, data_dir, client_requests: list[tuple]):
    """Write the input tables and run `tamper_exposure` for the given (client, hour, lists) requests.

    The `ads` list contains `bank.test` until hour 10 and again from hour 30 to 40, and
    `shop.test` from hour 10 to 20.
    """
    published = [
        ("ads", 1, " bank.test"),
        ("ads", 2, "ad.test"),
        ("clean", 1, "bank.test"),
    ]
    archive = [
        ("ads", 1, at(hours=10), 200, "ad.test\nshop.test # new\nBANK.test"),
        ("ads", 2, at(hours=15), 503, "ad.test"),
        ("ads", 3, at(hours=20), 200, "ad.test\nshop.test\nbrief.test"),
        ("ads", 4, at(hours=20), 200, "ad.test"),
        ("ads", 0, at(hours=30), 200, "bank.test"),
        ("ads", 6, at(hours=40), 200, "ad.test"),
        ("unpublished", 1, at(), 200, "bank.test"),
    ]
    injected_domains = ["bank.test", "shop.test", "shop.test", "brief.test", None]
    reports = [
        (n, "ads", domain, at(days=9)) for n, domain in enumerate(injected_domains)
    ]
    reports += [(8, None, "ad.test", at()), (9, "unpublished", "bank.test", at())]
    request_log = [
        (n, at(hours=hour), client, "GET", f"/?lists={lists}")
        for n, (client, hour, lists) in enumerate(client_requests)
    ]
    write_parquet(data_dir / "published_lines.parquet", schemas.LINES, published * 2)
    write_parquet(
        data_dir / "reviewed_versions.parquet", schemas.REVIEWED_VERSIONS, archive * 2
    )
    write_parquet(data_dir / "tamper_reports.parquet", schemas.TAMPER_REPORTS, reports)
    write_parquet(data_dir / "requests.parquet", schemas.REQUESTS, request_log * 2)
    return tamper_exposure(spark, str(data_dir))


@pytest.mark.parametrize("large", [False, True])
def test_exposure_uses_list_version_as_of_request_time(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("as_if_large")
    client_requests = [
        (1, 9, "ads"),
        (1, 10, "clean,ads"),
        (1, 16, "ads"),
        (1, 20, "ads"),
        (1, 35, "ads"),
    ]
    client_requests += [
        (2, 5, "ads"),
        (2, 6, "ads,unpublished"),
        (2, 7, "../x"),
        (2, 8, "clean"),
    ]
    client_requests += [
        (3, 12, "clean"),
        (3, 12, "ads"),
        (4, 12, "ads"),
        (4, 12, "clean"),
    ]
    client_requests += [(None, 5, "ads"), (5, 5, "clean"), (5, 40, "ads")]
    expected = [
        (1, "bank.test", 2, 9, 35, None),
        (1, "shop.test", 2, 10, 16, 20),
        (2, "bank.test", 1, 5, 5, 8),
        (3, "shop.test", 1, 12, 12, None),
        (4, "shop.test", 1, 12, 12, 12),
    ]
    assert_rows_equal(
        compute_exposure(spark, tmp_path, client_requests),
        [
            (client, "ads", domain, n, *(hour and at(hours=hour) for hour in hours))
            for client, domain, n, *hours in expected
        ],
    )


def test_exposure_for_client_whose_requests_span_all_partitions(
    spark, as_if_large, tmp_path
):
    client_requests = [(7, step / 100, "ads") for step in range(4500)]
    assert_rows_equal(
        compute_exposure(spark, tmp_path, client_requests),
        [
            (7, "ads", "bank.test", 2000, at(), at(hours=39.99), at(hours=40)),
            (7, "ads", "shop.test", 1000, at(hours=10), at(hours=19.99), at(hours=20)),
        ],
    )
