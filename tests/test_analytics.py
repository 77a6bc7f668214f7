"""Tests for reports with no SQL equivalent, checked against brute-force implementations."""

import math
import random
import unicodedata
from statistics import fmean

import pytest

from hostsieve.analytics import coverage, domains, feed_quality
from hostsieve.operators import feeds
from hostsieve.queries.coverage import list_cover, list_trust
from hostsieve.queries.domains import idn_to_ascii, lookalike_clusters
from hostsieve.queries.traffic import suspicion_propagation
from hostsieve.scale.joins import BROADCAST_SETTING
from tests import brute_force
from tests.brute_force import normalize_domain
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import make_downloads, make_entries_df, make_registry_df, settings


@pytest.fixture
def lists(awkward_tables):
    return brute_force.parse_published_entries(awkward_tables["published_lines"])


def greedy_cover(lists: dict, max_lists: int) -> list[tuple]:
    n_domains, covered, selected = len(set().union(*lists.values())), set(), []
    while len(selected) < max_lists and len(covered) < n_domains:
        name = max(sorted(lists), key=lambda name: len(lists[name] - covered))
        n_new, covered = len(lists[name] - covered), covered | lists[name]
        selected.append(
            (len(selected) + 1, name, n_new, len(covered), len(covered) / n_domains)
        )
    return selected


def test_set_cover_stops_when_all_domains_are_covered(spark, awkward_dir, lists):
    assert_rows_equal(list_cover(spark, awkward_dir), greedy_cover(lists, 20))
    assert_rows_equal(coverage.greedy_set_cover(make_entries_df(spark, {})), [])


def test_set_cover_with_small_shortlist_matches_naive_greedy(spark):
    rng = random.Random(0)
    lists = {
        f"list{n}": set(map(str, rng.sample(range(150), rng.randrange(6, 10))))
        for n in range(40)
    }
    lists.update({f"copy{n}": lists["list0"] for n in range(6)})
    result = coverage.greedy_set_cover(
        make_entries_df(spark, lists), max_lists=10, shortlist=4
    )
    assert_rows_equal(result, greedy_cover(lists, 10))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_list_trust(spark, awkward_dir, lists, broadcast_bytes):
    def compute_support(name: str, domain: str, trust: dict) -> float:
        return 1 - math.prod(
            1 - trust[other]
            for other in lists
            if other != name and domain in lists[other]
        )

    trust = dict.fromkeys(lists, 0.5)
    for _ in range(10):
        trust = {
            n: 0.1 + 0.8 * fmean(compute_support(n, d, trust) for d in lists[n])
            for n in lists
        }
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_rows_equal(
            list_trust(spark, awkward_dir),
            [(n, len(lists[n]), trust[n]) for n in lists],
        )


def test_suspicion_propagation(spark, awkward_dir, awkward_tables, lists):
    malicious_domains = [
        d
        for name in lists
        if "malware" in name or "phishing" in name
        for d in lists[name]
    ]
    hosts_by_client, clients_by_host = {}, {}
    for _, _, client, _, host in awkward_tables["traffic"]:
        if client is not None and normalize_domain(host):
            hosts_by_client.setdefault(client, set()).add(normalize_domain(host))
            clients_by_host.setdefault(normalize_domain(host), set()).add(client)
    scores = {
        h: 0.0
        for h in clients_by_host
        if not any(brute_force.rule_matches_host(d, h) for d in malicious_domains)
    }
    for _ in range(10):
        client_scores = {
            c: fmean(scores.get(h, 1.0) for h in hosts_by_client[c])
            for c in hosts_by_client
        }
        scores = {
            h: 0.85 * fmean(client_scores[c] for c in clients_by_host[h])
            for h in scores
        }
    expected = [
        (host, len(clients_by_host[host]), score) for host, score in scores.items()
    ]
    assert_rows_equal(suspicion_propagation(spark, awkward_dir), expected)


def test_lookalike_clusters(spark, awkward_dir, lists):
    names = {
        normalize_domain(domain) for entries in lists.values() for domain in entries
    }
    sites = {".".join(name.split(".")[-2:]) for name in names if "." in name}
    clusters = brute_force.one_edit_components(
        site for site in sites if len(site) >= 10
    )
    expected = [(site, min(group), len(group)) for site, group in clusters.items()]
    assert_rows_equal(lookalike_clusters(spark, awkward_dir), expected)


def test_idn_to_ascii_round_trips_to_nfc_domains(spark, awkward_dir, lists):
    def decode_label(label: str) -> str:
        return (
            label[4:].encode().decode("punycode") if label.startswith("xn--") else label
        )

    rows = to_tuples(idn_to_ascii(spark, awkward_dir))
    idns = {
        domain
        for entries in lists.values()
        for domain in entries
        if not domain.isascii()
    }
    assert sorted(row[0] for row in rows) == sorted(idns)
    for domain, ascii_domain, _ in rows:
        decoded = ".".join(map(decode_label, ascii_domain.split(".")))
        assert ascii_domain.isascii()
        assert decoded == unicodedata.normalize("NFC", brute_force.lower_ascii(domain))


def test_idn_to_ascii_matches_known_encodings(spark):
    expected = [
        ("Bu\u0308cher..Example.", "xn--bcher-kva..example.", True),
        ("faß.example", "xn--fa-hia.example", True),
        ("ü." + "a" * 64, "xn--tda." + "a" * 64, False),
        ("ü" + ".a" * 124, "xn--tda" + ".a" * 124, False),
    ]
    entries_df = make_entries_df(
        spark, {"x": ["plain.example", *(row[0] for row in expected)]}
    )
    assert_rows_equal(domains.convert_idns_to_ascii(entries_df), expected)


def test_unrecoverable_lines_are_quarantined(spark):
    downloads = make_downloads(
        spark, {"x": "a\n0.0.0.0 a\tb # c\n@@||d^\n||e^\n*.f\n||g^$image\n# h"}
    )
    verdicts_df = feeds.verdicts(
        make_registry_df(spark, ["x"]), downloads.fetches, downloads.lines
    )
    recovered_df, quarantined_df = feed_quality.recover_rejected_domains(
        downloads.lines, verdicts_df
    )
    assert_rows_equal(recovered_df, [("x", name, name != "a") for name in "abef"])
    assert_rows_equal(quarantined_df, [("x", 3, "@@||d^"), ("x", 6, "||g^$image")])
