"""Tests for merging lists into ruleset documents and serving logged requests."""

import json

import pytest

from hostsieve import schemas
from hostsieve.errors import (
    ConfigNotFoundError,
    ListsNotFoundError,
    SelectionRejectedError,
)
from hostsieve.operators import merge
from hostsieve.plans import refresh, rulesets, serving
from hostsieve.settings import Publisher
from hostsieve.sources.list_files import SUFFIX
from hostsieve.sources.rulesets import read_rules, write_rulesets
from hostsieve.sources.store import ListStore
from hostsieve.sources.text_parts import concat_documents
from tests.compare import assert_rows_equal
from tests.helpers import (
    START,
    make_downloads,
    read_folder_contents,
    frame,
    make_lines_df,
    recorded_plans,
    make_registry_df,
    stopped_after_writing,
    write_parquet,
)

# Synthetic hand-edited files: unsorted, with duplicates, extra whitespace and special characters.
LISTS = {
    "a": "\ufeff# Blocklist: a\nz.example\r\nshared.example\n\nz.example\n"
    " \U00020000.example\nｚ.example",
    "_b": 'shared.example\n"quoted"\\.example\nShared.example # kept\n',
    "unregistered": "extra.example\n",
    "bare": "# Blocklist: bare\n",
    "empty": "",
}
REGISTRY = [
    {
        "name": "a",
        "fullName": 'List "Ä"',
        "license": "MIT",
        "license_url": "https://a.example",
    },
    {"name": "a", "fullName": "Not credited"},
    {"name": "_b", "fullName": "", "license": None, "license_url": ""},
]
PUBLISHER = Publisher("Me", "Mine.", "https://me.example")


@pytest.fixture
def build(spark, tmp_path):
    for name, text in LISTS.items():
        (tmp_path / f"{name}{SUFFIX}").write_bytes(text.encode())
    (tmp_path / "registry.json").write_text(json.dumps(REGISTRY))

    def build(selection: str, registry: str = "registry.json") -> str:
        output_path = tmp_path / "out" / "rules.json"
        paths = (str(tmp_path), str(tmp_path / registry), str(output_path))
        rulesets.build_ruleset(spark, selection, *paths, PUBLISHER)
        return output_path.read_bytes().decode()

    return build


def test_ruleset_is_sorted_union_with_attribution_header(spark, tmp_path, build):
    text = build(" _b,unregistered,,a,_b")
    header = {
        "description": "Merged blocklist containing: _b, unregistered, a",
        "name": "Dynamic Blocklist provided by Me",
        "upstream_blocklists": [
            {"name": "_b", "license_url": ""},
            {"name": 'List "Ä"', "license": "MIT", "license_url": "https://a.example"},
        ],
        "copyright": "Mine.",
        "source": "https://me.example",
    }
    domains = [
        '"quoted"\\.example',
        "Shared.example # kept",
        "extra.example",
        "shared.example",
    ]
    domains += ["z.example", "ｚ.example", "\U00020000.example"]
    rules = [
        {"action": "deny", "process": "any", "remote-domains": domain}
        for domain in domains
    ]
    assert json.loads(text) == {**header, "rules": rules}
    assert text.startswith(
        json.dumps(header, indent=2, ensure_ascii=False).removesuffix("\n}")
    )
    assert text.endswith('"any", "remote-domains": "\U00020000.example" }\n  ]\n}')
    actual_df = read_rules(spark, str(tmp_path / "out")).select("pos", "remote_domains")
    assert_rows_equal(actual_df, enumerate(domains, 1))


def test_invalid_utf8_bytes_are_replaced(tmp_path, build):
    (tmp_path / f"a{SUFFIX}").write_bytes(b"caf\xe9.example\n")
    assert json.loads(build("a"))["rules"][0]["remote-domains"] == "caf\ufffd.example"


def test_ruleset_without_rules_or_attribution_is_valid_json(build):
    document = json.loads(build("bare,empty"))
    assert (document["upstream_blocklists"], document["rules"]) == ([], [])


@pytest.mark.parametrize(
    ("selection", "error"),
    [
        (" , ", "no_lists"),
        (",".join("abcdefghijklmnopqrstu"), "too_many_lists"),
        ("a,../b", "invalid_name"),
    ],
)
def test_invalid_selection_is_rejected_before_reading_inputs(build, selection, error):
    with pytest.raises(SelectionRejectedError) as exc_info:
        build(selection, registry="absent.json")
    assert (exc_info.value.status, exc_info.value.error) == (400, error)


def test_reports_all_missing_lists_unless_registry_is_missing(tmp_path, build):
    with pytest.raises(ConfigNotFoundError):
        build("z,a", registry="absent.json")
    with pytest.raises(ListsNotFoundError) as exc_info:
        build("z,a,c")
    assert (exc_info.value.status, exc_info.value.names) == (404, ["z", "c"])
    assert not (tmp_path / "out").exists()


def test_part_files_concatenated_in_name_order_form_valid_json(
    spark, as_if_large, tmp_path
):
    sizes = {
        "_none.json": 0,
        "007": 1,
        "a=b 50%:é+.json": 2,
        "hot.json": 3000,
        "z.json": 40,
    }
    domains_by_file = {
        name: [f'{n:04}"\\.test' for n in range(size)] for name, size in sizes.items()
    }
    rows = [
        (name, domain)
        for name, domains in domains_by_file.items()
        for domain in domains[::-1] * 2
    ]
    selections_df = frame(
        spark,
        "file_name STRING, lists ARRAY<STRING>",
        [(name, ["a"]) for name in sizes],
    )
    headers_df = merge.add_ruleset_headers(
        selections_df, make_registry_df(spark, ["a"]), Publisher()
    )
    rules_df = frame(
        spark, "file_name STRING, domain STRING", [*rows, ("no header", "x")]
    )
    with recorded_plans() as plans:
        write_rulesets(headers_df, rules_df, str(tmp_path / "parts"))
    assert "Arrow" not in "".join(plans) and "SinglePartition" not in "".join(plans)

    partition_dirs = (tmp_path / "parts").glob("file_name=*")
    parts = [
        [part.read_text() for part in sorted(folder.glob("part-*"))]
        for folder in partition_dirs
    ]
    assert max(map(len, parts)) >= 5
    concat_documents(spark, str(tmp_path / "parts"), str(tmp_path / "files"))
    files = read_folder_contents(tmp_path / "files")
    assert sorted(map("".join, parts)) == sorted(f"{text}\n" for text in files.values())
    assert domains_by_file == {
        name: [rule["remote-domains"] for rule in json.loads(text)["rules"]]
        for name, text in files.items()
    }
    actual_df = read_rules(spark, str(tmp_path / "parts"), in_parts=True)
    expected = [
        (name, *rule)
        for name, domains in domains_by_file.items()
        for rule in enumerate(domains, 1)
    ]
    assert_rows_equal(actual_df.select("file_name", "pos", "remote_domains"), expected)


@pytest.mark.parametrize("selection", ["empty", "unregistered", "a,_b"])
def test_part_file_output_matches_single_file_output(
    spark, as_if_large, tmp_path, build, selection
):
    paths = str(tmp_path), str(tmp_path / "registry.json"), str(tmp_path / "parts")
    rulesets.build_ruleset(spark, selection, *paths, PUBLISHER, in_parts=True)
    parts = sorted((tmp_path / "parts").glob("part-*"))
    assert json.loads(b"".join(part.read_bytes() for part in parts)) == json.loads(
        build(selection)
    )


@pytest.fixture
def store(spark, tmp_path):
    store = ListStore(spark, str(tmp_path / "store"))
    refresh.import_lines(
        store, make_lines_df(spark, {"a": "x\ny", "b": "y\nz", "bare": "# none"})
    )
    return store


def test_presets_are_merged_from_refreshed_store_after_restart(spark, tmp_path, store):
    responses = {"a": "spoiled\n*.x", "new": "n"}
    run = refresh.RefreshRun(
        make_registry_df(spark, responses), make_downloads(spark, responses), START, 1
    )
    selections = [["new", "a"], ["bare"], ["a", "gone"], [], ["a/b"]]
    presets_df = frame(
        spark, schemas.PRESETS, [(n, None, None, s) for n, s in enumerate(selections)]
    )
    args = (store, run, presets_df, str(tmp_path / "out"))
    with stopped_after_writing("manifest"):
        rulesets.refresh_and_publish_presets(*args)
    report_df = rulesets.refresh_and_publish_presets(*args)
    assert_rows_equal(
        report_df.filter("file_name IS NULL").select("preset_id", "error", "detail"),
        [
            (2, "missing_lists", "gone"),
            (3, "no_lists", None),
            (4, "invalid_name", "a/b"),
        ],
    )
    assert {
        name: [rule["remote-domains"] for rule in json.loads(text)["rules"]]
        for name, text in read_folder_contents(tmp_path / "out").items()
    } == {"preset-0.json": ["n", "x", "y"], "preset-1.json": []}


def test_incremental_serving_processes_requests_once_and_reuses_rulesets(
    spark, tmp_path, store
):
    def append_and_serve(first_id: int, *selections: str) -> serving.ServingTables:
        rows = [
            (n, START, 1, "GET", f"?lists={s}")
            for n, s in enumerate(selections, first_id)
        ]
        write_parquet(
            tmp_path / "log" / f"{first_id}.parquet", schemas.REQUESTS, rows * 2
        )
        registry_df = make_registry_df(spark, ["b"])
        return serving.serve_request_log(
            str(tmp_path / "log"), store, registry_df, str(tmp_path / "out")
        )

    with stopped_after_writing("rules"):
        append_and_serve(0, "a,b", "bare")
    append_and_serve(2, "gone")
    append_and_serve(3, "b,a", "a,b")
    tables = append_and_serve(5)
    assert_rows_equal(
        tables.summary().select("request_id", "status", "n_rules"),
        [(0, 200, 3), (1, 200, 0), (2, 404, None), (3, 200, 3), (4, 200, 3)],
    )
    assert (tables.rules.read().count(), tables.headers.read().count()) == (3, 3)
    joined_df = tables.responses.read().join(tables.headers.read(), "header_id")
    rules_df = joined_df.filter("request_id = 3").join(
        tables.rules.read(), "ruleset_id"
    )
    assert_rows_equal(
        rules_df.select("upstream_blocklists.name", "domain"),
        [(["b"], d) for d in "xyz"],
    )
