"""End-to-end CLI tests, from feed files to generated rulesets."""

import json

import pytest

from hostsieve import schemas
from hostsieve.cli import main
from hostsieve.sources.store import get_alert_table
from tests.helpers import at, read_folder_contents, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `~` to `tmp_path` and parses stdout as JSON lines."""
    (tmp_path / "feeds").mkdir()
    for name, text in {
        "a": "y.test\nx.test",
        "_b": "z.test\r\n",
        "bad": "||x^\n",
    }.items():
        (tmp_path / "feeds" / f"{name}.txt").write_text(text)
    sources = [
        {"name": name, "url": f"https://feeds.example/{name}"}
        for name in ("a", "_b", "bad")
    ]
    (tmp_path / "registry.json").write_text(json.dumps(sources))

    def run_command(command: str) -> list[dict]:
        assert main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def read_rule_domains(path) -> list[str]:
    return [rule["remote-domains"] for rule in json.loads(path.read_text())["rules"]]


def test_refresh_merge_import_and_export(run, tmp_path):
    rejected = run("refresh ~/registry.json ~/lists --feeds ~/feeds --at 2025-01-01")
    assert rejected == [{"pos": 3, "list_name": "bad", "verdict": "invalid_syntax"}]
    run("merge _b,a ~/lists ~/registry.json ~/rules.json")
    assert read_rule_domains(tmp_path / "rules.json") == ["x.test", "y.test", "z.test"]
    run("import ~/lists ~/store")
    run("export ~/store ~/again")
    assert read_folder_contents(tmp_path / "again") == read_folder_contents(
        tmp_path / "lists"
    )


def test_store_lifecycle(run, tmp_path):
    report = run("daily ~/registry.json ~/store 1 --feeds ~/feeds --at 2025-01-01")
    assert sorted(row["outcome"] for row in report) == ["absent", "created", "created"]
    versions = [("a", day, at(days=day), 200, f"day{day}.test") for day in (2, 3)]
    write_parquet(tmp_path / "versions" / "1.parquet", schemas.FEED_VERSIONS, versions)
    run("follow ~/versions ~/store ~/checkpoint")
    run(f"rollback ~/versions ~/store {at(days=2).isoformat()}")
    (tmp_path / "presets.json").write_text('[{"name": "Both", "lists": ["a", "_b"]}]')
    run("presets ~/presets.json ~/store ~/registry.json ~/presets")
    assert read_rule_domains(tmp_path / "presets" / "preset-1.json") == [
        "day2.test",
        "z.test",
    ]
    write_parquet(
        tmp_path / "log.parquet", schemas.REQUESTS, [(1, at(), 1, "GET", "?lists=a")]
    )
    assert run("serve ~/log.parquet ~/store ~/registry.json ~/answers") == [
        {"status": 200, "n": 1}
    ]


def test_recorded_responses_produce_alerts_and_multipart_ruleset(spark, run, tmp_path):
    base_url = "https://feeds.example"
    responses = [
        (f"{base_url}/a", 301, "/new", None, 0, 0),
        (f"{base_url}/new", 200, None, "n.test", 0, 0),
    ]
    write_parquet(tmp_path / "responses.parquet", schemas.HTTP_RESPONSES, responses)
    options = "--recorded ~/responses.parquet --notify @keeper"
    rejected = run(f"publish ~/registry.json ~/lists ~/state 1 {options}")
    assert sorted(row["list_name"] for row in rejected) == ["_b", "bad"]
    alerts = get_alert_table(spark, str(tmp_path / "state" / "alerts")).read().collect()
    assert [alert.body.split()[-1] for alert in alerts] == ["@keeper"] * 2
    run("merge a ~/lists ~/registry.json ~/parts --parts")
    ruleset_json = "".join(
        part.read_text() for part in sorted((tmp_path / "parts").glob("part-*"))
    )
    assert [rule["remote-domains"] for rule in json.loads(ruleset_json)["rules"]] == [
        "n.test"
    ]


def test_query_saves_result_as_parquet(
    spark, run, tmp_path, awkward_dir, awkward_tables
):
    run(f"query config_check {awkward_dir} --save ~/result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert saved_df.count() == len(awkward_tables["config_files"])


def test_missing_registry_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(["refresh", str(tmp_path / "absent.json"), str(tmp_path / "lists")]) == 1
    )
    assert "does not exist" in capsys.readouterr().err
