"""Tests for config file parsing and validation. The malformed JSON samples are synthetic."""

import json

import pytest

from hostsieve.errors import EmptyConfigError, MalformedConfigError, ConfigNotFoundError
from hostsieve.operators import config
from hostsieve.sources.config import read_presets, read_registry
from tests.compare import assert_rows_equal
from tests.helpers import frame

CONFIG_TEXTS_BY_STATUS = {
    "missing": [None],
    "empty": [""],
    "ok": ["[]", " [ {} ]\n", '[{"a": 1, "a": 2}]', '[{"name": {"deep": [1e999]}}]'],
    "wrong_shape": [
        "{}",
        "1",
        "null",
        '"[]"',
        "[{}, null]",
        "[{}, 1]",
        '["{}"]',
        "[[{}]]",
    ],
    "invalid_json": [
        *(
            " ",
            "[",
            "[] []",
            "[]]",
            "[]}",
            "[],",
            '[],"b":1',
            "[{},]",
            "[{'a': 1}]",
            "[{a: 1}]",
        ),
        *(
            '[{"a": NaN}]',
            '[{"a": 01}]',
            '[{"a": "\t"}]',
            '[{"a": "\\x"}]',
            "\ufeff[]",
            "[/**/]",
        ),
    ],
}


def test_validation_accepts_only_strict_json_arrays_of_objects(spark):
    expected = [
        (content, status)
        for status, contents in CONFIG_TEXTS_BY_STATUS.items()
        for content in contents
    ]
    files_df = frame(spark, "content STRING", expected)
    assert_rows_equal(config.validate_files(files_df).drop("n_entries"), expected)


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, ConfigNotFoundError),
        ("", EmptyConfigError),
        ("{ no JSON", MalformedConfigError),
        ("{}", MalformedConfigError),
    ],
)
def test_invalid_registry_raises_specific_error(spark, tmp_path, content, error):
    path = tmp_path / "registry.json"
    if content is not None:
        path.write_text(content)
    with pytest.raises(error):
        read_registry(spark, str(path))


def test_registry_preserves_order_duplicates_and_nulls(spark, tmp_path):
    entries = [
        {"name": "b", "fullName": "Bé", "URL": "ignored"},
        {"name": "b", "license": ""},
        {},
    ]
    (tmp_path / "registry.json").write_text(json.dumps(entries))
    assert_rows_equal(
        read_registry(spark, str(tmp_path / "registry.json")),
        [
            (1, "b", "Bé", *[None] * 4),
            (2, "b", None, None, None, "", None),
            (3, *[None] * 6),
        ],
    )


def test_type_mismatch_in_one_preset_does_not_affect_others(spark, tmp_path):
    presets = [
        {"name": "Odd", "lists": "a"},
        {"name": "Fine", "description": "d", "lists": ["a"]},
    ]
    (tmp_path / "presets.json").write_text(json.dumps(presets))
    assert_rows_equal(
        read_presets(spark, str(tmp_path / "presets.json")),
        [(1, "Odd", None, None), (2, "Fine", "d", ["a"])],
    )
