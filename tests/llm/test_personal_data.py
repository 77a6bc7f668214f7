"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import random

import pytest

from hostsieve.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.compare import assert_rows_equal
from tests.llm.brute_force import bootstrap_confidences, find_seed_spans
from tests.llm.corpus import documents

SEEDS_ONLY = BootstrapConfig(iterations=0)


def found(spark, rows, config=BootstrapConfig()) -> list[tuple]:
    result = find_personal_data(documents(spark, rows), config).collect()
    spans = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans]) for row in result
    ]
    return sorted(spans, key=str)


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "192.0.2.7",
        "a.b@mail.example",
        "256",
    ]
    fragments += [*"@.+- (é😀\n0_", "007", "x", ".example"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(400)
    ]
    rows += [
        (400, "a@b.example_c@d.example"),
        (401, "0000255.1.02.3 1.2.3.4.5.6.7.8"),
        rows[7],
    ]
    rows += [(402, None), (403, ""), (None, "192.0.2.1"), (400, "+378282246310005")]
    expected = [(doc_id, find_seed_spans(text)) for doc_id, text in rows]
    assert found(spark, rows, SEEDS_ONLY) == sorted(expected, key=str)


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    prefixes = [
        "a" * 300_000,
        "1 " * 150_000,
        "1" * 300_000,
        "a." * 150_000,
        "+1" + "-" * 300_000,
    ]
    rows = [(n, prefix + ", x@y.example") for n, prefix in enumerate(prefixes)] + [
        (5, "x@y" + ".z" * 99_999)
    ]
    expected = [
        (n, [("email", len(prefix) + 2, len(prefix) + 13)])
        for n, prefix in enumerate(prefixes)
    ]
    assert found(spark, rows) == [*expected, (5, [("email", 0, 200_001)])]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, as_if_large
):
    texts = [f"Please ring +44 20 7946 00{n:02}" for n in range(40)]
    texts += [f"please ring 020 7946 01{n:02}" for n in range(14)]
    texts += [f"Fax: 020 7946 01{n:02}" for n in range(14)]
    texts += ["fax (020) 7946-0999"]
    # A context word is not evidence if it occurs with every PII kind or only in duplicate texts.
    texts += [f"see 192.0.2.{n} see a{n}@mail.example" for n in range(20)]
    texts += ["order +44 20 7946 0500"] * 30
    texts += ["see ISO-12345, order 12345678, please ring 42"]

    def discover_identifiers(config: BootstrapConfig) -> dict:
        return {
            doc_id: texts[doc_id][start:end]
            for doc_id, spans in found(spark, enumerate(texts), config)
            for kind, start, end in spans
            if kind == DISCOVERED_KIND
        }

    first_iteration = {40 + n: f"020 7946 01{n % 14:02}" for n in range(28)}
    assert discover_identifiers(BootstrapConfig(iterations=1)) == first_iteration
    assert discover_identifiers(BootstrapConfig()) == first_iteration | {
        68: "(020) 7946-0999"
    }


def test_bootstrap_confidences_match_brute_force(spark):
    rng, mentions = random.Random(3), []
    cues = [f"cue{letter}" for letter in "abcdefghijklmnop"]
    for _ in range(400):
        # Early cues mostly precede phone numbers; unknown identifiers get likelier with the index.
        cue_index = rng.randrange(len(cues))
        kind = rng.choices(
            ["phone", "email", None],
            [max(12 - cue_index, 0), cue_index % 3 // 2, 1 + cue_index],
        )[0]
        value = {
            "phone": f"+1 202 555 0{rng.randrange(200):03}",
            "email": f"a{rng.randrange(50)}@mail.example",
            None: f"member{cue_index * 2 + rng.randrange(8):03}",
        }[kind]
        left_context = rng.choice(["please", "now"]), cues[cue_index]
        mentions.append(
            (left_context, value, kind, tuple(rng.sample(["or", "so", "we", "go"], 2)))
        )
    config = BootstrapConfig(unknown_weight=0.6)
    expected = bootstrap_confidences(mentions, config)
    first_iteration = bootstrap_confidences(
        mentions, BootstrapConfig(unknown_weight=0.6, iterations=1)
    )
    assert (
        0
        < len(first_iteration)
        < len(expected)
        < len({m[1] for m in mentions if not m[2]})
    )

    texts = [
        " ".join([*left_context, value, *right_context])
        for left_context, value, _, right_context in mentions
    ]
    for row in find_personal_data(documents(spark, enumerate(texts)), config).collect():
        value = mentions[row.doc_id][1]
        confidences = [
            span.confidence for span in row.spans if span.kind == DISCOVERED_KIND
        ]
        expected_confidences = [expected[value]] if value in expected else []
        assert confidences == pytest.approx(expected_confidences, abs=1e-5)


def test_empty_input(spark):
    assert_rows_equal(find_personal_data(documents(spark, [])), [])
