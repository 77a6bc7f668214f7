import random

import pytest

from hostsieve.llm.simhash import near_duplicates, find_spanning_edges
from hostsieve.scale.components import connected_components
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import frame, settings
from tests.llm.brute_force import cluster_fingerprints, simhash
from tests.llm.corpus import documents, generate_prose


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprints_and_components_for_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 20_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\tb\r\nc",
        "a b c d e",
        "x " * 99,
    ]
    texts += [
        long_text,
        long_text + " more",
        long_text.upper(),
        generate_prose(rng, 300),
    ]
    fingerprints = {n: simhash(text) for n, text in enumerate(texts)}
    component_ids = cluster_fingerprints(fingerprints, 4)
    rows = [
        *enumerate(texts),
        (3, "One"),
        (None, "one"),
        (None, "alone"),
        (7, "other text"),
    ]
    expected = [
        (n, to_signed_int64(fingerprints[n]), component_ids[n], component_ids[n] == n)
        for n in [*fingerprints, 3]
    ]
    expected += [
        (None, to_signed_int64(fingerprints[3]), 3, False),
        (None, to_signed_int64(simhash("alone")), None, True),
        (7, to_signed_int64(simhash("other text")), 7, True),
    ]
    result = near_duplicates(documents(spark, rows))
    assert component_ids[12] == component_ids[13] == 11
    assert_rows_equal(
        result.select("doc_id", "fingerprint", "component_id", "is_first"), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(4, 512), (4, 5), (1, 512), (9, 512)]
)
def test_spanning_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    values = [rng.getrandbits(64)]
    values += [
        flip_random_bits(values[0], rng.randrange(2 * max_distance)) for _ in range(150)
    ]
    for _ in range(450):
        values.append(flip_random_bits(values[-1], max_distance + (rng.random() < 0.2)))
    values = {to_signed_int64(bits) for bits in values}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        fingerprints_df = frame(spark, "fingerprint BIGINT", zip(values)).repartition(2)
        edges_df = find_spanning_edges(fingerprints_df, max_distance, tile_rows)
        component_ids = dict(to_tuples(connected_components(edges_df)))
    expected = cluster_fingerprints(dict(zip(values, values)), max_distance)
    assert {value: component_ids.get(value, value) for value in values} == expected


def test_empty_input(spark):
    assert_rows_equal(near_duplicates(documents(spark, [])), [])
