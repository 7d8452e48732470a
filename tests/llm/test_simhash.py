"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    hamming_components,
    random_text,
    reference_simhash,
)
from tests.support.compare import assert_rows, table
from waybill.llm import simhash
from waybill.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance, segments", [(4, 3), (4, 2), (7, 4), (1, 3)])
def test_hamming_links_match_brute_force_components(
    spark, at_scale, distance, segments
):
    rng = Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    fingerprints_df = table(spark, "bits bigint", *map(signed, set(values)))
    components = {value: {value} for value in values}
    for edge in hamming_links(
        fingerprints_df, distance, segments, cell_size=2
    ).collect():
        merged = components[edge.a % 2**64] | components[edge.b % 2**64]
        components.update(dict.fromkeys(merged, merged))
    assert components == hamming_components(values, distance)


def test_dense_component_avoids_quadratic_edge_count(spark):
    assert hamming_links(spark.range(1024), 4).count() < 3 * 1024


def test_groups_near_duplicates_long_texts_and_edge_cases(spark, at_scale):
    texts = [
        f"{random_text(seed % 3, 400)} {random_text(seed, seed % 7)}"
        for seed in range(30)
    ]
    texts += [
        random_text(9, 40_000),
        "ONE two",
        "one\tTWO",
        "five words tie two shingles",
        *["a hot copy"] * 30,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = hamming_components([bits for _, bits in fingerprints], 4)

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, bits in fingerprints
                if bits in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    assert any(len(component) > 2 for component in components.values())
    expected = [
        (doc_id, signed(bits), get_component_id(bits)) for doc_id, bits in fingerprints
    ]
    assert_rows(near_duplicate_groups(corpus(spark, rows)), expected)


def test_large_corpus_uses_two_segments_with_same_result(spark, monkeypatch):
    docs = corpus(
        spark,
        [
            (seed, f"{random_text(seed % 2, 400)} {random_text(seed, 2)}")
            for seed in range(8)
        ],
    )
    segment_counts = []
    monkeypatch.setattr(
        simhash,
        "hamming_links",
        lambda *args: segment_counts.append(args[2]) or hamming_links(*args),
    )
    expected = near_duplicate_groups(docs).collect()
    monkeypatch.setattr(simhash, "_MOST_FOR_THREE_SEGMENTS", 1)
    assert_rows(near_duplicate_groups(docs), expected)
    assert segment_counts == [3, 2]


def test_deduplication_keeps_one_row_per_group(spark):
    docs = corpus(spark, [(2, "same text"), (1, "Same  text"), *EDGE_CASE_ROWS])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"), [(1,), (900,), (None,), (903,), (904,), (904,)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
