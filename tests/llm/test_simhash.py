"""Tests for SimHash fingerprints, near-duplicate pairs and groups, checked against brute force."""

import itertools
import random

import pytest
import xxhash

from spokewind.llm import tables
from spokewind.llm.jobs import near_duplicate_groups
from spokewind.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    with_near_duplicate_groups,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_text,
    table,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a tie of four",
        random_text(300, 1),
        "la di " * 40_000,
    ]
    fingerprints_df = documents(spark, texts).withColumn("bits", fingerprint("text"))
    assert [bits % 2**64 for bits in collect_column(fingerprints_df, "bits")] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("parity_bits, distance", [(3, 3), (5, 2), (6, 2)])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, parity_bits, distance):
    rng, values = random.Random(7), set()
    for value in (0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))):
        for _ in range(25):
            values.add(value)
            value ^= rng.choice([1 << rng.randrange(63)] * 9 + [-(2**63)])
    pairs = itertools.combinations(sorted(values), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = table(spark, zip(values), "fingerprint bigint")
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints_df, distance, parity_bits)
        )
        == expected
    )


def test_groups_are_connected_components_of_near_duplicate_pairs(unbroadcast):
    words = random_text(3000, 1).split()
    texts = [" ".join(words[start:][:2000]) for start in (*range(0, 200, 2), 500, 1000)]
    actual = collect_sorted_rows(
        with_near_duplicate_groups(documents(unbroadcast, texts)).drop("text")
    )
    hashes = [signed_hash % 2**64 for _, signed_hash, _ in actual]

    groups = {doc_id: {doc_id} for doc_id in range(len(texts))}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (hashes[a] ^ hashes[b]).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    assert [row[2] for row in actual] == list(map(min, groups.values()))
    assert any(
        (hashes[doc_id] ^ hashes[group_id]).bit_count() > 2
        for doc_id, _, group_id in actual
    )


def test_job_formats_fingerprints_as_16_hex_digits(spark, small_dir):
    groups_df = near_duplicate_groups(spark, small_dir)
    for row in groups_df.join(tables.documents(spark, small_dir), "doc_id").collect():
        assert row.fingerprint == f"{plain_fingerprint(row.text):016x}"


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = random_text(4000, 1)
    null_id_text = random_text(30, 2)
    duplicate_text = random_text(30, 3)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (8, ""),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text.upper()),
        (3, duplicate_text),
        *((n, duplicate_text) for n in range(10, 300)),
    ]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(table(spark, rows, "doc_id bigint, text string"))
    )
    assert set(deduplicated[:3]) == {
        (3, f"{long_text} more"),
        (3, duplicate_text),
        (7, None),
    }
    assert [(doc_id, text.lower()) for doc_id, text in deduplicated[3:]] == [
        (None, null_id_text)
    ]
