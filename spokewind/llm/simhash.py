"""Group near-duplicates by SimHash fingerprint, using covering code anchors as join keys.

Fingerprints are XOR-folded to the length of a Hamming code, which never increases their Hamming
distance. The codewords are the anchors, and every folded value is within one bit of exactly one
anchor. A fingerprint within ``d`` bits of another is therefore within ``1 + d`` bits of the
other's nearest anchor. Each fingerprint is replicated to all anchors within ``1 + d`` bits and
compared with the fingerprints for which that anchor is the nearest.

Fingerprints are deduplicated first, so any number of exact duplicates is processed as one row.
"""

import functools
import itertools
import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.llm.rows import (
    map_text_batches,
    row_key,
    unused_column_name,
    materialise,
    materialise_lookup,
    join_results,
)
from spokewind.operators.graph import connected_components
from spokewind.operators.joins import lookup_join
from spokewind.operators.skew import shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
COVERING_RADIUS = 1

# At distance 2, the length-31 code replicates each fingerprint 156 times, and at this count each
# anchor is the nearest for 64 fingerprints. Above it, the length-63 code is used, which needs 652
# replicas but has at most 128 fingerprints per nearest anchor.
SHORT_CODE_FINGERPRINTS = 1 << 32

_SHINGLE_BATCH_SIZE = 1 << 15


def with_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` and ``component_id``, the minimum id in the document's group.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are
    the connected components of these matches. Texts that are null or have no words get fingerprint
    zero and are matched as usual. Documents with a null id are matched too; ``component_id`` is
    null only if every id in the group is null.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    component_id = F.col("keeper.doc_id").alias("component_id")
    return join_results(docs, groups.select("key", "fingerprint", component_id))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the lowest id, nulls last."""
    key_col = unused_column_name(docs, "key")
    canonical = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        F.col("key") == F.col("keeper.key")
    )
    canonical_keys = materialise_lookup(
        canonical.select(F.col("key").alias(key_col))
    ).for_join()
    return (
        docs.withColumn(key_col, row_key())
        .join(canonical_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        tokenised = (raw.lower().split() for raw in texts.cast(pa.binary()).to_pylist())
        return pa.array(
            [_simhash(words, shingle_words) for words in tokenised], pa.int64()
        )

    return map_text_batches(fingerprint_batch, "bigint", text)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, parity_bits: int = 5
) -> DataFrame:
    """Return each pair ``source < target`` of distinct fingerprints within ``max_distance`` once.

    Anchors are the codewords of the Hamming code of length ``2 ** parity_bits - 1``; the length
    does not affect the result. Each fingerprint has a fixed number of possible neighbours, so the
    pair count is at most linear in the input size.
    """
    code_length = 2**parity_bits - 1
    encoded = (
        fingerprints.repartition(shuffle_partitions(fingerprints), "fingerprint")
        .select(
            "fingerprint", _xor_fold(F.col("fingerprint"), code_length).alias("folded")
        )
        .withColumn("syndrome", _syndrome(F.col("folded"), parity_bits))
    )

    def assign_anchors(radius: int, output_col: str) -> DataFrame:
        masks = F.broadcast(
            _bit_flip_masks(fingerprints.sparkSession, code_length, radius)
        )
        anchor = F.col("folded").bitwiseXOR(F.col("flips")).alias("anchor")
        return encoded.join(masks, "syndrome").select(
            anchor, F.col("fingerprint").alias(output_col)
        )

    build_side = assign_anchors(COVERING_RADIUS, "source")
    probe_side = assign_anchors(COVERING_RADIUS + max_distance, "target")
    source, target = F.col("source"), F.col("target")
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(
            (source < target) & (F.bit_count(source.bitwiseXOR(target)) <= max_distance)
        )
        .select(source, target)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct ``key``, its ``fingerprint`` and its canonical row (``keeper``)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    members = materialise(
        docs.select(row_key().alias("key"), "doc_id", fingerprint_col)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    fingerprints = materialise_lookup(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )

    parity_bits = 5 if fingerprints.row_count <= SHORT_CODE_FINGERPRINTS else 6
    edges = materialise(
        find_near_duplicate_pairs(
            fingerprints.rows.select("fingerprint"), max_distance, parity_bits
        )
    )
    components = connected_components(
        edges.withColumn("place", F.col("source")), keys=[]
    )
    component_lookup = materialise_lookup(
        components.withColumnRenamed("node", "fingerprint")
    )
    canonical_by_component = (
        fingerprints.rows.join(component_lookup.for_join(), "fingerprint")
        .groupBy("component")
        .agg(F.min("keeper").alias("best"))
    )
    overrides = lookup_join(
        component_lookup.rows, canonical_by_component, ["component"]
    ).hint("merge")
    canonical_by_fingerprint = fingerprints.rows.join(
        overrides, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("best", "keeper").alias("keeper"))
    distinct_members = members.select("key", "fingerprint").distinct()
    return lookup_join(
        distinct_members, materialise_lookup(canonical_by_fingerprint), ["fingerprint"]
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _xor_fold(value: Column, code_length: int) -> Column:
    chunks = (F.shiftrightunsigned(value, shift) for shift in range(0, 64, code_length))
    return functools.reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND(
        2**code_length - 1
    )


def _syndrome(value: Column, parity_bits: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the one-based set bit positions (0 for anchors)."""
    syndrome = F.lit(0)
    for bit in range(parity_bits):
        parity_mask = sum(
            1 << pos - 1 for pos in range(1, 2**parity_bits) if pos >> bit & 1
        )
        syndrome += F.bit_count(value.bitwiseAND(parity_mask)) % 2 * (1 << bit)
    return syndrome


def _bit_flip_masks(spark: SparkSession, code_length: int, radius: int) -> DataFrame:
    """Return all masks that flip up to ``radius`` bits, each with the syndrome that it corrects."""
    positions = range(1, code_length + 1)
    combos = [
        combo
        for count in range(radius + 1)
        for combo in itertools.combinations(positions, count)
    ]
    syndromes = pa.array(
        [functools.reduce(operator.xor, combo, 0) for combo in combos], pa.int32()
    )
    masks = pa.array(
        [sum(1 << pos - 1 for pos in combo) for combo in combos], pa.int64()
    )
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "flips": masks}))
