"""Interleave sources so that every prefix of the training order matches the target weights.

This uses proportionate-fair scheduling (Baruah, Cohen, Plaxton, Varvel, 1996). For a source with
weight ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and due before
``ceil((j + 1) / w)``. Each slot takes the released block with the earliest deadline. After any
``t`` slots, a source's block count therefore differs from ``w * t`` by less than one.

Weights are expressed as fractions of one period, after which the schedule repeats. Every block's
slot can thus be computed from a single bounded period, which avoids a global sort of the corpus.
"""

import bisect
import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.operators.ranking import with_prefix_sum
from spokewind.operators.skew import shuffle_partitions

BLOCK_DOCS = 8
MAX_PERIOD = 100_000
MOST_SOURCES = 10_000

# A document repeated for more epochs than this has its copies generated across multiple tasks.
EPOCHS_PER_TASK = 1024

Weights = Mapping[str | None, float]


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Count the documents per ``source``, treating null as its own source."""
    counts = (
        docs.groupBy(F.col("source").cast("string"))
        .count()
        .limit(MOST_SOURCES + 1)
        .collect()
    )
    if len(counts) > MOST_SOURCES:
        raise ValueError(
            f"there are over {MOST_SOURCES} sources; group them before mixing"
        )
    return dict(counts)


def tempered_weights(docs: DataFrame, exponent: float) -> Weights:
    """Weight each source by its size raised to ``exponent``: 1 is proportional and 0 is uniform."""
    return {source: size**exponent for source, size in source_sizes(docs).items()}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = BLOCK_DOCS,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources by weight, assigning documents a contiguous, zero-based ``position``.

    Each source is shuffled by ``seed`` and split into blocks of ``block_docs``. With ``repeat``,
    mixing continues until every document has appeared, and sources exhausted earlier start a new
    ``epoch``. Otherwise, it stops before the first incomplete block. Sources without a positive
    weight are excluded, and weights are renormalised over the sources present. Null is treated as
    its own source, and duplicate rows and rows with a null id or text are all included.

    Also adds the block's ``slot``, ``release`` and ``deadline``, plus ``target_weight``: the
    normalised weight, rounded if it would require a period longer than ``MAX_PERIOD``.
    """
    sizes = {
        name: n for name, n in source_sizes(docs).items() if weights.get(name, 0) > 0
    }
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_slots = pfair_period(to_integer_shares([weights[name] for name in names]))
    period = sum(map(len, source_slots))
    quotas = _documents_needed(
        [sizes[name] for name in names], source_slots, block_docs, repeat
    )

    def create_broadcast_df(**columns: pa.Array) -> DataFrame:
        return F.broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))

    sources = create_broadcast_df(
        name=pa.array(names, pa.string()),
        source_no=_numbers(range(len(names))),
        size=_numbers(sizes[name] for name in names),
        share=_numbers(map(len, source_slots)),
        needed=_numbers(quotas),
    )
    schedule = create_broadcast_df(
        source_no=_numbers(
            source_no for source_no, slots in enumerate(source_slots) for _ in slots
        ),
        turn=_numbers(turn for slots in source_slots for turn in range(len(slots))),
        phase=_numbers(slot for slots in source_slots for slot in slots),
    )
    max_epochs = max(
        (quota / sizes[name] for name, quota in zip(names, quotas)), default=0
    )
    sampled = _with_epochs(
        _ranked(docs, sources, seed), spread=max_epochs > EPOCHS_PER_TASK
    )

    source_offset = F.col("epoch") * F.col("size") + F.col("rank")
    share = F.col("share")
    block = _div(source_offset, block_docs)
    slot = _div(block, share) * period + F.col("phase")
    new_cols = {
        "position": slot * block_docs + source_offset % block_docs,
        "epoch": F.col("epoch"),
        "slot": slot,
        "release": _div(block * period, share),
        "deadline": _div((block + 1) * period + share - 1, share),
        "target_weight": share / period,
    }
    renames = zip(_temp_column_names(docs), docs.columns)
    input_cols = [
        F.col(temp).alias(name)
        for temp, name in renames
        if name.lower() not in new_cols
    ]
    scheduled = sampled.withColumn("turn", block % share).join(
        schedule, ["source_no", "turn"]
    )
    return scheduled.select(
        *input_cols, *(col.alias(name) for name, col in new_cols.items())
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to proportional positive integers, exactly if ``MAX_PERIOD`` allows."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = 1
    for weight in exact_weights:
        period = min(math.lcm(period, (weight / total).denominator), MAX_PERIOD)
    return [max(round(weight / total * period), 1) for weight in exact_weights]


def pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, using earliest-deadline-first scheduling."""
    period, slots = sum(shares), [[] for _ in shares]
    release_heap = [(0, source) for source in range(len(shares))]
    deadline_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            source = heapq.heappop(release_heap)[1]
            deadline = -(-(len(slots[source]) + 1) * period // shares[source])
            heapq.heappush(deadline_heap, (deadline, source))
        source = heapq.heappop(deadline_heap)[1]
        slots[source].append(slot)
        heapq.heappush(
            release_heap, (len(slots[source]) * period // shares[source], source)
        )
    return slots


def _documents_needed(
    sizes: list[int], source_slots: list[list[int]], block_docs: int, repeat: bool
) -> list[int]:
    """Return the number of documents that each source contributes to the mix."""
    period = sum(map(len, source_slots))

    def get_slot(block: int, slots: list[int]) -> int:
        return block // len(slots) * period + slots[block % len(slots)]

    if not sizes:
        return []
    if repeat:
        end = (
            max(
                get_slot((size - 1) // block_docs, slots)
                for size, slots in zip(sizes, source_slots)
            )
            + 1
        )
    else:
        end = min(
            get_slot(size // block_docs, slots)
            for size, slots in zip(sizes, source_slots)
        )
    periods, remainder = divmod(end, period)
    return [
        (periods * len(slots) + bisect.bisect_left(slots, remainder)) * block_docs
        for slots in source_slots
    ]


def _ranked(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the required documents with a per-source ``rank``, computed in hash-range buckets."""
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    keyed = docs.select("*", F.col("source").cast("string"), sort_key, "doc_id")
    renamed = keyed.toDF(*_temp_column_names(docs), "source", "draw", "doc_id")
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    joined = renamed.join(sources, join_condition).withColumn("one", F.lit(1))
    bucket = _div(F.col("draw"), (2**63 - 1) // (4 * shuffle_partitions(docs)))
    ranked = with_prefix_sum(joined, ["source_no"], bucket, ["draw", "doc_id"], "one")
    return ranked.withColumnRenamed("total_before", "rank").filter(
        F.col("rank") < F.col("needed")
    )


def _temp_column_names(docs: DataFrame) -> list[str]:
    """Return temporary names for the input columns to avoid collisions with internal columns."""
    return [f"own_{i}" for i in range(len(docs.columns))]


def _with_epochs(ranked: DataFrame, spread: bool) -> DataFrame:
    last_epoch = _div(F.col("needed") - 1 - F.col("rank"), F.col("size"))
    runs = ranked.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_epoch, F.lit(EPOCHS_PER_TASK)))
    )
    if spread:
        runs = runs.repartition(shuffle_partitions(ranked), "source_no", "rank", "run")
    epochs = F.sequence("run", F.least(last_epoch, F.col("run") + EPOCHS_PER_TASK - 1))
    return runs.withColumn("epoch", F.explode(epochs))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _numbers(values) -> pa.Array:
    return pa.array(list(values), pa.int64())
