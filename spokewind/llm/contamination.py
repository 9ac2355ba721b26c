"""Detect benchmark contamination by searching documents for benchmark n-grams with Wu-Manber.

The benchmark is broadcast to avoid shuffling the corpus. A benchmark that is too large for a
single broadcast is searched one partition at a time.
"""

import functools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.llm.rows import (
    SPANS_TYPE,
    map_text_batches,
    struct_array,
    row_key,
    materialise,
    with_struct_fields,
    join_results,
)
from spokewind.llm.words import (
    ALPHANUMERIC_BYTES,
    group_into_lists,
    merged,
    to_span_array,
    split_words,
    expand_runs,
)
from spokewind.llm.wu_manber import WuManber

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# The search tables for a benchmark partition are about 15 times the size of its text.
PART_BYTES = 4 << 20


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add columns describing which words of each document match a window of a ``benchmark`` item.

    Text is split on ASCII whitespace, control characters and punctuation, with A-Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter;
    items with null text or no words have no windows. Adds ``n_words``, ``hit_spans`` (zero-based
    word offsets, end exclusive), ``item_ids`` (distinct, sorted as strings; items with a null ID
    match but are not listed), ``n_hit``, and ``contaminated``, which is true if there are matches
    and they cover at least ``percent`` percent of the words.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 0) / part_bytes)
    if num_parts <= 1:
        results = with_struct_fields(docs, _find_matches(items, window_words))
    else:
        results = join_results(
            docs, _find_matches_by_part(docs, items, num_parts, window_words)
        )

    n_hit = F.aggregate(
        "hit_spans", F.lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return results.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by :func:`with_contamination` and return the rest unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    flagged = with_contamination(packed, benchmark, **kwargs)
    return flagged.filter(~F.col("contaminated")).select("row.*")


class _WindowMatcher:
    """Matches texts against the windows of benchmark items. Each window length is searched
    separately, so that short items do not reduce the Wu-Manber shift distance for longer ones.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC_BYTES, lower=True
        )
        encoded = words.strings().dictionary_encode()
        self.numbers = {
            word: i for i, word in enumerate(encoded.dictionary.to_pylist())
        }
        self.item_ids = items["item_id"].to_pylist()

        lengths = np.minimum(words.counts, window_words)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item, offset = expand_runs(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            windows = sliding_window_view(encoded.indices.to_numpy(), length)
            patterns, pattern_ids = np.unique(
                windows[words.bounds[item] + offset], False, True, axis=0
            )
            order = np.argsort(pattern_ids)
            postings = group_into_lists(
                pattern_ids[order], len(patterns), pa.array(item[order], pa.int32())
            )
            self.searches.append((WuManber(patterns), postings))

    def find(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_BYTES, lower=True)
        encoded = words.strings().dictionary_encode()
        vocab_ids = [
            self.numbers.get(word, -1) for word in encoded.dictionary.to_numpy(False)
        ]
        word_ids = np.array(vocab_ids, np.int32)[encoded.indices.to_numpy()]

        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for matcher, postings in self.searches:
            starts, pattern_ids = matcher.search(word_ids)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.bounds[text_idx + 1]
            text_idx = text_idx[in_bounds]
            starts = starts[in_bounds]
            pattern_ids = pattern_ids[in_bounds]
            for t, start in zip(
                text_idx.tolist(), (starts - words.bounds[text_idx]).tolist()
            ):
                spans[t].append((start, start + matcher.length))
            for t, pattern_id in set(zip(text_idx.tolist(), pattern_ids.tolist())):
                item_ids[t].update(
                    self.item_ids[item] for item in postings[pattern_id].as_py()
                )

        rows = range(len(texts))
        return struct_array(
            n_words=words.counts,
            hit_spans=to_span_array([merged(spans[t]) for t in rows]),
            item_ids=pa.array(
                [sorted(item_ids[t] - {None}) for t in rows], pa.list_(pa.string())
            ),
        )


def _find_matches(items: DataFrame, window_words: int) -> Column:
    matcher = _WindowMatcher(items.toArrow(), window_words)
    schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return map_text_batches(matcher.find, schema, "text")


def _find_matches_by_part(
    docs: DataFrame, items: DataFrame, num_parts: int, window_words: int
) -> DataFrame:
    """Scan the documents once per benchmark partition, so a node holds one partition at a time."""

    def search_part(part_id: int) -> DataFrame:
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part_id
        )
        matches = docs.select(
            row_key().alias("key"),
            _find_matches(part_items, window_words).alias("found"),
        )
        should_keep = F.lit(part_id == 0) | (F.size("hit_spans") > 0)
        return materialise(matches.select("key", "found.*").filter(should_keep))

    @F.arrow_udf(SPANS_TYPE)
    def merge_spans(span_lists: pa.Array) -> pa.Array:
        rows = span_lists.to_pylist()
        return to_span_array(
            [merged((span["start"], span["end"]) for span in row) for row in rows]
        )

    return (
        functools.reduce(DataFrame.union, map(search_part, range(num_parts)))
        .groupBy("key", "n_words")
        .agg(
            F.flatten(F.collect_set("hit_spans")).alias("hit_spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("hit_spans", merge_spans("hit_spans"))
    )
