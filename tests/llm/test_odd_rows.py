"""Contract tests for document operators: nulls, duplicates, column collisions and empty input."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokewind.llm.contamination import with_contamination
from spokewind.llm.credentials import with_secrets
from spokewind.llm.jobs import TOKENIZER_FILE
from spokewind.llm.language_model import fit_ngram_model, with_log_probability
from spokewind.llm.mixing import mix_sources, tempered_weights
from spokewind.llm.simhash import with_near_duplicate_groups
from spokewind.llm.substrings import remove_repeated_passages
from spokewind.llm.tokens import with_token_counts
from spokewind.llm.toxicity import fit_toxicity, with_toxicity
from spokewind.llm.unigrams import count_words, with_unigram_score
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

# The token below is a dummy credential.
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{random_text(50, 1)} token=madeup123",
    random_text(30_000, 2),
]
ROWS = [
    row
    for text in TEXTS
    for row in [(1, text, "a"), (1, text, "a"), (None, text, None)]
]
INTERNAL_COLUMN_NAMES = (
    "key",
    "_key",
    "_found",
    "_record",
    "row",
    "copies",
    "rank",
    "count",
    "a.b",
)

# Each operator is keyed by one of its output columns.
OPERATORS = {
    "n_removed": remove_repeated_passages,
    "secrets": with_secrets,
    "matched": lambda df: with_toxicity(
        df, fit_toxicity(df, df.withColumn("toxic", F.lit(1)))
    ),
    "score": lambda df: with_log_probability(
        df, fit_ngram_model(df), broadcast_bytes=-1
    ),
    "base_score": lambda df: with_unigram_score(df, count_words(df)),
    "n_tokens": lambda df: with_token_counts(
        df, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    ),
    "position": lambda df: mix_sources(df, tempered_weights(df, 1), block_docs=1),
    "n_hit": lambda df: with_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "fingerprint": with_near_duplicate_groups,
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_rows_and_columns_and_sets_result(spark, result, rows):
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    colliding_df = docs.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, result)}
    )
    output_df = OPERATORS[result](colliding_df)
    actual = output_df.collect()

    assert len(set(output_df.columns)) == len(output_df.columns)
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        rows
    )
    assert all(row[name] == "mine" for row in actual for name in INTERNAL_COLUMN_NAMES)
    assert all(row[result] not in (None, "mine") for row in actual)
