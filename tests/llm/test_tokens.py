"""Tests that token counts match the ``tokenizers`` library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE, WordLevel

from spokewind.llm.tokens import TokenCounter, single_token_pretokens, with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, random_text

PIECES = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "́",
    "'s",
    "'LL",
    "İ",
    "ΟΣ",
    "12",
    "the",
    "Zyx",
    ".",
    "<|",
]
PIECES += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12).map(
    "".join
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_counter(request) -> tuple[Tokenizer, TokenCounter]:
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, TokenCounter(tokenizer, single_token_pretokens(tokenizer))


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=4))
def test_token_counts_match_reference_tokenizer(tokenizer_and_counter, texts):
    tokenizer, counter = tokenizer_and_counter
    counts = counter.count_all(pa.array(texts, pa.string()))
    assert counts.tolist() == reference_token_counts(tokenizer, texts)


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert set(vocabulary) - single_token_pretokens(tokenizer) == {"abc"}
    assert TokenCounter(tokenizer, single_token_pretokens(tokenizer)).count("abc") == 2


def test_rejects_non_bpe_tokenizer():
    with pytest.raises(ValueError, match="BPE"):
        single_token_pretokens(Tokenizer(WordLevel({"a": 0}, "a")))


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, random_text(30_000, 1), "q" * 5000]
    counts = collect_column(
        with_token_counts(documents(spark, texts), path), "n_tokens"
    )
    assert counts == reference_token_counts(Tokenizer.from_file(path), texts)
