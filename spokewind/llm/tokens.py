"""Exact BPE token counting that skips merges for known single-token pre-tokens.

Before the job starts, each vocabulary entry is tokenized once to find those that encode as a single
token. Vocabulary membership alone is not enough, as the merges may never produce an entry. Tasks
count these pre-tokens as one token each and run BPE merges only on the rest.
"""

import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from spokewind.llm.words import slice_by_bytes, split_words, run_offsets

# Maximum entries in a task's word and merge caches, and the slice size for word deduplication.
CACHE_SIZE = 1 << 17
_SLICE_BYTES = 4 << 20


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for a BPE ``tokenizer_file``.

    No special tokens are inserted and texts are not truncated or padded. A special token already
    in the text counts as one. Null and empty texts have zero tokens. The file is read on the driver
    and broadcast, so executors do not need a copy.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    single_tokens = single_token_pretokens(Tokenizer.from_str(tokenizer_json))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens)
    )

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(
            Tokenizer.from_str(broadcast.value[0]), broadcast.value[1]
        )
        for batch in batches:
            texts = batch.fill_null("")
            counts = [
                counter.count_all(texts[chunk])
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
            yield pa.array(np.concatenate(counts), pa.int64())

    token_count = count_tokens.asNondeterministic()(F.col("text").cast("string"))
    return docs.withColumn("n_tokens", token_count)


def single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as exactly one token in isolation."""
    model = tokenizer.model
    if not isinstance(model, BPE) or model.dropout:
        raise ValueError("token counts need a BPE tokenizer without dropout")
    for added in tokenizer.get_added_tokens_decoder().values():
        is_normalized = added.normalized and tokenizer.normalizer
        if is_normalized or added.single_word or added.lstrip or added.rstrip:
            raise ValueError(
                f"the added token {added.content} depends on the text around it"
            )
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {entry.removesuffix(model.end_of_word_suffix or "") for entry in vocab}
    return frozenset(
        pre_token for pre_token in candidates if len(model.tokenize(pre_token)) == 1
    )


class TokenCounter:
    """Per-task token counter that caches word counts and BPE merge results."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.whole = whole
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        tokenize = tokenizer.model.tokenize
        self.merged = functools.lru_cache(CACHE_SIZE)(
            lambda pre_token: len(tokenize(pre_token))
        )
        self.counted: dict[str, int] = {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.ignores_spaces = not re.search(r"\s", "".join(added_tokens)) and (
            self._pre_tokens(" a b\t\n\v\f\r c ")
            == [p for w in "abc" for p in self._pre_tokens(w)]
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, tokenizing only distinct words if whitespace is just a separator."""
        if not self.ignores_spaces:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64)
        words = split_words(texts)
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        counts = np.fromiter(map(self._count_word, distinct_words), np.int64)
        return np.diff(run_offsets(counts[encoded.indices.to_numpy()])[words.bounds])

    def count(self, text: str) -> int:
        """Count the tokens in a single text."""
        segments = self.special.split(text)
        total = len(segments) - 1
        for segment in segments:
            for pre_token in self._pre_tokens(segment):
                total += 1 if pre_token in self.whole else self.merged(pre_token)
        return total

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. The cache never evicts, as frequent words tend to appear early."""
        if (count := self.counted.get(word)) is None:
            count = self.count(word)
            if len(self.counted) < CACHE_SIZE:
                self.counted[word] = count
        return count

    def _pre_tokens(self, text: str) -> list[str]:
        if text and self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        if self.splitter is None:
            return [text]
        return [pre_token for pre_token, _ in self.splitter.pre_tokenize_str(text)]
