"""Tokenize texts without truncation, using a ``tokenizers`` definition file.

Each document's token ids are packed into one binary value of little-endian uint32s.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from touchline.llm.ragged import RaggedArray
from touchline.llm.tasks import compute_text_column

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 200
_SEPARATOR = "~"
_WHITESPACE_PROBE = " The  quick,\tbrown\nfox's  café 12 \r\n\v\fjumps! "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(tokenizer_dir) / name)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` with ``end_id`` appended, treating null text as empty."""
    encoder = CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder_bc.value.encode(texts)
        terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
        return RaggedArray.of_sizes(terminated_ids, ids.sizes + 1).to_binary()

    return docs.select(
        "doc_id", compute_text_column(docs, encode, "binary", _SLICE_BYTES).alias("ids")
    )


def id_count(ids_col: str) -> Column:
    """Return the number of token ids in each value of a packed binary column."""
    return (octet_length(ids_col) / ID_TYPE.itemsize).cast("bigint")


class CachingEncoder:
    """A tokenizer wrapper that caches ids per distinct word without changing the output.

    Caching is only valid if the tokenizer discards whitespace, which is checked with a probe text.
    Otherwise, whole texts are encoded uncached. A worker keeps its cache for as long as it runs
    tasks of the same job.
    """

    def __init__(self, definition: str, max_words: int = _MAX_CACHED_WORDS) -> None:
        self._definition = definition
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._drops_white_space:
            return self._ask(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = RaggedArray.of_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return RaggedArray(ids.values, ids.bounds[word_lists.offsets.to_numpy()])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        full_text_ids = self._ask([_WHITESPACE_PROBE])
        per_word_ids = self._ask(_WHITESPACE_PROBE.split())
        return np.array_equal(full_text_ids.values, per_word_ids.values)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``. On cache overflow, evict all other entries."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        miss_list = misses.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(miss_list), _WORDS_PER_CALL)
        new_ids = [
            self._ask_words(miss_list[i : i + _WORDS_PER_CALL]).to_binary()
            for i in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices)
        if len(self._words) > self._max_words:
            self._words, self._ids = words, ids
        return ids

    def _ask_words(self, words: list[str]) -> RaggedArray:
        """Encode words as one delimited string if possible, halving the per-word encoding cost."""
        encoded = self._ask([f" {_SEPARATOR} ".join([*words, ""]), _SEPARATOR])
        if encoded.sizes[1] == 1:
            ids = encoded.values[:-1]
            separator_id = encoded.values[-1]
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(words):
                return RaggedArray.of_sizes(
                    ids[ids != separator_id], np.diff(ends, prepend=-1) - 1
                )
        return self._ask(words)

    def _ask(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64)
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes
        )
