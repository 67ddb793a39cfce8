"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillflow.llm.batches import iter_texts, slice_batches

ID_BYTES = 4

# Size limit of a task's word cache. Above it, the newer half is evicted, since it holds the rarer words.
_MEMO_BYTES = 24 * 1024**2

_WORDS_PER_CALL = 64


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text), append ``end_id`` and split long documents.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32 token IDs). Every piece of a document after the first has exactly
    ``max_tokens`` tokens. ``tokenizer_file`` must be a ``tokenizers`` file available on every executor.

    Null or empty text produces only ``end_id``. Texts are never truncated. Null document IDs and
    duplicate rows are preserved, empty input returns an empty result, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenize = partial(
        _tokenize_batches,
        tokenizer_file=tokenizer_file,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def load_encoder(tokenizer_file: str) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as little-endian uint32 token IDs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _WordCachingEncoder.suits(tokenizer):
        return _WordCachingEncoder(tokenizer).encode
    return lambda texts: [
        _encode_texts(tokenizer, [text]).tobytes() for text in iter_texts(texts)
    ]


class _WordCachingEncoder:
    """Produces the same token IDs as a byte-level tokenizer, caching them per distinct word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = pa.record_batch(
            [[], []], pa.schema({"word": "large_string", "ids": "large_binary"})
        )

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer supports per-word caching.

        Its tokens must reproduce the input bytes exactly and never span a split point from
        ``_find_safe_split_points``.
        """
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(
                re.fullmatch(r"[A-Za-z0-9_<|/>]+", token.content)
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        text_offsets, data = _array_to_buffers(
            texts.cast(pa.large_string()).fill_null("")
        )
        split_mask = _find_safe_split_points(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = _array_from_buffers(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        id_offsets, ids = _array_to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _to_list(
            _array_from_buffers(
                ids,
                id_offsets[np.searchsorted(word_offsets, text_offsets)],
                pa.large_binary(),
            )
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, encoding and caching any cache misses.

        The hash table is built on ``words`` because it is smaller than the cache.
        """
        while len(self._memo) and self._memo.nbytes > _MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) // 2]
        word_indices = pc.index_in(self._memo["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        if (miss_indices := np.flatnonzero(cache_indices < 0)).size:
            cache_indices[miss_indices] = len(self._memo) + np.arange(len(miss_indices))
            uncached_words = words.take(miss_indices)
            new_entries = pa.record_batch(
                [uncached_words, self._encode_words(uncached_words)], self._memo.schema
            )
            self._memo = pa.concat_batches([self._memo, new_entries])
        return self._memo["ids"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where safe, then split the token IDs per word by byte offset."""
        offsets, data = _array_to_buffers(words)
        is_chunk_boundary = ~_find_safe_split_points(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids = _encode_texts(
            self._tokenizer,
            _to_list(
                _array_from_buffers(data, offsets[is_chunk_boundary], pa.large_string())
            ),
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _array_from_buffers(ids, id_offsets * ID_BYTES, pa.large_binary())


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 byte offsets that no token can span.

    These fall between a visible character and a space or newline, or between an ASCII letter and a
    period or comma.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_punctuation = (next_bytes == ord(".")) | (next_bytes == ord(","))
    split_mask = np.zeros(len(data) + 1, dtype=bool)
    split_mask[1:-1] = (is_visible & is_space) | (is_letter & is_punctuation)
    return split_mask


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data bytes of a large string or large binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(tokenizer_file)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    output_fields = {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
    for batch in slice_batches(batches, "text"):
        pieces = []
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            ids = encoded + end_id_bytes
            piece_ends = reversed(range(len(ids) // ID_BYTES, 0, -max_tokens))
            pieces += [
                (
                    doc_id,
                    piece_idx,
                    start,
                    end - start,
                    ids[start * ID_BYTES : end * ID_BYTES],
                )
                for piece_idx, (start, end) in enumerate(pairwise([0, *piece_ends]))
            ]
        yield pa.record_batch(list(zip(*pieces)), pa.schema(output_fields))
    # The Python worker outlives the task and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()
