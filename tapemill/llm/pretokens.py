"""Tokenization with a per-worker pre-token cache, so that each distinct word is encoded only once.

A BPE tokenizer first splits a text with a regex and never merges across those splits. This module splits only where
the supported patterns are guaranteed to split, so the concatenated token ids of the parts equal those of the text.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapemill.llm.arrays import to_binary_array, to_flat_bytes, lengths_to_offsets

# Limits on the number and size of the pre-tokens in a worker's cache. The cache is cleared when it is full.
MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PRETOKEN_BYTES = 64
_ENCODE_BATCH_SIZE = 8_192

_SPACES, _STOPS = " \t\n\r", ",.;:!?"
# The split pattern of tokenizers that drop whitespace and mark word ends.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xc2"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file or a SentencePiece ``.model`` for use by `Encoder`.

    The file only needs to exist on the driver.
    """
    if Path(path).suffix == ".model":
        return spark.sparkContext.broadcast(
            {"definition": Path(path).read_bytes(), "cuts": False}
        )
    definition = Path(path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        {"definition": definition, "cuts": _can_split_at_words(json.loads(definition))}
    )


class Encoder:
    """A broadcast tokenizer and its cache, both stored on the worker's copy of the broadcast for reuse across tasks."""

    def __init__(self, tokenizer_broadcast: Broadcast):
        state = tokenizer_broadcast.value
        if "tokenize" not in state:
            state.update(tokenize=_load_tokenizer(state["definition"]), cache={})
        self._tokenize = state["tokenize"]
        self._cache = state["cache"]
        self._cuts = state["cuts"]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the pre-tokens of all texts, and each text's offset into it.

        If the tokenizer is not known to split at word boundaries, each text is a single pre-token.
        """
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed into a binary value as little-endian uint32."""
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._cache.get, distinct))
        cache_misses = [
            index for index, cached in enumerate(token_ids) if cached is None
        ]
        for batch_start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            indexes = cache_misses[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            if len(self._cache) + len(indexes) > MAX_CACHE_ENTRIES:
                self._cache.clear()
            for index, encoded in zip(
                indexes,
                self._encode_afresh([distinct[index].decode() for index in indexes]),
            ):
                token_ids[index] = encoded
                if len(distinct[index]) <= _MAX_CACHED_PRETOKEN_BYTES:
                    self._cache[distinct[index]] = encoded
        return pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)

    def _encode_afresh(self, pretokens: list[str]) -> np.ndarray:
        ids = self._tokenize(pretokens)
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            lengths_to_offsets(list(map(len, ids))),
        )
        return packed.to_numpy(zero_copy_only=False)


def _load_tokenizer(definition: str | bytes) -> Callable[[list[str]], list[list[int]]]:
    """Return a function that encodes texts to token ids without adding special tokens.

    It is single-threaded because a Spark task has one core.
    """
    if isinstance(definition, bytes):
        return SentencePieceProcessor(model_proto=definition, num_threads=1).encode
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of whitespace after a visible character, and of `_STOPS` after an ASCII letter or digit."""
    positions = np.flatnonzero(data[2:] <= max(map(ord, _SPACES + _STOPS))) + 2
    current = data[positions]
    previous = data[positions - 1]
    after_visible = (previous > ord(" ")) & (
        (previous < 0x80)
        | ~_isin_bytes(_MULTIBYTE_SPACE_PENULTIMATE_BYTES, data[positions - 2])
    )
    after_alnum = _isin_bytes((string.ascii_letters + string.digits).encode(), previous)
    return positions[
        _isin_bytes(_SPACES.encode(), current) & after_visible
        | _isin_bytes(_STOPS.encode(), current) & after_alnum
    ]


def _isin_bytes(members: bytes, data: np.ndarray) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(members)] = True
    return lookup_table.take(data)


def _can_split_at_words(definition: dict) -> bool:
    """Return whether a tokenizer produces the same token ids when its input is split at `_find_word_ends`."""
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    first_step, *remaining_steps = _get_component_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]

    keeps_spaces = first_step == {**byte_level, "use_regex": True} and not normalizers
    drops_spaces = first_step == word_split and all(
        step in safe_normalizers for step in normalizers
    )
    has_unsafe_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_SPACES + _STOPS)
        for token in definition["added_tokens"]
    )
    only_maps_bytes = all(
        step == {**byte_level, "use_regex": False} for step in remaining_steps
    )
    return (
        (keeps_spaces or drops_spaces)
        and only_maps_bytes
        and not has_unsafe_added_tokens
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
