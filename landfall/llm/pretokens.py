"""Split texts into pre-tokens, the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.errors import ConfigError
from landfall.llm.arrays import sizes_to_offsets, slice_by_size
from landfall.llm.frames import null_to_empty

# The split pattern of GPT-2's byte-level BPE.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXT_SLICE_BYTES = 1 << 21

# Longer pre-tokens rarely repeat. Excluding them bounds the memory used by tables and caches.
MAX_CACHED_LENGTH = 32


class PretokenBatch(NamedTuple):
    """Dictionary-encoded pre-tokens. Text ``n`` consists of ``distinct[index[offsets[n]:offsets[n + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


class PretokenCache(dict):
    """Caches a function's results for up to ``size`` short pre-tokens.

    Frequent pre-tokens tend to appear early, so the first entries are retained. The cache is cleared every
    ``10 * size`` misses, in case the input has shifted to other languages.
    """

    def __init__(self, function: Callable[[bytes], object], size: int) -> None:
        super().__init__()
        self.function = function
        self.size = size
        self.misses = 0

    def __missing__(self, piece: bytes) -> object:
        result = self.function(piece)
        self.misses += 1
        if self.misses % (10 * self.size) == 0:
            self.clear()
        if len(piece) <= MAX_CACHED_LENGTH and len(self) < self.size:
            self[piece] = result
        return result

    def results(self, pretokens: pa.Array) -> list:
        return [self[pretoken] for pretoken in pretokens.to_numpy(zero_copy_only=False)]


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for tokenization by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def pretokenize_batches(
    batches: Iterable[pa.Array], split_fn: Callable[[str], list[str]]
) -> Iterator[PretokenBatch]:
    """Yield the pre-tokens of all texts as bytes, one size-limited chunk of texts at a time."""
    for texts in batches:
        for chunk in slice_by_size(pc.binary_length(texts), TEXT_SLICE_BYTES):
            pretokens_per_text = [split_fn(text) for text in texts[chunk].to_pylist()]
            encoded = pa.array(
                list(chain.from_iterable(pretokens_per_text)), pa.string()
            ).dictionary_encode()
            offsets = sizes_to_offsets(
                [len(pretokens) for pretokens in pretokens_per_text]
            )
            yield PretokenBatch(
                encoded.dictionary.cast(pa.binary()),
                encoded.indices.to_numpy(),
                offsets,
            )
