"""Count tokens within each partition, without shuffling pre-tokens."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.arrays import fingerprints, sizes_to_offsets, broadcast_with_class
from landfall.llm.frames import null_to_empty, restore_columns, stash_columns
from landfall.llm.pretokens import (
    MAX_CACHED_LENGTH,
    PRETOKEN_PATTERN,
    PretokenCache,
    sanitize_text,
    pretokenize_batches,
)

PRETOKEN_CACHE_SIZE = 600_000
SAMPLING_TASKS = 8

# Byte-level vocabularies map these bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    table_size: int = 1 << 18,
    sample_pieces: int = 1 << 23,
) -> DataFrame:
    """Add or overwrite ``n_bytes`` and ``n_tokens`` with the byte and token counts of ``text``.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without added BOS or EOS tokens.
    A special token in the text counts as one token. Up to ``table_size`` frequent pre-tokens are broadcast
    with their token counts, and each worker encodes and caches the rest. This lookup table is built from about
    ``sample_pieces`` pre-tokens sampled from a few locations in the corpus. It only affects performance.

    Null text is treated as empty. Each row is counted independently and in full, including duplicates.
    Empty input produces an empty result.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_class(
        spark, PretokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    length_table = broadcast_with_class(
        spark, _build_length_table(docs, encoder, table_size, sample_pieces)
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pretokens in pretokenize_batches(batches, encoder.value.split):
            lengths = length_table.value.lengths_of(pretokens.distinct)
            is_miss = lengths == 0
            lengths[is_miss] = encoder.value.cache.results(
                pretokens.distinct.filter(is_miss)
            )
            yield pa.array(
                np.diff(sizes_to_offsets(lengths[pretokens.index])[pretokens.offsets])
            )

    output_columns = {
        "n_bytes": F.octet_length(null_to_empty("text")).cast("long"),
        "n_tokens": F.arrow_udf(count_batch_tokens, "long")(sanitize_text("text")),
    }
    return restore_columns(
        stash_columns(docs, "text").withColumns(output_columns), docs, *output_columns
    )


class LengthTable:
    """An open-addressing hash table backed by three flat arrays. Hits are verified by comparing key bytes."""

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray) -> None:
        self.pieces = pretokens
        self.lengths = lengths.astype(np.uint8)
        self.slots = np.full(2 * len(pretokens) + 1, -1, np.int32)
        pending = np.arange(len(pretokens))
        slot = self._first_slots(pretokens)
        while len(pending):
            is_free = self.slots[slot] < 0
            self.slots[slot[is_free]] = pending[is_free]
            is_collision = self.slots[slot] != pending
            pending = pending[is_collision]
            slot = (slot[is_collision] + 1) % len(self.slots)

    def lengths_of(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        lengths = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(pretokens))
        slot = self._first_slots(pretokens)
        while len(pending):
            pending = pending[self.slots[slot] >= 0]
            slot = slot[self.slots[slot] >= 0]
            entry = self.slots[slot]
            is_hit = pc.equal(
                self.pieces.take(entry), pretokens.take(pending)
            ).to_numpy(zero_copy_only=False)
            lengths[pending[is_hit]] = self.lengths[entry[is_hit]]
            pending = pending[~is_hit]
            slot = (slot[~is_hit] + 1) % len(self.slots)
        return lengths

    def _first_slots(self, pretokens: pa.Array) -> np.ndarray:
        return (fingerprints(pretokens) % np.uint64(len(self.slots))).astype(np.int64)


class PretokenEncoder:
    """Pre-tokenizes text according to a tokenizer definition and encodes individual pre-tokens with its model."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        if (
            config.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "only byte-level tokenizers that leave the text as it is are supported"
            )
        self.definition = definition
        self.specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._piece = regex.compile(PRETOKEN_PATTERN)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, self.specials)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str]:
        pretokens = []
        for i, part in enumerate(self._special.split(text)):
            pretokens += [part] if i % 2 else self._piece.findall(part)
        return pretokens

    def length(self, pretoken: bytes) -> int:
        if pretoken.decode() in self.specials:
            return 1
        return len(
            self._model.tokenize(pretoken.decode("latin-1").translate(_BYTE_TO_UNICODE))
        )

    @cached_property
    def cache(self) -> PretokenCache:
        return PretokenCache(self.length, PRETOKEN_CACHE_SIZE)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.definition).model


def _build_length_table(
    docs: DataFrame, encoder: Broadcast, table_size: int, sample_pieces: int
) -> LengthTable:
    """Build a lookup table of short, frequent pre-tokens, with up to ``table_size // 2`` from each sampling task."""
    sample_partition = partial(
        _sample_frequent_pretokens,
        encoder,
        sample_pieces // SAMPLING_TASKS,
        table_size // 2,
    )
    texts_df = docs.select(sanitize_text("text").alias("text")).coalesce(SAMPLING_TASKS)
    candidates = texts_df.mapInArrow(
        sample_partition, "piece binary, count long, length int"
    ).toArrow()
    top_pretokens = _most_frequent(candidates, ["piece", "length"], table_size)
    return LengthTable(
        top_pretokens["piece"].combine_chunks().cast(pa.binary()),
        top_pretokens["length"].to_numpy(),
    )


def _sample_frequent_pretokens(
    encoder: Broadcast, budget: int, most: int, batches: Iterable[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    batch_counts = []
    for pretokens in pretokenize_batches(
        (batch["text"] for batch in batches), encoder.value.split
    ):
        counts = pa.table(
            {"piece": pretokens.distinct, "count": np.bincount(pretokens.index)}
        )
        batch_counts.append(
            counts.filter(
                pc.less_equal(pc.binary_length(pretokens.distinct), MAX_CACHED_LENGTH)
            )
        )
        if (budget := budget - len(pretokens.index)) <= 0:
            break
    if not batch_counts:
        return []
    top_pretokens = _most_frequent(pa.concat_tables(batch_counts), ["piece"], most)
    lengths = pa.array(
        map(encoder.value.length, top_pretokens["piece"].to_pylist()), pa.int32()
    )
    return top_pretokens.append_column("length", lengths).to_batches()


def _most_frequent(counts: pa.Table, keys: list[str], most: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    totals = totals.rename_columns({"count_sum": "count"})
    return totals.take(pc.sort_indices(totals, [("count", "descending")])[:most])
