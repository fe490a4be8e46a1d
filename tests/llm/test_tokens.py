"""Tests for token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import base64
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import jobs
from landfall.llm.bpe import BytePairCodec
from landfall.llm.perfect_hash import PerfectHash
from landfall.llm.pretokens import PRETOKEN_PATTERN, resolve_vocabulary_path
from landfall.llm.token_counts import LengthTable, count_tokens
from landfall.sources.local import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, digest, documents, random_text
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, to_tuples

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85 ​　'sStdm1²٣éßЖ中😀́.!_\0",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 20_000,
    " " * 5000 + "x",
    random_text("long", 40_000),
    "same",
    "same",
]
TEXTS += ["".join(Random(seed).choices(FRAGMENTS, k=30)) for seed in range(300)]


@pytest.fixture(scope="module")
def encode():
    lines = map(
        bytes.split, resolve_vocabulary_path(jobs.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def measure():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(jobs.TOKENIZER_FILE)))
    return lambda text: (
        len((text or "").encode()),
        len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_vocabulary_path(jobs.RANK_FILE))


@settings(max_examples=50)
@given(
    keys=st.sets(st.binary(max_size=4), min_size=1),
    others=st.sets(st.binary(max_size=2)),
)
def test_hash_is_minimal_perfect_and_length_lookup_is_exact(keys, others):
    stored_keys, missing_keys = (
        pa.array(values, pa.binary()) for values in (keys, others - keys)
    )
    assert sorted(PerfectHash(stored_keys).slots(stored_keys)) == list(range(len(keys)))
    lengths = np.arange(len(keys)) % 30 + 1
    actual = LengthTable(stored_keys, lengths).lengths_of(
        pa.concat_arrays([stored_keys, missing_keys])
    )
    assert actual.tolist() == [*lengths, *[0] * len(missing_keys)]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, encode):
    encoded_df = documents(spark, enumerate(TEXTS)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (i, encode(text), (text or "").encode()) for i, text in enumerate(TEXTS)
    ]
    assert_same_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)


def test_decodes_unknown_ids_to_null_and_empty_input_to_empty_bytes(
    spark, codec, encode
):
    ids_df = local_rows(
        spark,
        [(None,), ([],), ([0, 10**6],), ([-1],), ([None],), (encode("é"),)],
        "ids array<int>",
    )
    assert to_tuples(ids_df.select(codec.decode("ids"))) == [
        (b"",),
        (b"",),
        (None,),
        (None,),
        (None,),
        ("é".encode(),),
    ]


def test_sample_round_trip(spark, sample, encode):
    encoded = [(doc, encode(doc.text)) for doc in sample.rows("documents")]
    expected = [
        (doc.doc_id, len(ids), digest(",".join(map(str, ids))), digest(doc.text or ""))
        for doc, ids in encoded
    ]
    assert_same_rows(jobs.token_round_trip(spark, str(sample.folder)), expected)


@pytest.mark.parametrize("table_size", [0, 200])
def test_token_counts_are_independent_of_lookup_table_size_and_avoid_shuffle(
    spark, measure, table_size
):
    docs_df = documents(spark, [(None, text) for text in TEXTS])
    counts_df = count_tokens(
        docs_df,
        resolve_vocabulary_path(jobs.TOKENIZER_FILE),
        table_size=table_size,
        sample_pieces=800,
    )
    assert "Exchange" not in get_query_plan(counts_df)
    assert_same_rows(
        counts_df.select("text", "n_bytes", "n_tokens"),
        [(text, *measure(text)) for text in TEXTS],
    )


def test_sample_token_counts(spark, sample, measure):
    expected_counts = [
        (doc.doc_id, *measure(doc.text)) for doc in sample.rows("documents")
    ]
    assert_same_rows(
        jobs.token_counts(spark, str(sample.folder)),
        [(*row, row[2] > 512) for row in expected_counts],
    )


def test_empty_table_and_unsupported_tokenizer(spark, codec):
    empty_df = documents(spark, [])
    assert to_tuples(empty_df.select(codec.round_trip("text"))) == []
    assert (
        to_tuples(count_tokens(empty_df, resolve_vocabulary_path(jobs.TOKENIZER_FILE)))
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(empty_df, resolve_vocabulary_path("word_bpe_49k.json"))
