"""Test token files and packed sequences against the result of tokenizing each text directly."""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rentloom.llm import jobs
from rentloom.llm.packing import pack_sequences
from rentloom.llm.token_files import read_token_files, write_token_files
from rentloom.llm.token_stream import tokenize, resolve_tokenizer_path
from rentloom.llm.tokenizing import WordCachingEncoder, encoder_for
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, texts_by_id

ROWS = [
    *EDGE_CASE_ROWS,
    *((seed, " ".join(generate_words(seed, seed))) for seed in range(60)),
    (77, "Very long, this. " * 9000),
]
FRAGMENTS = [
    *"aAzé ßÿÉİΣ'sT.,!<|>1\t\n\x1c\x85 ̸̌J漢🙂",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "the",
]


@cache
def library_tokenizer(name: str = jobs.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def forgetful_encoder() -> WordCachingEncoder:
    return WordCachingEncoder(library_tokenizer().to_str(), capacity=64)


def token_ids_by_document(
    rows, eos_id: int, name: str = jobs.TOKENIZER_FILE
) -> dict[int, list[int]]:
    encode = library_tokenizer(name).encode
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts_by_id(rows).items()
    }


def make_token_stream_rows(token_ids: dict[int, list[int]]) -> list[tuple]:
    starts = accumulate(map(len, token_ids.values()), initial=0)
    return [
        (
            doc_id,
            start,
            len(token_ids[doc_id]),
            np.array(token_ids[doc_id], "<u4").tobytes(),
        )
        for doc_id, start in zip(token_ids, starts)
    ]


def read_sample_rows(data_dir: str) -> list[tuple]:
    return rows_of(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(texts):
    token_ids, offsets = forgetful_encoder().encode([text.encode() for text in texts])
    expected = [
        library_tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_word_cache_is_used_only_when_tokenizer_encodes_words_independently():
    assert isinstance(encoder_for(library_tokenizer().to_str()), WordCachingEncoder)
    assert not isinstance(
        encoder_for(library_tokenizer("byte_bpe_50k.json").to_str()), WordCachingEncoder
    )


@pytest.mark.parametrize(
    "name, end_id", [(jobs.TOKENIZER_FILE, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_round_trip_in_full_and_by_doc_id_range(
    spark, tmp_path, name, end_id
):
    output_dir = str(tmp_path / "token files")
    stream = tokenize(
        documents(spark, ROWS), resolve_tokenizer_path(name), end_id, in_id_order=True
    )
    assert write_token_files(stream, output_dir, block_tokens=1000).count() > 3
    expected = make_token_stream_rows(token_ids_by_document(ROWS, end_id, name))
    assert_same_rows(read_token_files(spark, output_dir).documents, expected)
    subset_df = read_token_files(spark, output_dir, doc_ids=(20, 41)).documents
    assert_same_rows(subset_df, [row for row in expected if 20 <= row[0] <= 41])


def test_detects_corruption_and_refuses_to_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    stream = tokenize(
        documents(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(jobs.TOKENIZER_FILE), 1
    )
    write_token_files(stream, output_dir)
    with pytest.raises(FileExistsError):
        write_token_files(stream, output_dir)
    # Simulate corruption by flipping a single bit.
    token_file = min(Path(output_dir).glob("*.rans"))
    content = bytearray(token_file.read_bytes())
    content[-6] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).documents.collect()


def test_token_file_job(spark, tiny_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in make_token_stream_rows(
            token_ids_by_document(read_sample_rows(tiny_dir), 1)
        )
    ]
    assert_same_rows(jobs.token_file_round_trip(spark, tiny_dir), expected)


def test_packing_splits_stream_into_fixed_length_sequences(spark):
    expected = token_ids_by_document(ROWS, 2)
    stream = tokenize(
        documents(spark, ROWS, partitions=5),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        2,
    )
    sequences = pack_sequences(stream, length=100).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == 100 for row in sequences[:-1])
    reconstructed = {}
    for row in sequences:
        token_ids = np.frombuffer(row.ids, stream.id_type).tolist()
        offset = 0
        for segment in row.boundaries:
            doc_token_ids = reconstructed.setdefault(segment.doc_id, [])
            assert (segment.offset, segment.start, segment.doc_tokens) == (
                offset,
                len(doc_token_ids),
                len(expected[segment.doc_id]),
            )
            doc_token_ids += token_ids[offset : offset + segment.length]
            offset += segment.length
        assert offset == row.n_tokens
    assert reconstructed == expected


@pytest.mark.parametrize("words, padding", [(2, 13), (3, 0), (15, 0), (20, 11)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    stream = tokenize(
        documents(spark, [(1, "a " * words)]),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        2,
    )
    last_sequence = (
        pack_sequences(stream, length=16, pad_id=300)
        .orderBy("sequence_id")
        .collect()[-1]
    )
    assert (
        np.frombuffer(last_sequence.ids, stream.id_type)[
            last_sequence.n_tokens - 1 :
        ].tolist()
        == [2] + [300] * padding
    )


def test_packing_job_covers_every_token_exactly_once(spark, tiny_dir):
    expected = token_ids_by_document(read_sample_rows(tiny_dir), 2)
    packed_counts = {}
    for segment in sorted(jobs.packed_pieces(spark, tiny_dir).collect()):
        assert (
            segment.start == packed_counts.get(segment.doc_id, 0)
            and segment.offset + segment.length <= 4096
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(expected[segment.doc_id][segment.start :][: segment.length], "<u4")
        )
        packed_counts[segment.doc_id] = segment.start + segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }


def test_empty_table(spark, tmp_path):
    stream = tokenize(
        documents(spark, []),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        1,
        in_id_order=True,
    )
    assert pack_sequences(stream).count() == 0
    assert write_token_files(stream, str(tmp_path / "tokens")).count() == 0
    assert read_token_files(spark, str(tmp_path / "tokens")).documents.count() == 0
