"""Tests for tokenization, Simple-8b encoding and token files, using the reference tokenizer and exact round trips."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from airshed.llm import queries, simple8b, tokens
from airshed.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    create_df,
    ids_crc32,
    get_documents_with_edge_cases,
    packed_ids,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_corpus,
)

FRAGMENTS = [
    *"aZé×÷ß#*;.,'! \n\t\r1  \x85\x1ćΣİ字🙂",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]


def compute_expected_ids(
    tokenizer_name: str, texts: list, eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def encode_texts(encoder: tokens.CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    encoder = tokens.CachingEncoder(tokenizer.to_str(), 7)
    assert encoder.by_words

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_ids_match()


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokens.CachingEncoder(tokenizer.to_str(), 0)
    assert not encoder.by_words
    assert encode_texts(encoder, ["One, two.\nThree"]) == [
        [*tokenizer.encode("One, two.\nThree").ids, 0]
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    encoder = tokens.CachingEncoder(
        Path(queries.resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"), 0
    )
    for text in (prose(seed % 3, 200) for seed in range(6)):
        assert encode_texts(encoder, [text]) == compute_expected_ids(
            "byte_bpe_50k.json", [text], 0
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 3, 250, 1023, 1024, 3000])),
        max_size=5,
    ),
    st.data(),
)
def test_any_block_range_decodes_independently(run_specs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, count) for bits, count in run_specs)]
    ).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded), ids)
    start_block, end_block = sorted(
        data.draw(st.integers(0, len(encoded.word_offsets) - 1)) for _ in range(2)
    )
    assert np.array_equal(
        simple8b.decode(encoded, start_block, end_block),
        ids[start_block * 1024 : end_block * 1024],
    )


def test_simple8b_uses_published_word_layout_and_escapes_large_ids():
    ids = np.array([2] * 7 + [2**32 - 1] + [2] * 22, np.uint32)
    encoded = simple8b.encode(ids)
    assert encoded.words.tolist() == [3 << 60 | (2**60 - 1) ^ (3 << 14)]
    assert encoded.escapes.tolist() == [2**32 - 1]
    assert np.array_equal(simple8b.decode(encoded), ids)


def test_token_files_store_all_documents_in_order(spark, set_conf, tmp_path):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = get_documents_with_edge_cases()
    doc_ids, texts = zip(*sorted(documents))
    ids = compute_expected_ids("word_bpe_49k.json", texts, 1)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(ids_crc32, ids),
    )
    assert collect_sorted_rows(
        queries.token_file_contents(spark, write_corpus(tmp_path, documents=documents))
    ) == list(expected)


def test_writes_edge_case_rows_and_ignores_file_from_failed_attempt(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(None, "no id"), (1, None), (1, "a"), (1, "a"), (1, "b"), (2**62, "last")]
    write_token_files(
        with_conflicting_columns(create_df(spark, rows[::-1])),
        str(tmp_path),
        queries.resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    (tmp_path / "tokens-0000000000-lost.s8b").write_bytes(b"cut off")
    rows[1:-1] = sorted(
        rows[1:-1],
        key=lambda row: int.from_bytes(
            xxhash.xxh64_digest(row[1] or "", 42), signed=True
        ),
    )
    ids = compute_expected_ids("word_bpe_49k.json", [text for _, text in rows], 1)
    expected = zip(
        accumulate(map(len, ids), initial=0),
        (doc_id for doc_id, _ in rows),
        map(packed_ids, ids),
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    ) == list(expected)


def generate_token_files(spark, rows: list[tuple], folder: Path) -> list[Path]:
    write_token_files(
        create_df(spark, rows),
        str(folder),
        queries.resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    return sorted(folder.glob("*.s8b"))


def test_range_read_skips_other_segments_and_full_read_detects_corruption(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    files = generate_token_files(
        spark, [(n, prose(n, 400)) for n in range(80)], tmp_path
    )
    all_rows = collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    starts = [start for _, start, *_ in all_rows]

    # Simulate corruption in the last segment of the first file.
    content = bytearray(files[0].read_bytes())
    content[-1000] ^= 1
    files[0].write_bytes(content)
    for range_start, range_end in (
        (starts[1], starts[3]),
        (starts[21] + 1, starts[66] + 1),
        (1, 2),
        (10**9, 10**10),
    ):
        rows = collect_sorted_rows(
            read_token_files(spark, str(tmp_path), range(range_start, range_end))
        )
        assert rows == [row for row in all_rows if range_start <= row[1] < range_end]
    with pytest.raises(Exception, match="damaged token file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_duplicate_rows_are_distributed_across_files(spark, set_conf, tmp_path):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert len(generate_token_files(spark, [(None, "")] * 600, tmp_path)) > 1
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "start") == [
        (n,) for n in range(600)
    ]
