import base64
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries, recipe
from reelmart.llm.feistel import FeistelPermutation
from reelmart.llm.training_order import TrainingShards, write_training_shards
from reelmart.llm.vocabulary import Vocabulary
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TOKENS = [*(bytes([byte]) for byte in range(256)), b"ab", b" a"]
VOCABULARY = Vocabulary(
    "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(TOKENS)
    )
)
FRAGMENTS = [
    *"aZ1'.@[`{~ \n\t\0\x1c\x7fé中\N{NO-BREAK SPACE}\N{EM SPACE}",
    "  ",
    "the",
    "s",
    "ll",
    "...",
]
ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, "é😀 <|endoftext|>\n\n"),
]
ROWS += [
    (5, generate_text(5000, "long")),
    *((n, generate_text(n % 30, n)) for n in range(6, 100)),
]


def write(docs_df, output_dir: Path, **options) -> TrainingShards:
    options = {
        "key": "first",
        "sequence_length": 64,
        "sequences_per_shard": 50,
    } | options
    return write_training_shards(docs_df, VOCABULARY, str(output_dir), **options)


def read_shard_files(shards_dir: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(shards_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("training") / "with space"
    write(with_conflicting_columns(documents(spark, ROWS)), output_dir)
    return output_dir


@pytest.fixture(scope="module")
def real_vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(
        spark, f"{os.environ['TOKENIZER_DIR']}/{recipe.VOCABULARY_FILE}"
    )


def encode_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    encoded = vocabulary.encode(pa.array(["sliced off", *texts])[1:])
    return [
        np.frombuffer(tokens, vocabulary.dtype).tolist()
        for tokens in encoded.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(real_vocabulary, texts):
    expected_ids = [
        real_vocabulary.encoding.encode_ordinary(text or "") for text in texts
    ]
    assert encode_token_ids(real_vocabulary, texts) == [
        [*ids, real_vocabulary.end_of_text] for ids in expected_ids
    ]


@pytest.mark.parametrize("character", [" ", "é"])
def test_encodes_very_long_word_losslessly(real_vocabulary, character):
    (ids,) = encode_token_ids(real_vocabulary, [character * 2_000_000])
    assert real_vocabulary.encoding.decode(ids[:-1]) == character * 2_000_000


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    permuted = permutation.forward(np.arange(size))
    assert sorted(permuted) == list(range(size)) == list(permutation.backward(permuted))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in "ab"
    )
    assert (
        max(
            abs(np.corrcoef(permuted_a[1:], other)[0, 1])
            for other in (indices[1:], permuted_a[:-1], permuted_b[1:])
        )
        < 0.04
    )


def test_inverting_permutation_recovers_all_texts(folder):
    shards = TrainingShards.open(str(folder))
    stream = np.stack(list(shards.read()))[
        shards.permutation.forward(np.arange(shards.sequences))
    ].ravel()
    assert set(stream[shards.tokens - 1 :]) == {shards.end_of_text}
    *encoded_texts, _ = np.split(
        stream[: shards.tokens],
        np.flatnonzero(stream[: shards.tokens] == shards.end_of_text) + 1,
    )
    assert [VOCABULARY.encoding.decode(ids[:-1].tolist()) for ids in encoded_texts] == [
        text or "" for _, text in ROWS
    ]


def test_index_locates_each_sequence_at_fixed_stride(spark, folder):
    shards = TrainingShards.open(str(folder))
    files = read_shard_files(folder)
    index = sorted(shards.index(spark).collect())
    assert [row.slot for row in index] == list(range(shards.sequences))
    assert sum(row.n_tokens for row in index) == shards.tokens
    assert len(files) == shards.shards > 4 and {len(file) for file in files[:-1]} == {
        50 * 64 * 2
    }
    for row in index:
        assert (
            zlib.crc32(files[row.shard][row.byte_offset :][: shards.stride])
            == row.tokens_crc32
        )


def test_read_resumes_from_any_slot(folder):
    shards = TrainingShards.open(str(folder))
    all_sequences = [sequence.tolist() for sequence in shards.read()]
    for slot in (
        1,
        50,
        123,
        shards.sequences - 1,
        shards.sequences,
        shards.sequences + 1,
    ):
        assert [sequence.tolist() for sequence in shards.read(slot)] == all_sequences[
            slot:
        ]


@pytest.mark.usefixtures("like_a_large_cluster")
def test_output_depends_on_key_but_not_partitioning_or_wave_count(
    spark, folder, tmp_path
):
    docs_df = documents(spark, ROWS[::-1]).repartition(7)
    write(docs_df, tmp_path / "again", waves=1)
    write(docs_df, tmp_path / "other", waves=1, key="second")
    assert (
        read_shard_files(folder)
        == read_shard_files(tmp_path / "again")
        != read_shard_files(tmp_path / "other")
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    shards = write(documents(spark, []), tmp_path / "empty")
    assert list(shards.read()) == shards.index(spark).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), tmp_path / "empty")


def test_training_sequences_cover_all_documents(spark, small_tables):
    index = sorted(
        queries.training_sequences(spark, small_tables).collect(),
        key=lambda row: row.sequence,
    )
    assert sorted(row.slot for row in index) == list(range(len(index)))
    assert {row.n_tokens for row in index[:-1]} == {2048}
    assert {
        doc_id
        for row in index
        for doc_id in range(row.first_doc_id, row.last_doc_id + 1)
    } == set(range(200))
