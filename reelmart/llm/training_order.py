"""Write packed token sequences to shards in training order.

Tokenized documents are concatenated in id order into one stream, which is split into fixed-length sequences. A keyed
permutation assigns each sequence a slot. Each range of slots becomes one shard: a file of raw token ids in which slot
``s`` starts at byte offset ``(s mod sequences_per_shard) * stride``. Training reads the files sequentially and needs
only a slot number to resume.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.functions.constants import constant_array
from reelmart.llm.feistel import FeistelPermutation
from reelmart.llm.vocabulary import Vocabulary
from reelmart.llm.workers import (
    lengths_to_offsets,
    iter_chunk_slices,
    distribute_package,
)
from reelmart.scratch import eager_shuffle_cleanup, staging
from reelmart.session import get_shuffle_partitions
from reelmart.sources.paths import SharedPath

# Larger batches benefit more from word deduplication during encoding, but use more memory.
ENCODE_BATCH_BYTES = 4 << 20
MANIFEST_FILE = "manifest.json"
INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "sequence": pa.int64(),
        "n_tokens": pa.int32(),
        "tokens_crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TrainingShards:
    """A fully written directory of shards, readable without Spark."""

    folder: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: str

    @classmethod
    def open(cls, folder: str) -> TrainingShards:
        fs, path = _resolve_filesystem(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The invertible mapping from a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def read(self, from_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield all sequences from ``from_slot`` onward, seeking directly to the first."""
        fs, path = _resolve_filesystem(self.folder)
        for shard in range(
            from_slot // self.sequences_per_shard,
            self.shards if from_slot < self.sequences else 0,
        ):
            with fs.open_input_file(_shard_path(path, shard)) as source:
                source.seek(
                    max(from_slot - shard * self.sequences_per_shard, 0) * self.stride
                )
                while record := source.read(self.stride):
                    yield np.frombuffer(record, self.dtype)

    def index(self, spark: SparkSession) -> DataFrame:
        """Return one row per sequence with its location, unpadded token count, checksum and document ids."""
        return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> TrainingShards:
    """Tokenize ``docs (doc_id, text)`` into a new ``folder`` accessible to Spark and pyarrow on all executors.

    Each document ends with the end-of-text token, which also pads the stream's last sequence. A null or empty text
    yields only that token, a long one spans several sequences, and duplicate rows are kept. Null ids sort first. Empty
    input produces no shards. The output depends on the rows and ``key``, not on row order or partitioning.

    Shards are written in up to ``waves`` passes, so only a fraction of the tokens is shuffled at a time. Task retries
    are idempotent. The manifest is written last, so a directory without one is incomplete.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    distribute_package(spark)
    (target / "index").make_folder()
    with staging(spark, "tokens") as stage:
        stream, num_tokens = _with_stream_offsets(stage(_tokenize(docs, vocabulary)))
        layout = (
            sequence_length,
            sequences_per_shard,
            vocabulary.dtype,
            vocabulary.end_of_text,
        )
        shards = TrainingShards(target.absolute(), num_tokens, *layout, key)
        chunks = _split_into_sequence_chunks(stream, shards)
        shards_per_wave = max(1, math.ceil(shards.shards / waves))
        num_partitions = min(shards_per_wave, get_shuffle_partitions(spark))
        for first_shard in range(0, shards.shards, shards_per_wave):
            wave_chunks = chunks.where(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            partition_id = F.expr(
                f"int((shard - {first_shard}L) * {num_partitions} div {shards_per_wave})"
            )
            sorted_df = wave_chunks.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions("slot", "start")
            index = sorted_df.mapInArrow(
                lambda batches: _write_shards(batches, shards),
                from_arrow_schema(INDEX_SCHEMA),
            )
            with eager_shuffle_cleanup(spark):
                index.write.parquet(str(target / "index"), mode="append")
    (target / MANIFEST_FILE).write_text(json.dumps(asdict(shards), indent=2))
    return shards


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``tokens`` and their ``start`` and ``end`` offsets in its range partition (``part``)."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    bytes_per_token = np.dtype(vocabulary.dtype).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        position = 0
        for batch in batches:
            for row_slice in iter_chunk_slices(
                batch["text"], ENCODE_BATCH_BYTES, len(batch)
            ):
                tokens = broadcast_vocab.value.encode(batch["text"][row_slice])
                offsets = (
                    position
                    + lengths_to_offsets(pc.binary_length(tokens).to_numpy())
                    // bytes_per_token
                )
                position = offsets[-1]
                partition_ids = np.full(len(tokens), partition_id, np.int32)
                columns = [
                    partition_ids,
                    offsets[:-1],
                    offsets[1:],
                    batch["doc_id"][row_slice],
                    tokens,
                ]
                yield pa.record_batch(
                    columns, ["part", "start", "end", "doc_id", "tokens"]
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        encode, "part int, start long, end long, doc_id long, tokens binary"
    )


def _with_stream_offsets(tokenized: DataFrame) -> tuple[DataFrame, int]:
    """Convert ``start`` and ``end`` from partition-local to global offsets, and also return the total token count."""
    sizes = dict(tokenized.groupBy("part").agg(F.max("end")).collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(constant_array(offsets, "long"), "part")
    return (
        tokenized.withColumns(
            {"start": offset + F.col("start"), "end": offset + F.col("end")}
        ),
        offsets[-1],
    )


def _split_into_sequence_chunks(stream: DataFrame, shards: TrainingShards) -> DataFrame:
    """Split documents at sequence boundaries into one row per chunk, with the sequence's slot and shard."""
    length = shards.sequence_length
    bytes_per_token = np.dtype(shards.dtype).itemsize
    chunk_start = f"greatest(start, sequence * {length})"
    chunk_end = f"least(end, (sequence + 1) * {length})"
    tokens_expr = f"substring(tokens, int(({chunk_start} - start) * {bytes_per_token}) + 1, int({chunk_end} - {chunk_start}) * {bytes_per_token})"
    chunks = stream.withColumn(
        "sequence",
        F.expr(f"explode(sequence(start div {length}, (end - 1) div {length}))"),
    )
    chunks = chunks.selectExpr(
        "doc_id", "sequence", "start", f"{tokens_expr} AS tokens"
    )

    def compute_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(shards.permutation.forward(sequences.to_numpy()))

    # explode blocks predicate pushdown, so filtering to a wave does not evaluate the UDF a second time.
    with_slots = chunks.withColumn(
        "slot", F.explode(F.array(F.arrow_udf(compute_slots, "long")("sequence")))
    )
    return with_slots.withColumn(
        "shard", F.expr(f"int(slot div {shards.sequences_per_shard})")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], shards: TrainingShards
) -> Iterator[pa.RecordBatch]:
    """Stream chunks, already sorted by slot and start, to their shard files and yield each shard's index rows."""
    fs, path = _resolve_filesystem(shards.folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
            index_rows = [
                _write_sequence(sink, slot_chunks, shards)
                for _, slot_chunks in groupby(shard_chunks, itemgetter("slot"))
            ]
        fs.move(temp_path, _shard_path(path, shard))
        yield pa.RecordBatch.from_pylist(index_rows, INDEX_SCHEMA)


def _write_sequence(
    sink: pa.NativeFile, chunks: Iterable[dict], shards: TrainingShards
) -> dict:
    chunks = list(chunks)
    tokens = b"".join(chunk["tokens"] for chunk in chunks)
    num_tokens = len(tokens) // np.dtype(shards.dtype).itemsize
    record = (
        tokens
        + np.full(
            shards.sequence_length - num_tokens, shards.end_of_text, shards.dtype
        ).tobytes()
    )
    sink.write(record)
    return {name: chunks[0][name] for name in ("slot", "shard", "sequence")} | {
        "byte_offset": chunks[0]["slot"] % shards.sequences_per_shard * shards.stride,
        "n_tokens": num_tokens,
        "tokens_crc32": zlib.crc32(record),
        "doc_ids": [chunk["doc_id"] for chunk in chunks],
    }


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:07d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the pyarrow filesystem and path. Unlike Hadoop, pyarrow needs the ``s3://`` scheme and escaped URIs."""
    if folder.startswith("/"):
        return FileSystem.from_uri(folder)
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
