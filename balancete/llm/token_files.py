"""Read and write token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Token ids are concatenated into one stream in ascending `doc_id` order and sharded at document boundaries.
Each shard is an Arrow stream with a file footer for random access to its batches. Each row is one sequence:

    input_ids       fixed-size list of uint16, or uint32 if the vocabulary requires it
    attention_mask  fixed-size list of booleans; false only for the padding in a shard's last sequence
    doc_ids         ids of the documents that start in this sequence
    doc_starts      start offset of each of those documents within the sequence

A Parquet manifest, written last, lists the shards and their offsets in the stream.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balancete import storage
from balancete.llm.arrays import from_lists, to_binaries, to_lists
from balancete.llm.files import create_output_dir, open_for_reading, published
from balancete.llm.frames import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    estimate_row_bytes,
    to_valid_utf8,
)
from balancete.llm.text import blocks
from balancete.llm.token_ids import build_text_encoder

MANIFEST = "manifest"
SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
BATCH_TOKENS = 2**20


class _ShardWriter:
    """Packs documents into record batches with a fixed number of sequences, buffering until a batch is full."""

    def __init__(self, stream: pa.NativeFile, id_dtype: type, length: int, pad_id: int):
        self._length, self._pad_id = length, pad_id
        self._batch_tokens = max(BATCH_TOKENS // length, 1) * length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._file = pa.ipc.new_file(stream, self._schema)
        self._ids = np.zeros(0, id_dtype)
        self._starts = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._write_batch(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._file.close()

    def _write_batch(self, count: int) -> None:
        ids = np.pad(
            self._ids[:count], (0, -count % self._length), constant_values=self._pad_id
        )
        bounds = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, self._length))
        num_docs = int(bounds[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < count, self._length
            ),
            to_lists(self._doc_ids[:num_docs], bounds),
            to_lists((self._starts[:num_docs] % self._length).astype(np.int32), bounds),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts, self._doc_ids = (
            self._ids[count:],
            self._starts[num_docs:] - count,
            self._doc_ids[num_docs:],
        )


class TokenShard:
    """Random-access reader for the sequences of the shard at a URI. Local files are memory-mapped."""

    def __init__(self, uri: str):
        self._file = pa.ipc.open_file(open_for_reading(uri))
        self._batch_rows = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_idx = self._file.num_record_batches - 1
        return (
            last_batch_idx * self._batch_rows
            + self._file.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_idx, row = divmod(index, self._batch_rows)
        batch = self._file.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents in order, as (document ids, bounds within the shard, token ids)."""
        doc_ids = pa.array([], pa.int64())
        starts = np.zeros(0, np.int64)
        buffered = []
        offset = 0
        for batch_idx in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_idx)
            rows = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            new_starts = (
                offset
                + rows * batch["input_ids"].type.list_size
                + batch["doc_starts"].flatten().to_numpy()
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.append(starts, new_starts)
            buffered.append(
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            offset += len(buffered[-1])
            if batch_idx == self._file.num_record_batches - 1:
                starts = np.append(starts, offset)
            if num_complete := len(starts) - 1:
                ids, remainder = np.split(
                    np.concatenate(buffered), [starts[-1] - starts[0]]
                )
                yield doc_ids[:num_complete], starts, ids
                doc_ids = doc_ids[num_complete:]
                starts = starts[-1:]
                buffered = [remainder]


def _range_partition_by_bytes(docs: DataFrame, partition_bytes: int) -> DataFrame:
    """Sort `doc_id` and `text` into range partitions of about `partition_bytes`. Output rows with null text are padding.

    Spark balances ranges by row count, so consecutive long texts would skew one partition. Each text therefore gets one
    padding row per multiple of the mean row size. This at most doubles the rows, and none represents more than the mean.
    """
    total_bytes, num_rows = docs.agg(
        F.zeroifnull(F.sum(estimate_row_bytes())), F.count("*")
    ).first()
    num_padding_rows = F.floor(
        estimate_row_bytes() / (total_bytes // max(num_rows, 1) + 1)
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "hash"]
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
        )
        .withColumn("hash", F.xxhash64("text"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_padding_rows)))
        .select(
            "doc_id", "hash", F.when(F.col("copy") == 0, F.col("text")).alias("text")
        )
        .repartitionByRange(
            estimate_num_partitions(docs, total_bytes, partition_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .drop("hash")
    )


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    folder: str,
    eos_id: int,
    *,
    sequence_length: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 48 * 2**20,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, write the shards to a new folder and return the manifest.

    Texts are shuffled once into range partitions of about `shard_bytes`, and each task streams its partition to a file.
    When long texts have adjacent ids, a partition is at most about twice that size.
    A null or empty text produces only the EOS token. Null ids sort last, ties on id are broken by a hash of
    the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces no shards.
    A long text spans many sequences but is encoded in a single task, which needs about 20 times its size in memory.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(
        eos_id, pad_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = np.uint16 if max_id < 2**16 else np.uint32
    folder = create_output_dir(spark, folder)
    limit_arrow_batch_size()

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(
            len, (batch.filter(batch["text"].is_valid()) for batch in batches)
        )
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encode = build_text_encoder(tokenizer_json)
        file_name = f"tokens-{shard_id:07d}.arrow"
        with published(f"{folder}/{file_name}") as stream:
            writer = _ShardWriter(stream, id_dtype, sequence_length, pad_id)
            for batch in chain([first_batch], batches):
                for block in blocks(batch["text"]):
                    ids, bounds = from_lists(encode(batch["text"][block]))
                    starts = bounds[:-1] + np.arange(len(bounds) - 1)
                    writer.add(
                        batch["doc_id"][block],
                        np.insert(ids, bounds[1:], eos_id),
                        starts,
                    )
            writer.close()
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "n_sequences": [math.ceil(writer.n_tokens / sequence_length)],
            }
        )

    shards = _range_partition_by_bytes(docs, shard_bytes).mapInArrow(
        write_shard, SHARD_SCHEMA
    )
    preceding_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shards.withColumns(
        {
            "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_window)),
            "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_window)),
        }
    ).write.parquet(storage.join_path(folder, MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard with its id, file name, counts, `first_token` and `first_sequence`."""
    return spark.read.parquet(storage.join_path(folder, MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset, excluding padding) and `ids` (including EOS).

    `ids` is an array or, if `packed`, a binary of little-endian 32-bit integers, which Spark transfers much faster.
    """
    manifest, folder = read_manifest(spark, folder), storage.qualify_path(
        spark, str(folder)
    )
    build_ids_column, ids_type = (
        (to_binaries, "binary") if packed else (to_lists, "array<int>")
    )

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, bounds, ids in TokenShard(
                f"{folder}/{shard['file']}"
            ).documents():
                ids_col = build_ids_column(ids.astype("<i4"), bounds - bounds[0])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": bounds[:-1] + shard["first_token"],
                        "ids": ids_col,
                    }
                )

    partitioned_manifest = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return partitioned_manifest.mapInArrow(
        read_shards, f"doc_id long, start long, ids {ids_type}"
    )
