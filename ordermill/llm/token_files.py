"""Read and write token ids as Huffman-coded binary shards, sorted by ascending `doc_id`.

All shards share one code, built from corpus-wide token frequencies. Each shard is self-contained:

    payload      the encoded documents, most significant bit first, each document byte-aligned
    doc_ids      int64 per document
    has_id       uint8 per document; 0 if its `doc_id` is null
    n_tokens     int64 per document
    checkpoints  int64 per block of a document: the block's bit offset in the payload
    lengths      uint8 per vocabulary id: the length of its canonical code, or 0
    footer       uint64 each: payload bytes, documents, blocks, vocabulary size, ids per block,
                 CRC-32 of the payload, CRC-32 of the five arrays; then the magic bytes "HUFFIDS1"

All numbers are little-endian. The `manifest` Parquet table next to the shards lists them in order.
It is written last, and unlisted files, such as orphans left by a lost executor, are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import named_columns
from ordermill.llm.batches import (
    CHUNK_SIZE,
    Batches,
    Ragged,
    bounded_slices,
    chunks,
    lengths_to_offsets,
    concat_ranges,
)
from ordermill.llm.frames import working_tables
from ordermill.llm.huffman import HuffmanCode, compute_code_lengths
from ordermill.llm.tokenizing import PACKED_ID_DTYPE
from ordermill.storage import to_arrow_uri, exists, materialize, write_table

_MAGIC_BYTES = b"HUFFIDS1"
_FOOTER_FORMAT = "<7Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MANIFEST_SCHEMA = "task bigint, part bigint, file string, n_docs bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_code_bits: int = 18,
    block_size: int = 256,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Write rows of `doc_id` and packed `ids` to a new directory at `path`; return the manifest.

    Rows with a null `doc_id` sort last. Rows that share a `doc_id` are all written, ordered by
    checksum and encoded payload. Null `ids` are treated as empty, and empty input produces no
    shards. Documents are encoded before the sort shuffle. Executors access `path` through PyArrow
    filesystems.
    """
    spark = tokens.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    uri = to_arrow_uri(spark, path)
    with working_tables(spark):
        docs = tokens.select(
            *named_columns(doc_id="bigint(doc_id)", ids="coalesce(ids, X'')")
        )
        docs = materialize(docs, "zstd")
        code = HuffmanCode(
            compute_code_lengths(count_token_ids(docs), max_code_bits), block_size
        )

        def write_partition(batches: Batches) -> Batches:
            for shard_index, shard_batches in enumerate(
                _split_into_shards(batches, shard_bytes)
            ):
                entry = _write_shard(
                    uri,
                    TaskContext.get().partitionId(),
                    shard_index,
                    shard_batches,
                    code,
                )
                yield pa.RecordBatch.from_pylist([entry])

        encoded_docs = _huffman_encode(docs, code)
        sort_keys = [encoded_docs.doc_id.asc_nulls_last(), "checksum"]
        sorted_docs = encoded_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "payload"
        )
        manifest = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).selectExpr(
            "file",
            "sum(n_tokens) OVER (ORDER BY task, part) - n_tokens AS start",
            "n_tokens",
            "n_docs",
            "n_bytes",
        )
        return write_table(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and packed `ids`."""
    uri = to_arrow_uri(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for entry, shard in _open_shards(uri, batches):
            yield from shard.documents(entry["start"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _repartition_by_shard(spark.read.parquet(f"{path}/manifest")).mapInArrow(
        read_partition, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets [start, stop) as one row of `start` and `ids` per shard.

    Only blocks that overlap the range are fetched and decoded.
    """
    uri = to_arrow_uri(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for entry, shard in _open_shards(uri, batches):
            read_start = max(start, entry["start"])
            ids = shard.ids(
                read_start - entry["start"],
                min(stop - entry["start"], entry["n_tokens"]),
            )
            yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

    manifest = spark.read.parquet(f"{path}/manifest")
    overlapping_shards = manifest.where(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return _repartition_by_shard(overlapping_shards).mapInArrow(
        read_partition, "start bigint, ids binary"
    )


def count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Return each token id's frequency. Tasks pre-aggregate to shuffle one count per distinct id."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in chunks(batches, "ids"):
            ids = Ragged.from_bytes(batch["ids"], PACKED_ID_DTYPE).values
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    frequencies = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
    )
    ids, counts = (column.to_numpy() for column in frequencies.toArrow().columns)
    return np.bincount(ids, counts).astype(np.int64)


def _huffman_encode(tokens: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in chunks(batches, "ids", CHUNK_SIZE // 4):
            ids = Ragged.from_bytes(batch["ids"], PACKED_ID_DTYPE)
            payload, checkpoints = code.encode(ids)
            columns = [
                batch["doc_id"],
                ids.lengths,
                payload.to_bytes(),
                checkpoints.to_bytes(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "payload", "checkpoints"]
            )

    schema = "doc_id bigint, n_tokens bigint, payload binary, checkpoints binary"
    return tokens.mapInArrow(encode_partition, schema).selectExpr(
        "*", "crc32(payload) AS checksum"
    )


def _split_into_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in chunks(batches, "payload", min(shard_bytes, CHUNK_SIZE)):
        buffer.append(batch)
        buffered_bytes += batch["payload"].nbytes
        if buffered_bytes >= shard_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _write_shard(
    uri: str,
    partition_id: int,
    shard_index: int,
    batches: list[pa.RecordBatch],
    code: HuffmanCode,
) -> dict:
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    filename = f"shard-{partition_id:05d}-{shard_index:03d}-{uuid.uuid4().hex[:8]}.ids"
    docs = pa.concat_batches(batches)
    payload = Ragged.from_bytes(docs["payload"])
    n_tokens = docs["n_tokens"].to_numpy()
    checkpoints = Ragged.from_bytes(docs["checkpoints"], "i8")
    index_arrays = (
        docs["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        docs["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        n_tokens.astype("<i8"),
        (checkpoints.values + 8 * payload.offsets[checkpoints.owners]).astype("<i8"),
        code.lengths,
    )
    index = b"".join(array.tobytes() for array in index_arrays)
    sizes = len(payload.values), len(docs), len(checkpoints.values), len(code.lengths)
    checksums = zlib.crc32(payload.values), zlib.crc32(index)
    with fs.open_output_stream(f"{root}/{filename}") as output:
        output.write(payload.values)
        output.write(
            index
            + struct.pack(
                _FOOTER_FORMAT, *sizes, code.block_size, *checksums, _MAGIC_BYTES
            )
        )
        stats = {
            "n_docs": len(docs),
            "n_tokens": int(n_tokens.sum()),
            "n_bytes": output.tell(),
        }
    return {"task": partition_id, "part": shard_index, "file": filename, **stats}


def _repartition_by_shard(manifest: DataFrame) -> DataFrame:
    return manifest.repartitionByRange(max(manifest.count(), 1), "start")


def _open_shards(uri: str, manifest: Batches) -> Iterator[tuple[dict, "Shard"]]:
    fs, root = FileSystem.from_uri(uri)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            yield entry, Shard(file)


class Shard:
    """Shard reader that keeps only the index in memory. Raises ValueError on a corrupt shard."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        *sizes, self.payload_crc, index_crc, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        payload_bytes, n_docs, n_blocks, vocab_size, block_size = sizes
        if magic != _MAGIC_BYTES:
            raise ValueError("Not a complete shard of token ids")
        index = file.read_at(footer_offset - payload_bytes, payload_bytes)
        if zlib.crc32(index) != index_crc:
            raise ValueError("The shard's index is damaged")
        index_dtype = f"({n_docs},)<i8, ({n_docs},)?, ({n_docs},)<i8, ({n_blocks},)<i8, ({vocab_size},)u1"
        ((doc_ids, has_id, self.n_tokens, checkpoints, code_lengths),) = np.frombuffer(
            index, index_dtype
        )
        self.doc_ids = pa.array(doc_ids, mask=~has_id)
        self.code = HuffmanCode(code_lengths, block_size)
        block_counts = self.code.block_counts(self.n_tokens)
        self.doc_blocks, self.doc_starts = lengths_to_offsets(
            block_counts
        ), lengths_to_offsets(self.n_tokens)
        block_starts = np.repeat(
            self.doc_starts[:-1], block_counts
        ) + block_size * concat_ranges(0, block_counts)
        self.block_starts = np.append(block_starts, self.doc_starts[-1])
        self.block_bits = np.append(checkpoints, 8 * payload_bytes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard-relative offsets [start, stop)."""
        start_block = np.searchsorted(self.block_starts, start, "right") - 1
        _, ids = self._blocks(start_block, np.searchsorted(self.block_starts, stop))
        return ids[start - self.block_starts[start_block] :][: stop - start]

    def documents(self, token_offset: int = 0) -> Batches:
        checksum = 0
        for doc_slice in bounded_slices(
            np.diff(self.doc_blocks) * self.code.block_size, CHUNK_SIZE
        ):
            payload, ids = self._blocks(
                self.doc_blocks[doc_slice.start], self.doc_blocks[doc_slice.stop]
            )
            checksum = zlib.crc32(payload, checksum)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[doc_slice],
                    "start": token_offset + self.doc_starts[doc_slice],
                    "n_tokens": self.n_tokens[doc_slice].copy(),
                    "ids": Ragged(
                        ids, lengths_to_offsets(self.n_tokens[doc_slice])
                    ).to_bytes(),
                }
            )
        if checksum != self.payload_crc:
            raise ValueError("The shard's payload is damaged")

    def _blocks(self, start_block: int, stop_block: int) -> tuple[bytes, np.ndarray]:
        start_byte = self.block_bits[start_block] // 8
        stop_byte = (self.block_bits[stop_block] + 7) // 8
        payload = self.file.read_at(stop_byte - start_byte, start_byte)
        block_sizes = np.diff(self.block_starts[start_block : stop_block + 1])
        ids = self.code.decode(
            payload,
            self.block_bits[start_block:stop_block] - 8 * start_byte,
            block_sizes,
        )
        return payload, ids.astype(PACKED_ID_DTYPE, copy=False)
