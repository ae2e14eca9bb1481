"""Store a corpus as compressed shards of token ids, sorted by ``doc_id``.

An output folder contains ``shards-*/*.tok`` and a Parquet ``manifest`` listing each shard with its
global token offset. The manifest is written last and serves as the commit marker. All shards share
one Huffman code, built from corpus-wide token frequencies. Each shard is self-contained and has the
following little-endian layout:

    header       "HUFTOK01", then five uint32: document count, block count, ids per block, code size, CRC-32 of the body
    documents    per document: doc_id int64, token count int64, null flag (1 if doc_id is null)
    checkpoints  per block: starting bit offset in the payload, int64
    code         one byte per vocabulary id: its code length; zlib-compressed
    payload      the Huffman-coded ids, most significant bit first
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    slice_by_size,
    iter_text_blocks,
    unpack_binary,
)
from offerprep.llm.documents import document_id, row_id, sanitized_text
from offerprep.llm.huffman import HuffmanCode, limited_code_lengths
from offerprep.llm.tokenizing import Encoder, TokenBlock, ids_type
from offerprep.operators.sequences import with_global_measures, running_sum
from offerprep.operators.tuning import get_shuffle_partition_count
from offerprep.storage.files import open_location, whole_file
from offerprep.storage.folders import exists, materialize, qualify_path, scratch_scope

_MAGIC = b"HUFTOK01"
_HEADER = "<8s5I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_SHARDS_PER_TASK = 32


class Shard:
    """A single shard file, with random access to its token ids."""

    def __init__(self, content: bytes) -> None:
        magic, num_docs, num_blocks, self._block_size, code_size, checksum = (
            struct.unpack_from(_HEADER, content)
        )
        body = content[struct.calcsize(_HEADER) :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("The file is no token shard, or is damaged.")
        self.documents = np.frombuffer(body, _DOCUMENT_DTYPE, num_docs)
        self.offsets = sizes_to_offsets(self.documents["n_tokens"])
        self._checkpoints = np.frombuffer(
            body, "<i8", num_blocks, self.documents.nbytes
        )
        code_and_payload = body[self.documents.nbytes + self._checkpoints.nbytes :]
        self._code = HuffmanCode(
            np.frombuffer(zlib.decompress(code_and_payload[:code_size]), np.uint8)
        )
        self._payload = code_and_payload[code_size:]

    @staticmethod
    def build(
        doc_ids: pa.Array, tokens: TokenBlock, code: HuffmanCode, block_size: int
    ) -> bytes:
        """Serialize the given documents in the shard file format."""
        columns = [doc_ids.fill_null(0), np.diff(tokens.offsets), doc_ids.is_null()]
        documents = np.rec.fromarrays(
            list(map(np.asarray, columns)), dtype=_DOCUMENT_DTYPE
        )
        payload, checkpoints = code.encode(tokens.ids, block_size)
        compressed_lengths = zlib.compress(code.lengths.tobytes())
        body = b"".join(
            [
                documents.tobytes(),
                checkpoints.astype("<i8").tobytes(),
                compressed_lengths,
                payload,
            ]
        )
        sizes = len(documents), len(checkpoints), block_size, len(compressed_lengths)
        return struct.pack(_HEADER, _MAGIC, *sizes, zlib.crc32(body)) + body

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that overlap that range."""
        stop = min(stop, int(self.offsets[-1]))
        start_block = start // self._block_size
        stop_block = -(-stop // self._block_size)
        offset = start_block * self._block_size
        decoded = self._code.decode(
            self._payload,
            self._checkpoints[start_block:stop_block],
            self._block_size,
            stop - offset,
        )
        return decoded[start - offset :]


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    eos_id: int,
    max_bits: int = 18,
    block_size: int = 512,
    shard_tokens: int = 2 << 20,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the shards to a folder with no existing manifest.

    Null or empty text is encoded as just the EOS token. Rows with a duplicate ``doc_id`` are all
    written, ordered by a hash of their token ids, and null ``doc_id`` values sort last. Documents
    are never split, so a shard exceeds ``shard_tokens`` if a single document does. Empty input
    produces no shards. Extra columns may have any name.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    vocab_size = max(encoder.vocabulary_size, eos_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    location = qualify_path(spark, folder)
    shard_dir = f"shards-{uuid.uuid4().hex}"

    with scratch_scope(spark):
        tokenized = materialize(_tokenize(docs, encoder, eos_id, dtype))
        token_counts = _count_ids(tokenized, vocab_size, dtype)
        code_lengths = limited_code_lengths(token_counts, max_bits)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (file_system, root), code = open_location(location), HuffmanCode(
                code_lengths
            )
            for shard_index, batch in enumerate(
                _rebatch_by_shard(batches, shard_tokens)
            ):
                tokens = TokenBlock(*unpack_binary(batch["ids"], dtype))
                # Task retries are idempotent: they receive the same rows and write the same files.
                shard_path = f"{shard_dir}/{TaskContext.get().partitionId():08}-{shard_index:06}.tok"
                with whole_file(file_system, f"{root}/{shard_path}") as stream:
                    stream.write(Shard.build(batch["doc_id"], tokens, code, block_size))
                yield pa.record_batch(
                    {
                        "file": [shard_path],
                        "n_docs": [batch.num_rows],
                        "n_tokens": [len(tokens.ids)],
                    }
                )

        num_partitions = max(
            get_shuffle_partition_count(spark),
            int(token_counts.sum()) // (shard_tokens * _SHARDS_PER_TASK),
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "ids_hash", "row_id"]
        sorted_docs = tokenized.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = materialize(
            sorted_docs.mapInArrow(
                write_shards, "file string, n_docs long, n_tokens long"
            )
        )
        manifest = with_global_measures(shards, ["file"], stop=running_sum("n_tokens"))
        manifest.selectExpr(*shards.columns, "stop - n_tokens AS start").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``, including EOS.

    If ``packed`` is set, ``ids`` is a binary column of little-endian 32-bit integers instead of an array.
    """
    location = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(location)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
                shard = Shard(stream.read())
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        shard.documents["doc_id"].copy(),
                        mask=shard.documents["no_id"].copy(),
                    ),
                    "start": entry["start"] + shard.offsets[:-1],
                    "n_tokens": np.diff(shard.offsets),
                    "ids": TokenBlock(
                        shard.ids(0, shard.offsets[-1]), shard.offsets
                    ).as_column(packed),
                }
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = max(
        get_shuffle_partition_count(spark), manifest.count() // _SHARDS_PER_TASK
    )
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    return manifest.repartition(num_partitions, "file").mapInArrow(read_shards, schema)


def _tokenize(docs: DataFrame, encoder: Encoder, eos_id: int, dtype: str) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in encoder.encode(batches):
            yield pack_binary(
                np.insert(ids, offsets[1:], eos_id),
                offsets + np.arange(len(offsets)),
                dtype,
            )

    n_tokens = F.expr(f"length(ids) DIV {np.dtype(dtype).itemsize} AS n_tokens")
    encoded = docs.select(document_id(), encode(sanitized_text()).alias("ids"))
    return encoded.select("*", n_tokens, F.xxhash64("ids").alias("ids_hash"), row_id())


def _count_ids(tokenized: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count the occurrences of each token id in the corpus, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for block in iter_text_blocks(batch["ids"] for batch in batches):
            partial_counts += np.bincount(
                unpack_binary(block, dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, seen long")
        .groupBy("id")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input rows into one record batch per shard."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *complete_slices, last_slice = slice_by_size(
            combined["n_tokens"].to_numpy(), shard_tokens
        )
        yield from (combined[shard_slice] for shard_slice in complete_slices)
        pending = [combined[last_slice]]
    yield from pending
