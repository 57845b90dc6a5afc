"""Tokenize a corpus's distinct chunks once and join the token ids back to their positions.

One row per word would make the join many times larger than the corpus and turn common words into
hot keys. Lookups are therefore batched into packets:

1. Documents are hash-partitioned into *blocks* of similar size and sorted deterministically.
2. Each block deduplicates its chunks in first-occurrence order and routes each to its hash *bucket*.
   A block requests a chunk only once, however frequent it is.
3. Each bucket holds one shard of the lookup table. It tokenizes a chunk on first use and responds
   to each packet with the token ids of its chunks, in request order.
4. The block rereads its texts and matches its n-th new chunk in a bucket to that bucket's n-th result.

Nothing is broadcast or collected. A task holds the distinct chunks of one block or one bucket, and
the number of buckets equals the number of shuffle partitions.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import Protocol
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.batches import SLICE_BYTES, map_slices
from wardstar.llm.documents import (
    DeriveColumns,
    unique_column_name,
    sanitised_text,
    with_derived_columns,
)

# Larger blocks send fewer requests for common chunks but use more memory.
BLOCK_BYTES = 16 << 20

_PACKET_SCHEMA = "block long, bucket long, packet binary"
_ROWS_PER_SLICE = 256
# Safe as a delimiter because chunks are UTF-8, which never contains this byte.
_SEPARATOR = b"\xff"
# Per-row overhead added to the text size when sizing a slice.
_ROW_BYTES = 64

_UNSTABLE_INPUT_MESSAGE = (
    "The documents changed between two reads; write them to a table first"
)


class Segmenter(Protocol):
    """A tokenizer whose tokens never cross chunk boundaries."""

    @property
    def vocabulary_size(self) -> int: ...

    def split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]: ...

    def segment(self, chunks: list[bytes]) -> list[list[int]]: ...


def join_token_ids(
    docs: DataFrame,
    tokenizer: Segmenter,
    postprocess: Callable[[pa.ListArray], pa.Array],
    result_type: str,
    derive: DeriveColumns,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``postprocess`` to each text's token ids and add the columns ``derive`` builds from that.

    ``docs`` must return the same rows on every read. The job fails if a block finds more or fewer
    chunks for any bucket than it requested.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        ceil(text_bytes / block_bytes), 2 * spark.sparkContext.defaultParallelism
    )
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    temp_cols = [
        unique_column_name(docs, name)
        for name in ("block", "packed", "place", "answers")
    ]
    block_col, compressed_col, row_number_col, responses_col = temp_cols
    # Only identical texts tie in this ordering, so both passes and any retry see the same chunk order.
    ordered_df = (
        docs.withColumn(
            block_col, F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        )
        .withColumn(
            compressed_col,
            map_slices(_compress, "binary", sanitised_text().cast("binary")),
        )
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy(block_col).orderBy("doc_id", compressed_col)
            ),
        )
    )
    text_cols = (F.col(block_col).alias("block"), F.col(compressed_col).alias("packed"))
    responses_df = (
        ordered_df.select(*text_cols, row_number_col)
        .sortWithinPartitions("block", row_number_col)
        .mapInArrow(
            lambda batches: _build_lookup_requests(batches, tokenizer, num_buckets),
            _PACKET_SCHEMA,
        )
        .repartition(num_buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _encode_requested_chunks(batches, tokenizer), _PACKET_SCHEMA
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "packet")))
        .toDF(block_col, responses_col)
    )
    joined_df = (
        ordered_df.join(responses_df.hint("merge"), block_col, "left")
        .withColumn(
            responses_col, F.when(F.col(row_number_col) == 1, F.col(responses_col))
        )
        .sortWithinPartitions(block_col, row_number_col)
    )

    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(postprocess, _assemble_token_ids(batches, tokenizer, num_buckets))

    result = F.arrow_udf(compute_results, result_type)(
        F.struct(*text_cols, F.col(responses_col).alias("answers"))
    )
    return with_derived_columns(joined_df, result, derive).drop(*temp_cols)


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], tokenizer: Segmenter, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Group each block's distinct chunks by bucket and emit one request packet per group."""
    for first_row, text_slices in _iter_blocks(batches):
        distinct_chunks, chunks_by_bucket = {}, defaultdict(list)
        for texts in text_slices:
            chunks, _ = tokenizer.split(texts)
            distinct_chunks |= dict.fromkeys(_deduplicate_chunks(chunks))
        for chunk in distinct_chunks:
            chunks_by_bucket[crc32(chunk) % num_buckets].append(chunk)
        yield from _build_packet_batches(
            (first_row["block"], bucket, _SEPARATOR.join(chunks))
            for bucket, chunks in chunks_by_bucket.items()
        )


def _encode_requested_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer: Segmenter
) -> Iterator[pa.RecordBatch]:
    """Return a packet of token ids per request, with the vocabulary size as end-of-chunk sentinel."""
    typecode = _id_typecode(tokenizer)
    sentinel = [tokenizer.vocabulary_size]

    def iter_responses() -> Iterator[tuple[int, int, bytes]]:
        for bucket, requests in groupby(_iter_rows(batches), itemgetter("bucket")):
            cache = {}
            for request in requests:
                chunks = zstandard.decompress(request["packet"]).split(_SEPARATOR)
                uncached_chunks = [chunk for chunk in chunks if chunk not in cache]
                for chunk, token_ids in zip(
                    uncached_chunks, tokenizer.segment(uncached_chunks), strict=True
                ):
                    cache[chunk] = array(typecode, token_ids + sentinel).tobytes()
                yield request["block"], bucket, b"".join(map(cache.get, chunks))

    return _build_packet_batches(iter_responses())


def _assemble_token_ids(
    batches: Iterable[pa.Array], tokenizer: Segmenter, num_buckets: int
) -> Iterator[pa.ListArray]:
    """Assemble each text's token ids from the responses stored on the first row of its block."""
    for first_row, text_slices in _iter_blocks(batches):
        chunk_index = _BlockChunkIndex(
            first_row["answers"] or [], tokenizer, num_buckets
        )
        for texts in text_slices:
            chunks, offsets = tokenizer.split(texts)
            ids_by_position = chunk_index.ids_of(_deduplicate_chunks(chunks)).take(
                chunks.indices
            )
            yield pa.ListArray.from_arrays(
                ids_by_position.offsets.take(offsets), ids_by_position.values
            )
        chunk_index.require_all_read()


class _BlockChunkIndex(dict):
    """Maps each chunk to its index in a block's responses. First lookups must follow request order."""

    def __init__(self, responses: list[dict], tokenizer: Segmenter, num_buckets: int):
        typecode = _id_typecode(tokenizer)
        sentinel = tokenizer.vocabulary_size
        payloads = [
            np.frombuffer(zstandard.decompress(response["packet"]), typecode)
            for response in responses
        ]
        spans = pairwise(
            accumulate(
                (np.count_nonzero(payload == sentinel) for payload in payloads),
                initial=0,
            )
        )
        self._unread = {
            response["bucket"]: iter(range(*next(spans))) for response in responses
        }
        self._buckets = num_buckets
        values = np.frombuffer(b"".join(payloads), typecode)
        chunk_ends = np.flatnonzero(values == sentinel)
        offsets = np.append(0, chunk_ends - np.arange(len(chunk_ends))).astype(np.int32)
        self._ids = pa.ListArray.from_arrays(
            offsets, values[values != sentinel].astype(np.int32)
        )

    def __missing__(self, chunk: bytes) -> int:
        try:
            self[chunk] = index = next(self._unread[crc32(chunk) % self._buckets])
        except (KeyError, StopIteration):
            raise ValueError(_UNSTABLE_INPUT_MESSAGE) from None
        return index

    def require_all_read(self) -> None:
        if any(map(list, self._unread.values())):
            raise ValueError(_UNSTABLE_INPUT_MESSAGE)

    def ids_of(self, chunks: np.ndarray) -> pa.ListArray:
        return self._ids.take(
            np.fromiter(map(self.__getitem__, chunks), np.int32, len(chunks))
        )


def _id_typecode(tokenizer: Segmenter) -> str:
    return "H" if tokenizer.vocabulary_size < 2**16 else "I"


def _deduplicate_chunks(chunks: pa.DictionaryArray) -> np.ndarray:
    """Return the distinct chunks in order of first occurrence."""
    return chunks.dictionary.to_numpy(zero_copy_only=False)


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
    )


def _iter_rows(batches: Iterable[pa.RecordBatch | pa.Array]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch[start : start + _ROWS_PER_SLICE].to_pylist()


def _iter_blocks(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[tuple[dict, Iterator[list[bytes]]]]:
    """Yield each block's first row and an iterator over slices of its decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress

    def iter_text_slices(rows: Iterable[dict]) -> Iterator[list[bytes]]:
        texts, size = [], 0
        for row in rows:
            if size >= SLICE_BYTES:
                yield texts
                texts, size = [], 0
            texts.append(decompress(row["packed"]))
            size += len(texts[-1]) + _ROW_BYTES
        yield texts

    for _, rows in groupby(_iter_rows(batches), itemgetter("block")):
        first_row = next(rows)
        yield first_row, iter_text_slices(chain([first_row], rows))


def _build_packet_batches(
    packets: Iterable[tuple[int, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Build record batches from (block, bucket, payload) tuples, compressing each payload."""
    compress = zstandard.ZstdCompressor().compress
    rows = (
        {"block": block, "bucket": bucket, "packet": compress(payload)}
        for block, bucket, payload in packets
    )
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in batched(rows, _ROWS_PER_SLICE)
    )
