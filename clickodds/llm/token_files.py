"""Parallel reader and writer for a tokenized corpus stored as entropy-coded files.

Files contain segments of about ``segment_ids`` tokens, sorted by ``doc_id``. Each segment holds a
document index and one ``rans.EncodedRun``, whose frequency table is computed over the whole segment
and shared by all its blocks. Segments are stored as Parquet rows, so Spark commits them exactly
once despite task failures or retries and can read them from any file system.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.llm.batches import Columns, map_tasks, counts_to_offsets, to_binaries
from clickodds.llm.corpus import select_texts
from clickodds.llm.rans import (
    STORAGE_DTYPES,
    EncodedRun,
    CorruptDataError,
    decode,
    encode,
)
from clickodds.llm.tokenizer import TOKENIZER_BATCH_BYTES, SharedEncoder

SEGMENT_IDS = 2**21
FULL_ID_RANGE = (-(2**63), 2**63 - 1)

# ``part`` is the file's partition id, and ``part_offset`` is the segment's token offset in it.
# ``documents`` holds (doc_id, token count) pairs as little-endian 64-bit integers.
SEGMENT_SCHEMA = (
    "part int, part_offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "documents binary, documents_crc32 bigint, "
) + ", ".join(f"{name} binary" for name in STORAGE_DTYPES)

# Rows are megabytes in size, so the writer must check its buffer sizes after every row.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to a new directory at ``path``.

    Empty and null texts are stored as just ``end_id``. Documents are never split across segments.
    Rows with a duplicate ``doc_id`` are all written, ordered by text.
    """
    encoder = SharedEncoder(docs.sparkSession, vocabulary_file)
    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encode_partition = partial(_write_part, encoder, end_id, segment_ids)
    segments_df = map_tasks(
        sorted_df, encode_partition, SEGMENT_SCHEMA, TOKENIZER_BATCH_BYTES
    )
    segments_df.write.options(**WRITER_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Read the documents in the inclusive ``doc_id_range``, decoding only the required blocks.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` (packed as
    little-endian unsigned 32-bit integers). The read fails on a checksum mismatch.
    """
    segments_df = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    part_sizes = (
        segments_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("ids"))
        .toArrow()
        .sort_by("part")
    )
    part_starts = dict(
        zip(
            part_sizes["part"].to_pylist(),
            counts_to_offsets(part_sizes["ids"].to_numpy()).tolist(),
        )
    )
    min_id, max_id = doc_id_range
    filtered_df = segments_df.filter(
        (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_tasks(
        filtered_df, partial(_read_part, part_starts, doc_id_range), schema
    )


def _write_part(
    encoder: SharedEncoder,
    end_id: int,
    segment_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    documents, buffered_tokens, part_offset = [], 0, 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], end_id)
        for document in zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])):
            documents.append(document)
            buffered_tokens += len(document[1])
            if buffered_tokens >= segment_ids:
                yield _encode_segment(documents, part_offset)
                documents, buffered_tokens, part_offset = (
                    [],
                    0,
                    part_offset + buffered_tokens,
                )
    if documents:
        yield _encode_segment(documents, part_offset)


def _encode_segment(
    documents: list[tuple[int, np.ndarray]], part_offset: int
) -> Columns:
    run = encode(np.concatenate([ids for _, ids in documents]))
    index_bytes = np.array(
        [(doc_id, len(ids)) for doc_id, ids in documents], "<i8"
    ).tobytes()
    return {
        "part": [TaskContext.get().partitionId()],
        "part_offset": [part_offset],
        "n_tokens": [run.length],
        "first_doc_id": [documents[0][0]],
        "last_doc_id": [documents[-1][0]],
        "documents": [index_bytes],
        "documents_crc32": [zlib.crc32(index_bytes)],
        **{
            name: [getattr(run, name).astype(dtype).tobytes()]
            for name, dtype in STORAGE_DTYPES.items()
        },
    }


def _read_part(
    part_starts: dict[int, int],
    wanted: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        if zlib.crc32(segment["documents"]) != segment["documents_crc32"]:
            raise CorruptDataError("a list of documents does not match its checksum")
        doc_ids, lengths = np.frombuffer(segment["documents"], "<i8").reshape(-1, 2).T
        start = doc_ids.searchsorted(wanted[0])
        stop = doc_ids.searchsorted(wanted[1], "right")
        if start >= stop:
            continue
        arrays = {
            name: np.frombuffer(segment[name], dtype)
            for name, dtype in STORAGE_DTYPES.items()
        }
        offsets = counts_to_offsets(lengths)[start : stop + 1]
        ids = decode(EncodedRun(segment["n_tokens"], **arrays), offsets[0], offsets[-1])
        yield {
            "doc_id": doc_ids[start:stop],
            "start": part_starts[segment["part"]]
            + segment["part_offset"]
            + offsets[:-1],
            "n_tokens": lengths[start:stop],
            "ids": to_binaries(ids, offsets - offsets[0]),
        }
