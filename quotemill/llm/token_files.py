"""Binary token files: a flat array of token ids with Elias-Fano encoded document offsets.

File layout (little-endian), in order:

- the concatenated token ids of all documents, 16 bits each if the vocabulary fits and 32 otherwise;
- the document offsets into that array, Elias-Fano encoded;
- the document ids relative to the first one, also Elias-Fano encoded;
- a footer with the sizes of these sections.

Each offset takes about 2 + log2(tokens per document) bits instead of 64. The manifest records the global token
offset at which each file starts.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.llm import files
from quotemill.llm.batches import to_binary_array, slice_by_size, slice_texts
from quotemill.llm.elias_fano import EliasFano
from quotemill.llm.tokens import SLICE_BYTES, Encoder, broadcast_encoder
from quotemill.operators.ordering import with_running_total
from quotemill.workspace import checkpoint

_MAGIC = b"EFIDS001"
# Byte sizes of the token id, offset and document id sections; first document id; bytes per token id; magic number.
_FOOTER = "<QIIqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_IDS_PER_READ = 1 << 20


class _TokenFileWriter:
    def __init__(self, folder: str, file_index: int, id_dtype: np.dtype):
        self._name, self._stream = files.create_file(folder, file_index, ".ids")
        self._id_type = id_dtype
        self._doc_ids: list[np.ndarray] = []
        self._borders = [np.zeros(1, np.int64)]
        self.tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._stream.write(ids.astype(self._id_type).tobytes())
        self._doc_ids.append(doc_ids.drop_null().to_numpy())
        self._borders.append(offsets[1:] + self.tokens)
        self.tokens += len(ids)

    def close(self) -> pa.RecordBatch:
        doc_ids = np.concatenate(self._doc_ids)
        offsets = np.concatenate(self._borders)
        first_doc_id = doc_ids[0] if len(doc_ids) else 0
        sections = [
            EliasFano.encode(values).to_bytes()
            for values in (offsets, doc_ids - first_doc_id)
        ]
        bytes_per_id = self._id_type.itemsize
        footer = struct.pack(
            _FOOTER,
            self.tokens * bytes_per_id,
            *map(len, sections),
            first_doc_id,
            bytes_per_id,
            _MAGIC,
        )
        with self._stream:
            self._stream.write(b"".join([*sections, footer]))
        return pa.record_batch(
            {
                "file": [self._name],
                "documents": [len(offsets) - 1],
                "tokens": [self.tokens],
            }
        )


class TokenFile:
    """Random-access reader for one token file. Only the encoded offsets and document ids are held in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer = struct.unpack(
            _FOOTER, source.read_at(_FOOTER_BYTES, source.size() - _FOOTER_BYTES)
        )
        id_bytes, offset_bytes, doc_id_bytes, self._first_doc_id, self._width, magic = (
            footer
        )
        if magic != _MAGIC:
            raise ValueError("This is not a whole file of token ids.")
        self.borders = EliasFano.from_bytes(source.read_at(offset_bytes, id_bytes))
        self._doc_ids = EliasFano.from_bytes(
            source.read_at(doc_id_bytes, id_bytes + offset_bytes)
        )

    def __len__(self) -> int:
        return self.borders.count - 1

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents in ``[start, stop)`` and their token offsets within the file."""
        offsets = self.borders.select_run(start, stop + 1).astype(np.int64)
        data = self._source.read_at(
            (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
        )
        return np.frombuffer(data, f"<u{self._width}"), offsets

    def doc_ids(self) -> pa.Array:
        """Return all document ids, nulls first."""
        non_null_ids = (
            self._doc_ids.select_run(0, self._doc_ids.count).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    get_encoder: Callable[[], Encoder],
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder()
    writer = None
    file_index = 0
    for batch in batches:
        for chunk in (
            batch.slice(*span) for span in slice_texts(batch["text"], SLICE_BYTES)
        ):
            writer = writer or _TokenFileWriter(
                folder,
                file_index,
                np.dtype("<u2" if encoder.id_limit <= 1 << 16 else "<u4"),
            )
            writer.append(chunk["doc_id"], *encoder.encode(chunk["text"]))
            if writer.tokens >= file_tokens:
                yield writer.close()
                writer, file_index = None, file_index + 1
    if writer:
        yield writer.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 26,
    special_as_text: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new folder, ordered by ``doc_id``.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated. Rows with duplicate ids are
    all written, ordered by text, and null ids come first. Empty input produces a manifest with no files.
    Files roll over once they reach ``file_tokens`` tokens. See :class:`Encoder` for ``special_as_text``.
    """
    sorted_df = (
        documents.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, end_id, special_as_text
    )
    write_partition = partial(
        _write, folder=folder, get_encoder=get_encoder, file_tokens=file_tokens
    )
    file_stats_df = checkpoint(
        sorted_df.mapInArrow(
            write_partition, "file string, documents bigint, tokens bigint"
        )
    )
    offsets_df = with_running_total(file_stats_df, ["file"], "tokens")
    files.commit_manifest(
        offsets_df.select(*file_stats_df.columns, col("weight_before").alias("start")),
        folder,
    )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with files.open_file(folder, entry["file"]) as source:
            token_file = TokenFile(source)
            doc_ids = token_file.doc_ids()
            for start, count in slice_by_size(
                token_file.borders.select_run(1, len(token_file) + 1), _IDS_PER_READ
            ):
                ids, offsets = token_file.read(start, start + count)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.slice(start, count),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids.astype("<u4"), offsets - offsets[0]),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest_df = files.repartition_manifest(files.read_manifest(spark, folder))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.mapInArrow(partial(_read, folder=folder), schema)
