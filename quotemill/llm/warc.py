"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a file begins with a skippable frame that
holds the dictionary, and each record is compressed as a separate frame. This allows random access to any record
by offset, while the dictionary supplies the headers and markup that records have in common.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha1, substring
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import files
from quotemill.llm.batches import slice_texts
from quotemill.llm.sampling import bounded_sample
from quotemill.operators.skew import broadcast_if_small, lookup_join
from quotemill.workspace import checkpoint

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_DICTIONARY_BYTES = 112_640
_SAMPLED_RECORD_BYTES = 16_384
_BYTES_PER_BATCH = 4 << 20
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_CHARACTERS)


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record containing only the HTTP headers."""
    payload = page["payload"]
    refers_to = page.get("refers_to")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (payload if refers_to is None else b"")
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is not None:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in warc_headers.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def _train_dictionary(pages: DataFrame, date: str, sample_records: int) -> bytes:
    truncated = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLED_RECORD_BYTES)
    )
    records = [
        _serialize_record(page.asDict(), date)
        for page in bounded_sample(truncated, "page_id", sample_records).collect()
    ]
    if not records:
        return b""
    # Dictionary training needs a few dozen records, so repeat a small sample until it is large enough.
    records *= -(-64 // len(records))
    dictionary_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 16))
    return zstandard.train_dictionary(
        dictionary_size, records, k=1000, d=8, split_point=1.0
    ).as_bytes()


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Only digests are aggregated, so duplicate payloads are never shuffled to a single task."""
    hashed = pages.withColumn("digest", sha1("payload"))
    candidates = checkpoint(
        hashed.where(octet_length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = (
        candidates.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .where("least < refers_to")
        .drop("least")
    )
    revisits = (
        lookup_join(candidates, checkpoint(originals), ["digest"])
        .where("page_id < refers_to")
        .distinct()
    )
    return hashed.join(
        broadcast_if_small(revisits), ["page_id", "digest"], "left"
    ).drop("digest")


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(*span)
        for batch in batches
        for span in slice_texts(batch["payload"], 1 << 20)
    )
    pages = (page for rows in slices for page in rows.to_pylist())
    for file_index, first_page in enumerate(pages):
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file_name, stream = files.create_file(folder, file_index, ".warc.zst")
        with stream:
            num_bytes = stream.write(
                struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
            num_records = 0
            for page in chain([first_page], pages):
                num_bytes, num_records = (
                    num_bytes
                    + stream.write(compressor.compress(_serialize_record(page, date))),
                    num_records + 1,
                )
                if num_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [num_records], "bytes": [num_bytes]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    sample_records: int = 2000,
    level: int = 3,
    file_bytes: int = 1 << 28,
) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written
    as a response and the others as revisits of it. Rows tied for that id and rows with a null id are responses.
    Null html becomes an empty payload, a null url becomes ``about:blank``, and urls are percent-encoded as needed.
    Payloads are never truncated. The dictionary is trained on the first 16 KB of at most ``sample_records``
    records. Empty input produces no archive files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    dictionary = _train_dictionary(pages, date, sample_records)
    write_partition = partial(
        _write,
        folder=folder,
        dictionary=dictionary,
        date=date,
        level=level,
        file_bytes=file_bytes,
    )
    manifest = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    files.commit_manifest(manifest, folder)


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_record(warc_headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(warc_headers["warc-payload-digest"].removeprefix("sha1:"))
    is_revisit = warc_headers["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {warc_headers['warc-record-id']} does not match its digest."
        )
    return {
        "page_id": int(warc_headers["page-id"]) if "page-id" in warc_headers else None,
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "refers_to": int(warc_headers["refers-to-page-id"]) if is_revisit else None,
        "payload_bytes": (
            int(_parse_headers(http_headers.split(b"\r\n"))["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }


def _iter_records(source: pa.NativeFile) -> Iterator[dict]:
    magic, dictionary_size = struct.unpack(
        _FRAME_HEADER, source.read(_FRAME_HEADER_BYTES)
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with its dictionary.")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(source.read(dictionary_size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True)
    )
    while stream.readline():
        warc_headers = _parse_headers(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        yield _parse_record(
            warc_headers, stream.read(int(warc_headers["content-length"]) + 4)[:-4]
        )


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        # Allow about 1 KB of memory for the record's remaining fields.
        batch_bytes += 1024 + len(record["url"]) + len(record["payload"] or b"")
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        num_records = 0
        with files.open_file(folder, entry["file"]) as source:
            for records in _batch_records(_iter_records(source)):
                num_records += len(records)
                yield pa.RecordBatch.from_pylist(records, _RECORDS)
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {num_records} of its {entry['records']} records."
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC records in a folder. A payload digest mismatch or a truncated file raises an error.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) always describe the full payload. For a revisit record,
    ``payload`` is null and ``refers_to`` is the ``page_id`` of the referenced response.
    """
    manifest = files.repartition_manifest(files.read_manifest(spark, folder))
    return manifest.mapInArrow(
        partial(_read, folder=folder), from_arrow_schema(_RECORDS)
    )
