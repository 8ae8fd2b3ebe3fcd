"""Web archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A skippable frame at the end
of each file lists the sizes of all frames (the seekable format of the Zstandard
project), so any tool can decompress the whole file as usual, and a reader can
jump to one frame. The index, a Parquet table, maps each record's identifier to its
file, its frame, and its offset and length within the decompressed frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.store import TaskFile, open_store, to_batch
from stratum.session import run_folder, ship_code

#: Decompressed bytes after which a frame ends.
FRAME_BYTES = 1 << 20

#: Payloads from this size on are stored once; later captures refer to it.
REVISIT_BYTES = 1_000

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_TYPES = {"file": pa.string(), "record_id": pa.string(), "frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = "file string, record_id string, frame int, offset long, length long"
READ_TYPES = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

#: Rows that a reader hands on at a time.
READ_ROWS = 10_000


def record_id(page_id: int | None) -> str:
    """Identifier of a page's record; empty at the end for a page without an id."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    """The page that a record identifier names."""
    number = identifier[10:-1] if identifier else ""
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """Fields, HTTP head and payload of the record at ``start``, and where the next one starts."""
    head_end = data.index(b"\r\n\r\n", start)
    version, *lines = data[start:head_end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    block = head_end + 4
    end = block + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", block) + 4
    return fields, data[block:payload], data[payload:end], end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer that lists compressed and decompressed sizes of all frames."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(stream, size: int) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the footer of an open file of ``size`` bytes."""
    stream.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table")
    stream.seek(size - 9 - 8 * count)
    frames, offset = [], 0
    for compressed, _ in struct.iter_unpack("<II", stream.read(8 * count)):
        frames.append((offset, compressed))
        offset += compressed
    return frames


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` and return the index.

    Among rows with equal payloads of at least ``REVISIT_BYTES``, the one with the largest ``page_id`` is
    a response and the others revisit it. Smaller payloads and rows without an id are
    responses, and so is every row that shares the largest id. A null page is an
    empty payload. ``date`` stands in all records, as pages carry no time. Extra
    columns are ignored.
    """
    spark = pages.sparkSession
    ship_code(spark)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = rows.filter((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    responses = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    revisits = (large.join(responses.select("digest", "refers_to"), "digest").filter("page_id < refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        with TaskFile(f"{folder}/files", ".warc.zst") as out:
            frames, frame, held, index = [], [], 0, []

            def close() -> None:
                nonlocal frame, held
                data = compressor.compress(b"".join(frame))
                frames.append((len(data), held))
                out.write(data)
                frame, held = [], 0

            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    record = warc_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                    index.append((out.name, record_id(page_id.as_py()), len(frames), held, len(record)))
                    frame.append(record)
                    held += len(record)
                    if held >= FRAME_BYTES:
                        close()
                yield to_batch(index, INDEX_TYPES)
                index = []
            if frame:
                close()
            if frames:
                out.write(seek_table(frames))

    (rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder of archives: ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1), ``record_type``, ``refers_to``.

    Size and digest are those of the full payload, which a revisit record states
    and a response record is checked against.
    """
    ship_code(spark)
    # One row per file, as many as the writing job had tasks.
    files = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").select("file").distinct().collect()
    if not files:
        return spark.createDataFrame([], READ_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                fs, path = open_store(f"{folder}/files/{name}")
                rows = []
                with fs.open_input_file(path) as stream:
                    for offset, size in read_seek_table(stream, stream.size()):
                        stream.seek(offset)
                        rows += frame_rows(zstandard.ZstdDecompressor().decompress(stream.read(size)))
                        if len(rows) >= READ_ROWS:
                            yield to_batch(rows, READ_TYPES)
                            rows = []
                yield to_batch(rows, READ_TYPES)

    table = spark.createDataFrame(pa.table({"file": [row.file for row in files]}))
    return table.coalesce(1).repartition(len(files)).mapInArrow(read, READ_SCHEMA)


def frame_rows(data: bytes) -> list[tuple]:
    """What the index needs to know of each record of a decompressed frame."""
    rows, start = [], 0
    while start < len(data):
        fields, http, payload, start = parse_record(data, start)
        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
        size = int(http.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
        rows.append((page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
    return rows


def fetch_record(folder: str, entry) -> tuple[dict[str, str], bytes]:
    """Fields and payload of one record, read through its index row and the file's seek table alone."""
    fs, path = open_store(f"{folder}/files/{entry.file}")
    with fs.open_input_file(path) as stream:
        offset, size = read_seek_table(stream, stream.size())[entry.frame]
        stream.seek(offset)
        data = zstandard.ZstdDecompressor().decompress(stream.read(size))
    fields, _, payload, _ = parse_record(data[entry.offset:entry.offset + entry.length])
    return fields, payload


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in a new shared folder and read them back."""
    folder = run_folder(spark, "archives")
    write_archives(pages, folder)
    return read_archives(spark, folder)
