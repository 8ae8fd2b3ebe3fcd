"""Token ids as length-delimited binary records with an offset index.

A file is a run of records. Each record is framed as

    length   uint64, little-endian
    check    uint32, masked CRC-32 of the eight length bytes
    payload  ``length`` bytes
    check    uint32, masked CRC-32 of the payload

and a payload is one document: a flag byte (1: the id is present, 2: ids take
four bytes instead of two), the document id as int64, and the token ids. The
index, a Parquet table beside the files, holds each record's file and offset, so
that a shuffled reader can fetch single documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.store import TaskFile, open_store, to_batch
from stratum.session import run_folder, ship_code

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
DOCUMENT = struct.Struct("<Bq")
HAS_ID, WIDE = 1, 2
MASK_DELTA = 0xA282EAD8

#: Pieces whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_PIECES = 700_000

#: Marks that end a piece and are encoded apart from the word before them.
MARKS = ".,;:!?"

INDEX_SCHEMA = "part int, file string, doc_id long, offset long, length long, n_tokens long"
INDEX_TYPES = {"part": pa.int32(), "file": pa.string(), "doc_id": pa.int64(), "offset": pa.int64(),
               "length": pa.int64(), "n_tokens": pa.int64()}
READ_TYPES = {name: pa.int64() for name in ("doc_id", "start", "n_tokens", "ids_crc32")}

#: Rows that a reader hands on at a time.
READ_ROWS = 10_000


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload with its length and both checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, TAIL.pack(masked_crc(length)), payload, TAIL.pack(masked_crc(payload))))


def document_record(doc_id: int | None, ids: bytes, wide: bool) -> bytes:
    """A document's packed token ids as one framed record."""
    return frame(DOCUMENT.pack(WIDE * wide + HAS_ID * (doc_id is not None), doc_id or 0) + ids)


def read_document(payload: bytes) -> tuple[int | None, np.ndarray]:
    """The id and the token ids of a record's payload."""
    flags, doc_id = DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, "<u4" if flags & WIDE else "<u2", offset=DOCUMENT.size)
    return doc_id if flags & HAS_ID else None, ids.astype("<u4")


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of a stream of records; raises ValueError at damage."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size:
            raise ValueError("record cut off in its length")
        length, check = HEAD.unpack(head)
        if check != masked_crc(head[:8]):
            raise ValueError("damaged record length")
        payload = stream.read(length)
        tail = stream.read(TAIL.size)
        if len(payload) < length or len(tail) < TAIL.size or TAIL.unpack(tail)[0] != masked_crc(payload):
            raise ValueError("damaged record payload")
        yield payload


def visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class DependentPiece(Exception):
    """A piece of text whose tokens depend on what stands around it."""


class TextEncoder(dict):
    """Packed token ids of texts, equal to the tokenizer's own and faster on prose.

    A byte-level tokenizer never joins text across a single space or line break
    between two other characters, nor a word with the marks after it. Texts are
    therefore cut there, and this dictionary remembers the ids of each distinct
    piece, with the space or line break before it. Texts with other white space,
    and other tokenizers, take their texts whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs a task on each core already. The tokenizer reads this setting.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.visible = self.tokenizer.model, visible_bytes()
        config = json.loads(tokenizer_json)
        before = config.get("pre_tokenizer") or {}
        added = [token["content"] for token in config.get("added_tokens", [])]
        self.cuts = (config.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                     and not before.get("add_prefix_space", True)
                     and all(re.search(rf"[^\w\s{MARKS}]", token) and not re.search(r"\s", token) for token in added))
        # Nothing between two white spaces, white space of other kinds, and added tokens.
        self.dependent = re.compile("|".join([r"\A\n?\Z", r"[^\S\n]", *map(re.escape, added)])).search
        self.wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.width = "I" if self.wide else "H"
        self.marks = lru_cache(maxsize=10_000)(self.whole)

    def pack(self, ids: list[int]) -> bytes:
        """Token ids as little-endian integers."""
        return struct.pack(f"<{len(ids)}{self.width}", *ids)

    def whole(self, text: str) -> bytes:
        """Ids of a text by the tokenizer itself."""
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids) if text else b""

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if piece.isalpha():
            # Letters are one unit for the tokenizer: its model can take them directly.
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.visible)
            ids = self.pack([token.id for token in self.model.tokenize(self.visible[32] + spelled)])
        elif word != piece and word.isalpha():
            ids = self[word] + self.marks(piece[len(word):])
        elif self.dependent(piece):
            raise DependentPiece
        else:
            ids = self.whole(piece if piece[0] == "\n" else " " + piece)
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text, in order."""
        for text in texts:
            if len(self) > REMEMBERED_PIECES:
                self.clear()
            first, *pieces = text.replace("\n", " \n").split(" ") if self.cuts else [""]
            try:
                if self.dependent(first):
                    raise DependentPiece
                yield self.whole(first) + b"".join(map(self.__getitem__, pieces))
            except DependentPiece:
                yield self.whole(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write one record per document to ``folder``.

    Documents lie in ascending ``doc_id`` order over the files, nulls first, and
    rows that share an id in the order of their texts. ``end_id`` closes each
    document; a null or empty text holds nothing else. Other columns of ``docs``
    are ignored. The tokenizer file is read on the driver and sent along, as a
    vocabulary has a fixed size. Returns the index, which is stored in
    ``folder/index``.
    """
    spark = docs.sparkSession
    ship_code(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    files = f"{folder}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        end = encoder.pack([end_id])
        with TaskFile(files, ".rec") as out:
            for batch in batches:
                rows = []
                ids_of = encoder.encode(batch.column("text").to_pylist())
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                    record = document_record(doc_id, ids + end, encoder.wide)
                    rows.append((out.part, out.name, doc_id, out.write(record), len(record),
                                 len(ids) // len(end) + 1))
                yield to_batch(rows, INDEX_TYPES)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder of records: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Everything returned comes from the files; the index only names them and
    tells each file's first position. Checksums are verified on the way.
    """
    ship_code(spark)
    # One row per file, as many as the writing job had tasks.
    files = (spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").groupBy("part", "file")
             .agg(F.sum("n_tokens").alias("n")).orderBy("part").collect())
    starts = np.cumsum([0, *(row.n for row in files)])
    schema = ", ".join(f"{name} long" for name in READ_TYPES)
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                fs, path = open_store(f"{folder}/files/{name}")
                rows = []
                with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
                    for payload in read_frames(stream):
                        doc_id, ids = read_document(payload)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == READ_ROWS:
                            yield to_batch(rows, READ_TYPES)
                            rows = []
                yield to_batch(rows, READ_TYPES)

    table = spark.createDataFrame(pa.table({"file": [row.file for row in files], "start": starts[:-1]}))
    return table.coalesce(1).repartition(len(files)).mapInArrow(read, schema)


def token_records(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token records in a new shared folder and read them back."""
    folder = run_folder(spark, "token_records")
    write_records(docs, folder, tokenizer_file)
    return read_records(spark, folder)
