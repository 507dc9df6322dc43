"""Web archives (WARC) compressed with a dictionary of their own.

An archive is a run of Zstandard frames. The first, which readers skip, holds a
dictionary built from the archive's records; every record follows in a frame of
its own, so any record can be read alone. A payload that occurs several times is
stored once; the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.files import file_system
from facturo.llm.tables import read_corpus, saved, shared_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 8 << 20
ARCHIVE_BYTES = 1 << 30
LEAST_SAMPLES = 16
ARCHIVE_TABLE = "archive string, records bigint"


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its SHA-1 ``digest`` and ``original``, the page that holds an equal payload.

    That is the page with the largest id among equal payloads; its own
    ``original`` is itself. Null ids come before all others.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload"))
    known = known.withColumn("digest", F.unhex(F.sha1("payload")))
    # Only payloads that occur twice need a partner; they are found with a partial step in each task.
    last = known.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.join(last, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("n") > 1, F.col("last")).otherwise(F.col("page_id")).alias("original")
    )


def _record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: object, url: str | None, payload: bytes, digest: bytes, original: object) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    revisit = page_id != original
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if revisit else _record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(original)
        fields["WARC-Refers-To-Page-ID"] = str(original)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary; too few or too small samples serve as its content as they are."""
    if len(samples) >= LEAST_SAMPLES and sum(map(len, samples)) >= 8 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    content = b"".join(samples)[-DICTIONARY_BYTES:]
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "original")), strict=True):
            yield record(*(value.as_py() for value in row))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page into archives below ``folder``; return the archives' names and sizes.

    Each task writes archives of about ``ARCHIVE_BYTES`` before compression. An
    archive's dictionary is built from its first ``SAMPLE_BYTES`` of records. An
    archive that a failed task left behind is not in the returned table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        records, more = _rows(batches), True
        while more:
            held, size = [], 0
            for item in records:
                held.append(item)
                size += len(item)
                if size >= SAMPLE_BYTES:
                    break
            else:
                more = False
            if not held:
                return
            dictionary = build_dictionary(held)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            name, count = f"{uuid.uuid4().hex}.warc.zst", len(held)
            with system.open_output_stream(f"{path}/{name}") as out:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                for item in held:
                    out.write(compressor.compress(item))
                held.clear()
                while more and size < ARCHIVE_BYTES:
                    item = next(records, None)
                    if item is None:
                        more = False
                    else:
                        out.write(compressor.compress(item))
                        size, count = size + len(item), count + 1
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return saved(with_originals(pages).mapInArrow(run, ARCHIVE_TABLE), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read one archive record by record: the header fields and the block."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    content = stream.read(size)
    trained = content.startswith(b"\x37\xa4\x30\xec")
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind))
    rest = stream.read(1 << 20)
    while rest:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(1 << 20)
            if not rest and not frame.eof:
                raise ValueError("the archive ends inside a record")
        rest = rest or stream.read(1 << 20)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode("utf-8").split("\r\n")[1:]
        yield dict(line.split(": ", 1) for line in lines), block[:-4]


def _summary(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stated = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, stated):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return fields["WARC-Page-ID"] or None, stated, digest, fields["WARC-Type"], fields.get("WARC-Refers-To-Page-ID")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives back and check every stored payload against its digest and length.

    Returns per record ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``; page ids are text.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = file_system(archive)
                rows = []
                with system.open_input_stream(path) as stream:
                    for fields, block in read_records(stream):
                        rows.append(_summary(fields, block))
                        if len(rows) == 10_000:
                            yield _batch(rows, names, kinds)
                            rows = []
                if rows:
                    yield _batch(rows, names, kinds)

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    schema = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    return spread.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
    )


def archive_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``folder``, read the archives back and describe each record."""
    pages = read_corpus(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, shared_folder(spark, "warc")))
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
