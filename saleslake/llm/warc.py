"""Read and write WARC files, either uncompressed or with one gzip member per record, as crawlers produce them.

Tasks stream the files through Arrow filesystems, so an archive never has to fit in memory. The folder must be
accessible from every executor: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tasks import Columns, map_partitions
from saleslake.session import materialize_as_parquet
from saleslake.sources.locations import Location, literal_pattern

# The magic bytes of a gzip member, and the zlib ``wbits`` value that selects the gzip format.
GZIP_MAGIC, GZIP_FORMAT = b"\x1f\x8b\x08", 31
# The magic bytes of a WARC record, and the delimiter that terminates both its header and its content.
RECORD_MAGIC, BLANK_LINE = b"WARC/", b"\r\n\r\n"
BUFFER_BYTES = 1 << 22
READ_BYTES = 1 << 12
HEADER_BYTES = 1 << 16
RECORDS_PER_BATCH = 512
RECORD_SCHEMA = "archive string, offset long, length long, digest binary, readable boolean, url string, content binary"


class WarcRecord(NamedTuple):
    """An output row of ``read_warc``."""

    archive: str
    offset: int
    length: int
    digest: bytes
    readable: bool
    url: str | None = None
    content: bytes | None = None


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = 1 << 30,
    compression: int = 6,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as resource records to a new ``folder`` and return a manifest.

    The manifest lists each ``archive`` with its number of ``records`` and ``bytes``. Every task writes its own
    archives, rolling over at about ``archive_bytes``. Each is written to a hidden temporary file and renamed when
    complete; a task retry overwrites it.
    Each row produces one record: null HTML becomes empty content, and a missing URL defaults to "about:blank".
    Duplicate rows produce identical records, extra columns are ignored, and empty input produces an empty folder.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already.")
    target.make_folder()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_archives,
        folder=target.uri,
        date=date,
        limit=archive_bytes,
        compression=compression,
    )
    binary_pages = pages.select(
        "page_id", F.col("url").cast("binary"), F.col("html").cast("binary")
    )
    return materialize_as_parquet(
        map_partitions(binary_pages, write, "archive string, records long, bytes long")
    )


def read_warc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Read all archives under ``folder`` into one row per record or corrupt byte range, covering every byte.

    Each row has the ``archive`` path relative to the folder, its ``offset`` and ``length`` in the file, and the SHA-256
    ``digest`` of those bytes as stored. A ``readable`` record also has its ``url`` and, if requested, its
    ``content``. After a corrupt range, reading resumes at the next valid record. An empty file produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    read = partial(
        _read_archives, folder=Location(spark, folder).uri, with_content=with_content
    )
    return map_partitions(
        reader.load(literal_pattern(folder)).select("_metadata.file_path"),
        read,
        RECORD_SCHEMA,
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%:/@")))


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    limit: int,
    compression: int,
) -> Iterator[Columns]:
    fs, path = resolve_filesystem(folder)
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    members = (
        zlib.compress(_serialize_record(*page, date), compression, GZIP_FORMAT)
        for page in pages
    )
    for archive_index, first_member in zip(count(), members):
        name = (
            f"pages-{TaskContext.get().partitionId():05d}-{archive_index:03d}.warc.gz"
        )
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        record_count = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= limit:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield {"archive": [name], "records": [record_count], "bytes": [size]}


def _serialize_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    content, target_uri = html or b"", quote(
        url or b"about:blank", safe="%:/?#[]@!$&'()*+,;="
    )
    digest = hashlib.sha256(content).hexdigest()
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(content)}",
    ]
    return "\r\n".join(header).encode() + BLANK_LINE + content + BLANK_LINE


def _read_archives(
    batches: Iterator[pa.RecordBatch], folder: str, with_content: bool
) -> Iterator[Columns]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = resolve_filesystem(uri)
        name = unquote(
            urlsplit(uri).path.removeprefix(urlsplit(folder).path).lstrip("/")
        )
        with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as archive:
            for records in batched(
                _scan(archive, name, with_content), RECORDS_PER_BATCH
            ):
                yield dict(zip(WarcRecord._fields, zip(*records)))


def _scan(archive: BinaryIO, name: str, with_content: bool) -> Iterator[WarcRecord]:
    read_record, magic = (
        (_read_gzip_record, GZIP_MAGIC)
        if name.endswith(".gz")
        else (_read_uncompressed_record, RECORD_MAGIC)
    )
    offset, size = 0, archive.seek(0, io.SEEK_END)
    while offset < size:
        if result := read_record(archive, offset, size, with_content):
            end, record = result
            header, _, block = record.partition(BLANK_LINE)
            fields = (
                True,
                _get_header_field(header, "WARC-Target-URI"),
                block.removesuffix(BLANK_LINE) if with_content else None,
            )
        else:
            starts = _find_magic_offsets(magic, archive, offset + 1, size)
            end = next(
                (start for start in starts if read_record(archive, start, size, False)),
                size,
            )
            fields = (False,)
        yield WarcRecord(
            name, offset, end - offset, _digest(archive, offset, end), *fields
        )
        offset = end


def _read_gzip_record(
    archive: BinaryIO, offset: int, size: int, with_content: bool
) -> tuple[int, bytes] | None:
    """Return the end offset and record (at least its header) of the gzip member at ``offset``, or None if corrupt."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    record = bytearray()
    while not decompressor.eof and archive.tell() < size:
        try:
            chunk = decompressor.decompress(archive.read(READ_BYTES))
        except zlib.error:
            return None
        if with_content or len(record) < HEADER_BYTES:
            record += chunk
    is_record = decompressor.eof and record.startswith(RECORD_MAGIC)
    return (
        (archive.tell() - len(decompressor.unused_data), bytes(record))
        if is_record
        else None
    )


def _read_uncompressed_record(
    archive: BinaryIO, offset: int, size: int, with_content: bool
) -> tuple[int, bytes] | None:
    """Like ``_read_gzip_record``, for an uncompressed record. Corruption is detected only if it breaks the framing."""
    archive.seek(offset)
    header, delimiter, _ = archive.read(HEADER_BYTES).partition(BLANK_LINE)
    content_length = _get_header_field(header, "Content-Length") or ""
    if not (
        delimiter and header.startswith(RECORD_MAGIC) and content_length.isdecimal()
    ):
        return None
    end = offset + len(header) + int(content_length) + 2 * len(BLANK_LINE)
    archive.seek(min(end - len(BLANK_LINE), size))
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    archive.seek(offset)
    return end, archive.read(end - offset) if with_content else header


def _get_header_field(header: bytes, name: str) -> str | None:
    match = re.search(
        rf"^{name}:(.*)$", header.decode(errors="replace"), re.IGNORECASE | re.MULTILINE
    )
    return match and match[1].strip(" \t\r<>")


def _find_magic_offsets(
    magic: bytes, archive: BinaryIO, start: int, end: int
) -> Iterator[int]:
    for offset in range(start, end, READ_BYTES):
        archive.seek(offset)
        yield from (
            offset + match.start()
            for match in re.finditer(magic, archive.read(READ_BYTES + len(magic) - 1))
        )


def _digest(archive: BinaryIO, start: int, end: int) -> bytes:
    archive.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, BUFFER_BYTES):
        digest.update(archive.read(min(BUFFER_BYTES, end - offset)))
    return digest.digest()
