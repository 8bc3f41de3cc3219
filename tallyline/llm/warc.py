"""Write pages as WARC archives in sorted shards, and read such archives back.

The same pages give the same files: shards are ranges of the sorted ids, found from the data alone, and a shard's files are
closed by their compressed size. Tasks write under temporary names, each attempt its own; what they wrote is listed in a
manifest, and only then do the listed files get their final names. A task that is repeated after a loss does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_workspace
from .tables import bound_batches, written

#: A file is closed after the record with which it reaches this size.
FILE_BYTES = 256 << 20
#: Payload in a shard. Small collections have small shards, so that many tasks share the work. Shards grow once there are
#: ``SMALL_SHARDS`` of them, up to the largest size; from there on their number grows.
SHARD_BYTES = 8 << 20
LARGEST_SHARD_BYTES = 1 << 30
SMALL_SHARDS = 10_000
#: Ids looked at per shard, about, to find its borders.
IDS_PER_SHARD = 50

WARC_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it. ``file:/x`` is written by Spark, where others write ``file:///x``."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page: object, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"


def warc_record(page: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One record. A revisit holds only the HTTP header of the payload, which gives its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = payload_digest(payload)
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_uri(page, digest)}",
             f"WARC-Date: {WARC_DATE}", f"WARC-Target-URI: {target}", f"WARC-Page-ID: {page}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_uri(refers_to, digest)}", f"WARC-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _writer(folder: str, file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard and id. A row with a digest is a note: a payload with that digest, in the rows with the same
        id that come next, is already in the record of another page."""
        files, path = store(folder)
        attempt, out, done = uuid.uuid4().hex, None, []
        shard, number, size, records, noted, notes = None, 0, 0, 0, None, {}

        def close() -> None:
            nonlocal out, size, records, number
            if out:
                out.close()
                name = f"shard-{shard:05d}-{number:05d}.warc.gz"
                done.append((f"{name}.{attempt}.tmp", name, records, size))
                out, size, records, number = None, 0, 0, number + 1

        for batch in batches:
            for row_shard, page, digest, refers_to, url, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if row_shard != shard:
                    close()
                    shard, number = row_shard, 0
                if page != noted:
                    noted, notes = page, {}
                if digest is not None:
                    notes[digest] = refers_to
                    continue
                content = (payload or "").encode()
                first = notes.get(hashlib.sha256(content).digest()) if notes else None
                if out is None:
                    out = files.open_output_stream(f"{path}/shard-{shard:05d}-{number:05d}.warc.gz.{attempt}.tmp", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                packed = packer.compress(warc_record(page, url, content, first)) + packer.flush()
                out.write(packed)
                size, records = size + len(packed), records + 1
                if size >= file_bytes:
                    close()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["temporary", "name", "records", "bytes"])
    return write


def _renamer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = store(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if files.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:  # else a lost task did it
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch.select(["name", "records", "bytes"])
    return rename


def shard_borders(ids: DataFrame, n_shards: int) -> list:
    """Ids at which shards begin, after the first. They depend on the ids alone: those with low hashes are ranked."""
    if n_shards < 2:
        return []
    share = min(1.0, n_shards * IDS_PER_SHARD / max(1, ids.count()))
    sample = ids.where(F.pmod(F.xxhash64("id"), F.lit(1 << 31)) < int(share * (1 << 31))).distinct().toArrow().column("id")
    found = sample.take(pc.sort_indices(sample))
    places = sorted({k * len(found) // n_shards for k in range(1, n_shards)} - {0}) if len(found) else []
    return found.take(pa.array(places, pa.int64())).to_pylist()


def shard_count(payload_bytes: int) -> int:
    size = min(max(SHARD_BYTES, payload_bytes // SMALL_SHARDS), LARGEST_SHARD_BYTES)
    return -(-payload_bytes // size)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page below ``folder``, which must be new, and return the manifest: ``name``, ``records``, ``bytes``.

    Of pages with equal payloads that with the largest id is a response, and the others are revisits that refer to it. A null
    payload is empty. Rows that share an id are written one by one, each with its own payload or reference. A page with a null
    id can't be referred to; it is left out of the comparison and written as a response in the first shard.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(payload_column).alias("payload"))
    payload = F.coalesce("payload", F.lit(""))
    known = written(rows.select("id", F.unhex(F.sha2(payload, 256)).alias("digest"), F.octet_length(payload).cast("long").alias("size")),
                    fresh_workspace(spark, "payloads"), "digests")
    borders = shard_borders(known.select("id").where("id IS NOT NULL"), shard_count(known.agg(F.sum("size")).first()[0] or 0))

    groups = known.groupBy("digest").agg(F.max("id").alias("last"), F.min("id").alias("first")).where("first < last")
    notes = known.join(groups, "digest").where("id < last").select("id", "digest", "last").distinct()
    both = (notes.select("id", "digest", F.col("last").alias("refers_to"),
                         F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"))
            .union(rows.select("id", F.lit(None).cast("binary"), F.lit(None).cast(rows.schema["id"].dataType), "url", "payload")))

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        shards, known = np.zeros(len(ids), np.int32), ids.notna().to_numpy()
        shards[known] = np.searchsorted(borders, ids[known], side="right")
        return pd.Series(shards)

    shards = (both.withColumn("shard", shard_of("id")).repartitionById(len(borders) + 1, "shard")
              .sortWithinPartitions("shard", "id", F.desc_nulls_last("digest"), "url", F.length("payload"))
              .select("shard", "id", "digest", "refers_to", "url", "payload"))
    manifest = written(shards.mapInArrow(_writer(folder, file_bytes), "temporary string, name string, records long, bytes long"),
                       folder, "_manifest")
    return written(manifest.mapInArrow(_renamer(folder), "name string, records long, bytes long"), folder, "_committed")


def _records(stream: Callable[[int], bytes]) -> Iterator[tuple[dict[str, str], dict[str, str], int]]:
    """WARC header, HTTP header and payload of each record of a compressed archive, with only one record in memory."""
    packed, plain, unpacker = b"", bytearray(), zlib.decompressobj(31)
    while packed := packed or stream(_READ_BYTES):
        plain += unpacker.decompress(packed)
        packed = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = bytes(plain).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
            yield fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload
            plain, unpacker = bytearray(), zlib.decompressobj(31)


def read_archives(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all archives in the manifest: ``page``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits). Ids are strings. A response whose payload doesn't match its
    digest raises an error."""
    bound_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = store(folder)
        names = ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for fields, http, payload in _records(stream.read):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        response = fields["WARC-Type"] == "response"
                        if response and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: payload of page {fields['WARC-Page-ID']} doesn't match its digest")
                        rows.append((fields["WARC-Page-ID"], fields["WARC-Target-URI"], fields["WARC-Type"],
                                     fields.get("WARC-Refers-To-Page-ID"), int(http["Content-Length"]), digest,
                                     payload.decode() if response else None))
                        held += len(payload)
                        if held >= 4 * _READ_BYTES or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    n_files = max(1, manifest.count())
    return manifest.select("name").repartition(n_files).mapInArrow(
        read, "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload string")
