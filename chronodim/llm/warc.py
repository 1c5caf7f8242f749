"""Web archives: writing pages as WARC records and reading archives back, damaged ones too.

Archives hold one gzip member for each record.  Of
records with the same payload one is stored in full and the others refer to it
as revisits.

The reader checks every record: the member must decompress, the header must
state a length that holds, the record must end as it should, and the payload
must match its digest.  After a failed check it searches for the next member or
version line that starts a valid record, goes on from there, and reports the
bytes in between as a gap.

A null payload counts as empty and a null URL is left out of the header.  Pages
repeated with the same id and payload are all stored in full.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.llm.staging import join_groups, stored

_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
# Spark's text writer puts a separator after each row; a gzip member without content separates
# members without leaving the format.
_EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\x03\x03\0\0\0\0\0\0\0\0\0"
_CHUNK = 1 << 16
# Payload bytes handed back to Spark at once.
_BATCH_BYTES = 1 << 24


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, the usual form in archives."""
    code = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _member(record: Column) -> Column:
    @F.pandas_udf("binary")
    def compress(records: pd.Series) -> pd.Series:
        return records.map(gzip_member)

    return compress(record)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload another page stores.

    Of equal payloads of at least ``least_bytes`` bytes the page with the
    largest id stores it.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    sizes = stored(pages.select("page_id", payload_digest(payload).alias("digest"),
                                F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least_bytes), "payloads")
    groups = stored(sizes.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")),
                    "payload-groups").where("copies > 1")
    return join_groups(sizes, groups, "digest", "copies").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, binary ``payload``) as archives in the new folder ``path``."""
    known = stored(revisits(pages, least_bytes), "revisits")
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    address = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length(payload).cast("string")), F.lit("\r\n"))
    block = F.concat(F.encode(http, "UTF-8"), F.when(revisit, F.lit(b"")).otherwise(payload))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", address(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(payload))),
        line("WARC-Refers-To", address(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(header, "UTF-8"), F.col("block"), F.lit(b"\r\n\r\n"))
    (pages.join(known, "page_id", "left").withColumn("block", block)
     .select(_member(record).cast("string").alias("value"))
     .write.option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").text(path))


class Record(NamedTuple):
    """A record, or a gap (``problem`` says why its bytes could not be read)."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None

    def payload(self) -> bytes:
        """The block without its HTTP header."""
        head, end, rest = self.block.partition(b"\r\n\r\n")
        return rest if end and head.startswith(b"HTTP/") else self.block


class Damaged(ValueError):
    pass


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(data, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record that starts at ``at``; raises ``Damaged`` if a check fails."""
    if data[at:at + len(_VERSION)] != _VERSION:
        raise Damaged("no version line")
    end = data.find(b"\r\n\r\n", at)
    headers = _fields(data[at:end]) if end >= 0 else {}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise Damaged("no length in the header")
    begin, stop = end + 4, end + 4 + int(size)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where it should")
    block = data[begin:stop]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:"):
        payload = Record(at, 0, headers, block).payload()
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            raise Damaged("payload does not match its digest")
    return headers, block, stop + 4


def _unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if at >= len(data):
            raise Damaged("compressed record is cut off")
        chunk = data[at:at + _CHUNK]
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            raise Damaged("compressed record is damaged") from None
        at += len(chunk) - len(unpack.unused_data)
    return b"".join(parts), at


def _next_start(data: bytes, after: int) -> int:
    """Where the next member or version line begins; the end of the data if there is none."""
    found = [p for mark in (_GZIP, _VERSION) if (p := data.find(mark, after)) >= 0]
    return min(found, default=len(data))


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, with the gaps between them."""
    at, lost, reason = 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 3] == _GZIP:
                content, end = _unpacked(data, at)
                found = []
                for record in salvage(content) if content else ():
                    found.append(record._replace(offset=at, length=end - at))
                if found and all(r.problem for r in found):
                    raise Damaged(found[0].problem)
            else:
                headers, block, end = _record(data, at)
                found = [Record(at, end - at, headers, block)]
        except Damaged as problem:
            if lost is None:
                lost, reason = at, str(problem)
            at = _next_start(data, at + 1)
            continue
        if lost is not None:
            yield Record(lost, at - lost, {}, b"", reason)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Record(lost, len(data) - lost, {}, b"", reason)


_READ = ("file string, offset long, length long, record_id string, record_type string, url string, refers_to string, "
         "payload_digest string, payload_bytes long, payload binary, problem string")


def _row(file: str, record: Record) -> tuple:
    get = record.headers.get
    if record.problem:
        return file, record.offset, record.length, *[None] * 7, record.problem
    revisit, payload = get("warc-type") == "revisit", record.payload()
    stated = _fields(record.block.partition(b"\r\n\r\n")[0]).get("content-length", "")
    size = int(stated) if revisit and stated.isdecimal() else len(payload)
    return (file, record.offset, record.length, get("warc-record-id"), get("warc-type"), get("warc-target-uri"),
            get("warc-refers-to"), get("warc-payload-digest", "").removeprefix("sha1:") or None, size,
            None if revisit else payload, None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, and every gap.

    ``problem`` is null for records; for gaps it is the check that failed, and
    only ``file``, ``offset`` and ``length`` are set beside it.  For a revisit
    ``payload`` is null while size and digest are those of the full payload.
    A task holds one group of archive files in memory at a time, so archives
    should be of the customary size (about a gigabyte) or smaller.
    """
    names = [x.split()[0] for x in _READ.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in salvage(bytes(content)):
                    rows.append(_row(file, record))
                    size += len(record.block)
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, _READ)
