"""WARC archives of web pages: writing, and reading that survives damage.

Every record is a gzip member of its own. The reader checks each member and
record; after a failed check it searches for the next gzip header or version
line that starts a sound record, goes on from there, and reports the bytes it
had to leave out. These gaps go to a table of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import fresh_dir, materialize
from shoplake.sources.lake import read_table

#: Shorter payloads are always stored, never replaced by a reference.
LEAST_SHARED = 1000
#: An archive file is read back as a whole. It has at most so many groups of
#: records, and a group ends with the record that takes it to this many bytes.
GROUPS_PER_FILE = 64
GROUP_BYTES = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: A version line, header fields (which may go on in indented lines) and an empty line.
HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\s:]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)*+)\r\n")
CHUNK = 1 << 16


def _record(page_id, url: str | None, payload: bytes, digest: str, length: int, refers_to) -> bytes:
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "X-Payload-Length": str(length),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _row(members: list[bytes]) -> bytes:
    """Gzip members as one row of a text file whose rows end with a zero byte.

    That byte stands for the last one of a member's length, which is zero below
    16 MB; a longer last record is followed by an empty member that ends in zero.
    """
    if members[-1][-1]:
        members = [*members, gzip.compress(b"", mtime=0)]
    return b"".join(members)[:-1]


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8; null counts as empty. Of records with
    equal payloads of at least 1000 bytes, that with the largest page_id holds
    the payload and the others refer to it; rows that share this largest id all
    hold it. Spark's text writer commits the files, so a lost executor leaves
    no partial archive behind.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", html.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("bigint").alias("length")
    )
    shared = (
        digested.where(F.col("length") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "holder")
    )

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, group, size = [], [], 0
            for page, url, payload, digest, length, holder in batch.itertuples(index=False):
                page, holder = (None if x is None else int(x) for x in (page, holder))
                record = _record(page, url, payload, digest, length, holder if holder != page else None)
                group.append(gzip.compress(record, 3, mtime=0))
                size += len(group[-1])
                if size >= GROUP_BYTES:
                    out.append(_row(group))
                    group, size = [], 0
            yield pd.DataFrame({"value": [*out, _row(group)] if group else out}, dtype=object)

    (
        digested.join(shared, "digest", "left")
        .select(F.col("page_id").cast("string"), "url", "payload", "digest", "length", F.col("holder").cast("string"))
        .mapInPandas(members, "value BINARY")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", GROUPS_PER_FILE)
        .text(path)
    )


def _member_at(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unzip, out, end = zlib.decompressobj(31), [], at
    while not unzip.eof:
        part = data[end : end + CHUNK]
        if not part:
            raise ValueError("the member is cut off")
        out.append(unzip.decompress(part))
        end += len(part)
    return b"".join(out), end - len(unzip.unused_data)


def _parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields and block of the record at ``at``, and where it ends."""
    head = HEADER.match(data, at)
    if not head:
        raise ValueError("no record starts here")
    lines = re.sub(r"\r\n[ \t]+", " ", head[1].decode("utf-8")).split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    end = head.end() + length
    if length < 0 or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record does not end where it should")
    block = data[head.end() : end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
        raise ValueError("the block is damaged")
    return fields, block, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """All sound records of an archive file, and the gaps between them.

    Yields (start, end, header fields, block); for a gap of unreadable bytes the
    fields are None. Compressed and plain records may be mixed.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found = []
        try:
            if data[at : at + 2] == b"\x1f\x8b":
                content, end = _member_at(view, at)
                inner = 0
                while inner < len(content):
                    fields, block, inner = _parsed(content, inner)
                    found.append((fields, block))
            else:
                fields, block, end = _parsed(data, at)
                found.append((fields, block))
        except (ValueError, KeyError, zlib.error):
            gap = at if gap is None else gap
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, None, b""
            gap = None
        for fields, block in found:
            yield at, end, fields, block
        at = end
    if gap is not None:
        yield gap, len(data), None, b""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files below ``path``.

    Columns: file, start, end (bytes in the file), record_type (``gap`` for
    bytes that hold no sound record), page_id, url, refers_to, payload,
    payload_bytes, payload_digest (hex). For references, the last two describe
    the full payload, as the record states them.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def page(value: str | None) -> int | None:
            found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
            return int(found[1]) if found else None

        names = ["file", "start", "end", "record_type", "page_id", "url", "refers_to", "payload", "payload_bytes", "payload_digest"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for start, end, fields, block in salvage(content):
                    if fields is None:
                        rows.append((path, start, end, "gap", *[None] * 6))
                        continue
                    payload = block.partition(b"\r\n\r\n")[2]
                    kind = fields["warc-type"]
                    digest = hashlib.sha1(payload).hexdigest()
                    length = len(payload)
                    if kind == "revisit":
                        digest = base64.b32decode(fields["warc-payload-digest"][5:]).hex()
                        length = int(fields["x-payload-length"])
                    ids = page(fields.get("warc-record-id")), fields.get("warc-target-uri"), page(fields.get("warc-refers-to"))
                    rows.append((path, start, end, kind, *ids, payload, length, digest))
                    size += len(payload)
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInPandas(
            records,
            "file STRING, start BIGINT, end BIGINT, record_type STRING, page_id BIGINT, url STRING, refers_to BIGINT,"
            " payload BINARY, payload_bytes BIGINT, payload_digest STRING",
        )
    )


def quarantine_gaps(records: DataFrame, path: str) -> DataFrame:
    """The sound records of ``read_archive``; its gaps are written to a table at ``path``.

    The table has a row (file, start, end) for every stretch of bytes without a
    sound record, and none for undamaged archives. Payloads are left out.
    """
    found = materialize(records.drop("payload"))
    found.where("record_type = 'gap'").select("file", "start", "end").write.parquet(path)
    return found.where("record_type != 'gap'")


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives below the shared folder and read back.

    Bytes that can't be read are listed in the table ``gaps`` beside the archives.
    """
    path = fresh_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), f"{path}/records")
    found = quarantine_gaps(read_archive(spark, f"{path}/records"), f"{path}/gaps")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
