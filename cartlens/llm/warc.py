"""Writing web pages as WARC archives and reading archives back.

Every record is a gzip member of its own, so archives can be read from any
record on and joined end to end. Pages with equal payloads are stored once:
the others become revisit records that refer to the stored one.

Archives are written and read by Spark's own file sources, so any storage
that Spark reaches will do. Its text writer ends each record with a zero
byte, which gzip readers skip as padding.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.storage import new_folder
from cartlens.sources.tables import read_table

REVISIT_BYTES = 1000
# An archive takes no more records once it has so many bytes.
ARCHIVE_BYTES = 64_000_000
SALTS = 16
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit without. An empty `page_id` stands for none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # The archive's date is fixed, so that equal pages always make equal archives.
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or f"{PAGE_ID}{page_id}", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(archive: bytes) -> Iterator[bytes]:
    """The unpacked gzip members of an archive, one after the other."""
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            piece = view[at : at + READ_BYTES]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(piece))
            at += len(piece)
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Fields (names in lower case) and block of one record, checked against its length and digest."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    block = rest[:size]
    if not version.startswith("WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed as its length says")
    if fields.get("warc-block-digest", _digest(block)) != _digest(block):
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    return fields, block


def write_archives(pages: DataFrame, path: str) -> None:
    """Write `pages` (page_id, url, html) as archives below the new folder `path`.

    Null html is an empty payload. Of pages with equal payloads of at least
    REVISIT_BYTES, the one with the largest id is stored; repeated rows of it
    are stored each. Pages without id are archived like others.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("stored_id"), F.count("*").alias("n")
    )
    # One payload may be that of a third of all pages, so each digest is spread over several keys.
    stored = stored.where("n > 1").select("digest", "stored_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    pages = pages.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS))).join(stored, ["digest", "salt"], "left")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, size = 0, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, stored in batch.itertuples(index=False):
                rows.append((record(page_id, url, payload, None if stored == page_id else stored), archive))
                size += len(rows[-1][0])
                if size >= ARCHIVE_BYTES:
                    archive, size = archive + 1, 0
            yield pd.DataFrame(rows, columns=["record", "archive"])

    # Ids travel as text: a column of numbers with a null in it would lose their last digits.
    number = lambda name: F.col(name).cast("string")
    pages = pages.select(F.coalesce(number("page_id"), F.lit("")).alias("page_id"), "url", "payload", number("stored_id").alias("stored_id"))
    records = pages.mapInPandas(packed, "record binary, archive int").withColumn("record", F.col("record").cast("string"))
    records.write.option("lineSep", "\0").partitionBy("archive").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: fields (by lower-case name) and block.

    A record that is cut short or does not match its length or digest fails the read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for member in members(archive):
                    rows.append(parse(member))
                    size += len(member)
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=["fields", "block"])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["fields", "block"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    return files.mapInPandas(read, "fields map<string,string>, block binary")


def _hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read them back: payload sizes and digests, and what revisits refer to."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)

    @F.pandas_udf("string")
    def hexadecimal(digests: pd.Series) -> pd.Series:
        return digests.map(_hex)

    fields = lambda name: F.col("fields")[name]
    number = lambda name: F.regexp_extract(fields(name), r"(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("warc-record-id").alias("page_id"),
        F.regexp_extract(F.substring("block", 1, 500).cast("string"), r"Content-Length: (\d+)", 1)
        .cast("long").alias("payload_bytes"),
        hexadecimal(fields("warc-payload-digest")).alias("payload_digest"),
        fields("warc-type").alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )
