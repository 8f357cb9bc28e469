"""Web archives (WARC 1.1, one gzip member per record) written and read in
parallel.

The writer gives every task an archive of its own.  The reader cuts archives of
any size into byte ranges.  A task looks for the gzip magic in its range, takes a
hit as a member only if it decompresses to a WARC header, and owns the records
that start inside the range, reading on past its end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.sinks.tables import fresh_folder, store_table

MAGIC = b"\x1f\x8b\x08"
#: Bytes read at once.
CHUNK = 1 << 20
_RECORD_ID = "urn:page:"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file that tasks can reach: a path,
    ``file:``, ``hdfs://``, ``s3://`` or ``gs://``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), os.path.abspath(uri)) if "://" not in uri else fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit has no payload but keeps the
    digest and length of what it refers to."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_RECORD_ID}{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) under
    ``folder`` and return the archives: ``path``, ``bytes``, ``records``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the greatest ``page_id`` is a response and the others are revisits of it.
    Null html is an empty payload, a null url an empty one.  A task that is
    run again writes a new archive; only those returned count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    latest = own.groupBy("digest").agg(F.max("page_id").alias("latest"))
    marked = own.join(latest, "digest").select("page_id", "url", "payload", F.when(
        (F.octet_length("payload") >= smallest) & (F.col("page_id") < F.col("latest")), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, body, refers in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                    member = record_bytes(int(page), url, bytes(body), None if pd.isna(refers) else int(refers))
                    out.write(member)
                    records, size = records + 1, size + len(member)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    # Page ids as decimals: a nullable long column would reach pandas as floats.
    marked = marked.withColumn("refers_to", F.col("refers_to").cast("string"))
    return store_table(marked.mapInPandas(write, "path string, bytes long, records long"), "archives")


class _Member:
    """Unpacks the gzip member that starts at a place in a file."""

    def __init__(self, file, at: int) -> None:
        self.file, self.at, self.end = file, at, None
        self.unpack, self.data = zlib.decompressobj(31), b""

    def more(self, size: int = CHUNK) -> bool:
        """Unpack the next ``size`` bytes of the file; False at the end."""
        if self.end is not None:
            return False
        self.file.seek(self.at)
        packed = self.file.read(size)
        if not packed:
            return False
        self.data += self.unpack.decompress(packed)
        self.at += len(packed)
        if self.unpack.eof:
            self.end = self.at - len(self.unpack.unused_data)
        return True


def read_record(file, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header (names in lower case), block and end of the record whose gzip member
    starts at byte ``at``; None if none does."""
    member = _Member(file, at)
    try:
        size = 4096
        while b"\r\n\r\n" not in member.data:
            if not b"WARC/".startswith(member.data[:5]) or not member.more(size):
                return None
            size = CHUNK
        if not member.data.startswith(b"WARC/"):
            return None
        while member.end is None:
            if not member.more():
                return None
    except zlib.error:
        return None
    head, _, rest = member.data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return fields, rest[:int(fields.get("content-length", 0))], member.end


def read_range(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records whose gzip member starts in [``start``, ``end``) of a file."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        hit = window.find(MAGIC)
        if hit < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        found = read_record(file, at + hit) if at + hit < end else None
        if found:
            yield found[:2]
        at = found[2] if found else at + hit + 1


def page_of(reference: str | None) -> str | None:
    """Page id in a record id that :func:`write_archives` gave; None for others."""
    start = f"<{_RECORD_ID}"
    return reference[len(start):-1] if reference and reference.startswith(start) else None


def describe(head: dict[str, str], block: bytes) -> tuple:
    """A row of :func:`read_archives` for a record with this header and block."""
    kind = head.get("warc-type")
    if head.get("content-type", "").lower().startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    digest, size = head.get("warc-payload-digest"), head.get("x-payload-length")
    if kind != "revisit":
        digest, size = digest or payload_digest(block), size or str(len(block))
    return (page_of(head.get("warc-record-id")), head.get("warc-target-uri"), kind, page_of(head.get("warc-refers-to")),
            digest and digest.removeprefix("sha1:"), size, block, head.get("warc-record-id", "").strip("<>"))


def read_archives(archives: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Records of the archives in ``archives`` (``path``, ``bytes``), which may come
    from any writer that packs every record as a gzip member.

    ``record_type`` is as written (``response``, ``revisit``, ``warcinfo`` ...) and
    ``url`` null where a record has none.  ``payload`` is the record's block without its
    HTTP header, and empty for a revisit; transfer codings stay.  ``payload_digest`` and
    ``payload_bytes`` are those of the full payload, null for a revisit that doesn't
    state them.  ``page_id`` and ``refers_to`` are known for records of
    :func:`write_archives` only; ``record_id`` is there for all.  No archives give no rows.
    """
    ranges = archives.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))) \
        .select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "record_id"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                system, name = open_folder(path)
                rows: list[tuple] = []
                with system.open_input_file(name) as file:
                    for head, block in read_range(file, start, end):
                        rows.append(describe(head, block))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    # A number of partitions: ranges are tiny rows, which would else be put in one task.
    records = ranges.repartition(max(1, ranges.count()), "path", "start").mapInPandas(
        read, "page_id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes string, payload binary, record_id string")
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to", "payload_bytes")})


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` under the session's shared work folder and read the
    archives back."""
    return read_archives(write_archives(pages, fresh_folder(spark, "warc")))
