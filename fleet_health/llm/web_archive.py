"""Web pages as WARC records in ZIP-packaged archives, read by ranges without unpacking.

An archive is a ZIP file that stores a ``.warc.gz`` file uncompressed, every record a gzip member of its own,
beside an index of where records begin.  A reader fetches the ZIP directory at the end of the file (in its ZIP64
form for large archives), finds the stored files and the index in it, and splits each WARC file into ranges of
whole records.  The ranges, not the archives, are what Spark deals out, so one large archive keeps many tasks busy.

Files are opened through Arrow's file systems, so archives can lie in any store that those reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.membership import without_keys
from fleet_health.llm.storage import stored
from fleet_health.session import ensure_checkpoint_dir

WARC_FILE, INDEX_FILE = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A ZIP member's data follows a header of this size and two fields whose lengths stand at its end.
LOCAL_HEADER = 30


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _address(url: str | None) -> str | None:
    """The address with blanks and control characters escaped, as a line break would end its field."""
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds the response's HTTP header and no payload."""
    name = lambda number: f"<urn:page:{'' if pd.isna(number) else int(number)}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _write(folder: str, archive_bytes: int):
    """Write each partition to archives of about the given size, and name those that are complete."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        row = next(rows, None)
        while row is not None:
            name, date = f"pages-{uuid.uuid4().hex}.zip", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
            offset, index = 0, []
            with store.open_output_stream(f"{base}/{name}") as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_FILE, "w", force_zip64=True) as member:
                    while row is not None and offset < archive_bytes:
                        url = _address(row.url)
                        record = zlib.compress(_record(row.page_id, url, row.payload, row.size, row.sha1, row.refers_to, date), wbits=31)
                        member.write(record)
                        index.append(f"{url or '-'} {date} " + json.dumps({"offset": offset, "length": len(record), "filename": WARC_FILE}))
                        offset += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX_FILE, "\n".join(sorted(index)))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    return write


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, archive_bytes: int = 1 << 30) -> DataFrame:
    """Archive web pages: one row per archive written, with ``path`` and ``n_records``.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; null html counts as empty.  Of pages with equal html of at
    least ``least_bytes`` bytes, the one with the largest id is written in full, and the others as revisits of it.
    Smaller pages, pages without an id and rows that repeat the largest id are all written in full.

    The folder, by default one in the shared work folder, must be a place that all executors reach.  A task that is
    run again writes new files; only the archives in the result are complete.
    """
    folder = folder or f"{ensure_checkpoint_dir(pages.sparkSession)}/web-archives-{uuid.uuid4().hex}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    rows = rows.withColumn("record_key", F.concat(F.col("page_id").cast("string"), F.lit(" "), "sha1"))

    same = ["sha1", "size", "twin"]
    narrow = stored(rows.where(F.col("size") >= least_bytes).withColumn("twin", F.xxhash64("payload")).drop("payload"), "archive-digests")
    groups = narrow.groupBy(*same).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = narrow.join(stored(groups.drop("n"), "archive-groups"), same).where("page_id < refers_to")
    revisits = stored(revisits.withColumn("payload", F.lit(None).cast("binary")), "archive-revisits")
    full = without_keys(rows, "record_key", revisits, "record_key").withColumn("refers_to", F.lit(None).cast("long"))

    columns = ["page_id", "url", "payload", "size", "sha1", "refers_to"]
    records = full.select(*columns).unionByName(revisits.select(*columns))
    return stored(records.mapInPandas(_write(folder, archive_bytes), "path string, n_records long"), "archives")


def _ranges(range_bytes: int):
    """Where the records of each archive lie: ranges of whole records, or a whole file where no index names them."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in chain.from_iterable(frame["path"] for frame in frames):
            store, name = _open(path)
            with store.open_input_file(name) as file, zipfile.ZipFile(file) as archive:
                members = {m.filename: m for m in archive.infolist()}
                starts: dict[str, list[int]] = {}
                for index in (n for n in members if n.endswith(".cdxj")):
                    for line in archive.read(index).splitlines():
                        entry = json.loads(line[line.index(b"{") :])
                        starts.setdefault(entry["filename"], []).append(int(entry["offset"]))
                for member in (m for m in members.values() if m.filename.endswith((".warc", ".warc.gz"))):
                    if member.compress_type != zipfile.ZIP_STORED:
                        raise ValueError(f"{member.filename} in {path} is compressed by the ZIP file and cannot be read by ranges")
                    file.seek(member.header_offset)
                    header = file.read(LOCAL_HEADER)
                    data = member.header_offset + LOCAL_HEADER + int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")
                    cuts = [0]
                    for start in sorted(starts.get(member.filename, [])):
                        if start - cuts[-1] >= range_bytes:
                            cuts.append(start)
                    ends = [*cuts[1:], member.file_size]
                    yield pd.DataFrame({"path": path, "start": [data + c for c in cuts], "length": [e - c for c, e in zip(cuts, ends)]})

    return find


class _Range:
    """Reads a stretch of a file, unpacking gzip members one after another."""

    def __init__(self, file, start: int, length: int):
        self.file, self.left, self.ready = file, length, b""
        file.seek(start)
        self.packed = file.read(min(2, length))
        self.left -= len(self.packed)
        self.gzip = zlib.decompressobj(31) if self.packed == b"\x1f\x8b" else None

    def _more(self) -> bool:
        """Add to what is ready to be taken; false at the end of the stretch."""
        if not self.packed:
            self.packed = self.file.read(min(1 << 20, self.left))
            self.left -= len(self.packed)
        if not self.packed:
            return False
        if self.gzip is None:
            self.ready, self.packed = self.ready + self.packed, b""
            return True
        self.ready += self.gzip.decompress(self.packed)
        self.packed = self.gzip.unused_data
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to the mark, which is passed over; None where it does not come again."""
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                return None
        found, self.ready = self.ready[:at], self.ready[at + len(mark) :]
        return found

    def take(self, size: int) -> bytes:
        pieces = [self.ready]
        have = len(self.ready)
        while have < size:
            self.ready = b""
            if not self._more():
                raise ValueError("a record ends before its stated length")
            pieces.append(self.ready)
            have += len(self.ready)
        whole = b"".join(pieces)
        self.ready = whole[size:]
        return whole[:size]


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _records(with_payload: bool):
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in chain.from_iterable(frame.itertuples(index=False) for frame in frames):
            store, name = _open(row.path)
            rows, size = [], 0
            with store.open_input_file(name) as file:
                stretch = _Range(file, row.start, row.length)
                while (head := stretch.until(b"\r\n\r\n")) is not None:
                    warc = _fields(head)
                    http, _, payload = stretch.take(int(warc["content-length"])).partition(b"\r\n\r\n")
                    stretch.take(4)
                    kind = warc["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    stated = warc.get("warc-payload-digest", "").removeprefix("sha1:")
                    digest = stated if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if stated and stated != digest:
                        raise ValueError(f"the payload of {warc['warc-record-id']} in {row.path} does not match its digest")
                    length = _fields(http).get("content-length") if kind == "revisit" else len(payload)
                    rows.append((
                        _page(warc["warc-record-id"]), warc.get("warc-target-uri"), kind, None if length is None else int(length), digest,
                        _page(warc.get("warc-refers-to")), payload if with_payload and kind == "response" else None,
                    ))
                    size += len(payload) if with_payload else 0
                    if size > 1 << 26 or len(rows) >= 10_000:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)

    return read


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[column.split()[0] for column in RECORD.split(", ")])
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = 1 << 23) -> DataFrame:
    """One row per response or revisit record in the archives at ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (both of the full payload,
    also for revisits), ``refers_to`` and ``payload`` (null for revisits, or if not asked for).  Payloads are checked
    against their stated digests.  Archives without an index are read as one range per WARC file.  A record whose
    name is not one that ``write_archives`` gives has a null ``page_id``.
    """
    ranges = archives.select("path").mapInPandas(_ranges(range_bytes), "path string, start long, length long")
    return ranges.repartition("path", "start").mapInPandas(_records(with_payload), RECORD)
