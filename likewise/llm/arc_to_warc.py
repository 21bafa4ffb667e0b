"""Converts legacy ARC archives into WARC files.

An ARC file opens with a version block that names the fields of its record
headers: five in version 1, ten in version 2.  Each record is one header line
and as many bytes as the line's last field declares.  The converter reads them
by these rules and makes the WARC fields that ARC lacks: a record id derived
from the archive's name and the record's place, an ISO date, the record type,
and digests of block and payload.  A payload seen before becomes a revisit of
the first record that holds it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.session import run_dir

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_BYTES = 8 << 20
_PIECE_BYTES = 16 << 10


class ArcRecord(NamedTuple):
    """``offset`` is the place of the header line in the plain archive."""

    offset: int
    fields: dict[str, str]
    content: bytes

    @property
    def payload_start(self) -> int:
        """Where the payload begins: after the HTTP headers, if there are any."""
        end = self.content.find(b"\r\n\r\n") if self.content.startswith(b"HTTP/") else -1
        return end + 4 if end >= 0 else 0


def gzip_members(data: bytes) -> Iterator[bytes]:
    """Contents of the gzip members that follow each other in ``data``.

    Raises ValueError for a member that is cut or damaged.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        member, content = zlib.decompressobj(31), []
        while not member.eof:
            piece = view[at:at + _PIECE_BYTES]  # what follows the member is copied, so little is given at once
            if not piece:
                raise ValueError("cut gzip member")
            try:
                content.append(member.decompress(piece))
            except zlib.error as error:
                raise ValueError(f"damaged gzip member near byte {at}") from error
            at += len(piece) - len(member.unused_data)
        yield b"".join(content)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2, plain or gzipped, without its version block.

    A gzipped file may be one member or, as crawlers write it, one for each record;
    places of records are those in the plain file.  Raises ValueError for a header that
    does not fit the version block and for a record that is shorter than its declared length.
    """
    if data[:2] == b"\x1f\x8b":
        data = b"".join(gzip_members(data))
    names: list[str] = []
    at = 0
    while at < len(data):
        if data[at:at + 1] in b"\r\n":  # records are set apart by blank lines
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"cut header at byte {at}")
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        parts = line.rsplit(" ", (len(names) or (5 if line.count(" ") < 9 else 10)) - 1)
        if not parts[-1].isdigit() or names and len(parts) != len(names):
            raise ValueError(f"bad header at byte {at}: {line[:80]}")
        content = data[end + 1:end + 1 + int(parts[-1])]
        if len(content) < int(parts[-1]):
            raise ValueError(f"cut record at byte {at}")
        if not names:
            version = content.decode("utf-8", "replace").splitlines()
            if not line.startswith("filedesc://") or len(version) < 2 or version[0].split(" ")[0] not in ("1", "2"):
                raise ValueError("no version block of version 1 or 2")
            names = version[1].split(" ")
        else:
            yield ArcRecord(at, dict(zip(names, parts, strict=True)), content)
        at = end + 1 + len(content)


def record_id(archive: str, offset: int) -> str:
    """The same record gets the same id in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{archive}#{offset}')}>"


def warc_record(archive: str, record: ArcRecord, refers_to: tuple[str, int] | None) -> bytes:
    """One WARC record; with ``refers_to`` (archive and offset), a revisit without the payload."""
    start = record.payload_start
    payload = record.content[start:]
    block = record.content if refers_to is None else record.content[:start]
    http = record.content.startswith(b"HTTP/")
    date = re.sub(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", r"\1-\2-\3T\4:\5:\6Z", record.fields["Archive-date"])
    fields = {
        "WARC-Type": "revisit" if refers_to else "response" if http else "resource",
        "WARC-Record-ID": record_id(archive, record.offset),
        "WARC-Date": date,
        "WARC-Target-URI": record.fields["URL"],
        "WARC-IP-Address": record.fields["IP-address"],
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Source-Archive": archive,
        "WARC-Payload-Length": str(len(payload)),
    }
    if refers_to:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": record_id(*refers_to),
                   "WARC-Refers-To-Archive": refers_to[0]}
    fields |= {"Content-Type": "application/http; msgtype=response" if http else record.fields["Content-type"],
               "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of compressed WARC data; checks lengths and block digests."""
    for record in gzip_members(data):
        head, _, rest = record.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block = rest[:int(fields["Content-Length"])]
        if lines[0] != "WARC/1.1" or rest[len(block):] != b"\r\n\r\n" or \
                fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
        yield fields, block


def _compressed(record: bytes) -> bytes:
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress(record) + member.flush()


def _payloads(archives: DataFrame) -> DataFrame:
    """Digest and size of every record's payload."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, number, r.offset, hashlib.sha256(memoryview(r.content)[r.payload_start:]).digest(),
                     len(r.content) - r.payload_start)
                    for name, number, data in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for r in read_arc(data)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["archive", "number", "offset", "digest", "size"])

    return archives.mapInArrow(digest, "archive string, number long, offset long, digest binary, size long")


def convert_archives(archives: DataFrame, folder: str, shortest_revisit: int = 100) -> DataFrame:
    """Writes the records of ARC files as compressed WARC files in ``folder``.

    ``archives`` has one ARC file a row: ``archive`` (its name, unique),
    ``number`` (its rank among the archives) and ``content``; rows with a null
    are ignored.  Of equal payloads of at least ``shortest_revisit`` bytes, the
    first by number and place is written in full and the others as revisits.
    ``folder`` must be reachable from every executor.  Returns the written
    blocks: ``file``, ``place`` and ``size``.
    """
    archives = archives.select("archive", F.col("number").cast("long").alias("number"), "content").dropna()
    payloads = _payloads(archives).where(F.col("size") >= shortest_revisit).checkpoint()
    firsts = (payloads.groupBy("digest").agg(F.min(F.struct("number", "offset", "archive")).alias("first"),
                                             F.count("*").alias("copies")).where(F.col("copies") > 1))
    revisits = (payloads.join(firsts, "digest")
                .where((F.col("archive") != F.col("first.archive")) | (F.col("offset") != F.col("first.offset")))
                .groupBy("archive").agg(F.collect_list(F.struct(
                    "offset", F.col("first.archive").alias("to"), F.col("first.offset").alias("at"))).alias("revisits")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, place, blocks = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0, []
        for batch in batches:
            for archive, data, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                earlier = {r["offset"]: (r["to"], r["at"]) for r in seen or []}
                for record in read_arc(data):
                    if out is None:
                        store.create_dir(root)
                        out = store.open_output_stream(name, compression=None)  # members are compressed one by one
                    written = _compressed(warc_record(archive, record, earlier.get(record.offset)))
                    out.write(written)
                    if not blocks or blocks[-1][1] + len(written) > _BLOCK_BYTES:
                        blocks.append([place, 0])
                    blocks[-1][1] += len(written)
                    place += len(written)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(blocks)), *(pa.array(c, pa.int64()) for c in zip(*blocks, strict=True))],
                ["file", "place", "size"])

    manifest = f"{folder}/blocks"  # files of failed or repeated attempts are not in it
    (archives.join(revisits.hint("shuffle_hash"), "archive", "left").select("archive", "content", "revisits")
     .mapInArrow(write, "file string, place long, size long").write.parquet(manifest))
    return archives.sparkSession.read.parquet(manifest)


def read_archives(blocks: DataFrame, folder: str) -> DataFrame:
    """Records of WARC files written by ``convert_archives``.

    Returns ``archive``, ``target_uri``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-256), and for revisits
    ``refers_to_archive``, the archive of the record with the payload.  Raises
    ValueError where a full record's payload does not match its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(block["file"]) as stream:
                    data = stream.read_at(block["size"], block["place"])
                rows = []
                for fields, content in read_warc(data):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    size = int(fields["WARC-Payload-Length"])
                    if fields["WARC-Type"] != "revisit" and \
                            hashlib.sha256(content[len(content) - size:]).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append((fields["WARC-Source-Archive"], fields["WARC-Target-URI"], fields["WARC-Type"], size,
                                 digest, fields.get("WARC-Refers-To-Archive")))
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["archive", "target_uri", "record_type", "payload_bytes", "payload_digest", "refers_to_archive"])

    return blocks.repartition(max(1, blocks.count()), "file", "place").mapInArrow(
        read, "archive string, target_uri string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to_archive string")


def archive_round_trip(archives: DataFrame) -> DataFrame:
    """Converts ARC files under the shared folder and reads the WARC files back."""
    folder = run_dir(archives.sparkSession, "warc")
    return read_archives(convert_archives(archives, folder), folder)
