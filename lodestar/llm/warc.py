"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress by themselves.  A bundle ends
with a seek table (a skippable frame that any Zstandard reader passes over), and
an index maps each record to its bundle, frame and place inside the frame, so one
record is read without the rest.  A page whose payload is stored already becomes
a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("record bigint, url string, record_type string, bundle string, frame int, frame_start bigint, frame_size bigint, "
         "start bigint, size bigint")


def record_bytes(record: int | None, url: str | None, payload: bytes, digest: str, n_bytes: int,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record that has it."""
    name = "" if record is None else str(record)
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:record:{name}>",
            "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:record:{refers_to}>"}
    block = _HTTP % n_bytes + (payload if refers_to is None else b"")
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; ``payload`` is null in a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn[12:-1]) if urn and urn != "<urn:record:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"record": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
            "refers_to": number(fields.get("WARC-Refers-To"))}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists the compressed and plain size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open bundle."""
    size = bundle.size()
    n, _, magic = struct.unpack("<IBI", bundle.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    entries = struct.iter_unpack("<II", bundle.read_at(8 * n, size - 9 - 8 * n))
    frames, start = [], 0
    for packed, _ in entries:
        frames.append((start, packed))
        start += packed
    return frames


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``record, url, payload, digest, n_bytes, refers_to`` from ``record, url, payload``.

    Of equal payloads of at least ``min_bytes`` bytes the one with the largest
    record id is stored and the others refer to it; smaller ones are all stored.
    Rows that share that id are stored each.
    """
    hashed = pages.withColumns({"digest": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    stored = (hashed.filter(F.col("n_bytes") >= min_bytes).groupBy("digest")
              .agg(F.max("record").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("digest", "stored"))
    refers = F.when(~F.col("stored").eqNullSafe(F.col("record")) & (F.col("n_bytes") >= min_bytes), F.col("stored"))
    return hashed.join(stored, "digest", "left").select(
        "record", "url", "digest", "n_bytes", refers.alias("refers_to"),
        F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"))


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20,
                  bundle_bytes: int = 1 << 30, min_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``record, url, payload``) as bundles in ``folder``; returns the index as a written table.

    Each task writes bundles of its own under new names, and only those of tasks
    that Spark has accepted are in the index, so a task that is run again leaves
    no doubled record.  ``folder`` is any path that pyarrow can open on the
    executors (a shared disk, HDFS, an object store).  A null payload is empty.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3)
        out, name, frames, entries, pending, held = None, "", [], [], [], 0

        def flush() -> None:
            nonlocal held
            if pending:
                plain = b"".join(pending)
                packed = packer.compress(plain)
                start = sum(f[0] for f in frames)
                for e in entries[len(entries) - len(pending):]:
                    e += [len(frames), start, len(packed)]
                frames.append((len(packed), len(plain)))
                out.write(packed)
                pending.clear()
                held = 0

        def close() -> pd.DataFrame:
            flush()
            out.write(seek_table(frames))
            out.close()
            table = pd.DataFrame(entries, columns=["record", "url", "record_type", "start", "size", "frame", "frame_start", "frame_size"])
            entries.clear()
            frames.clear()
            return table.assign(bundle=posixpath.join(folder, name)).astype({"record": "Int64"})[[c.split()[0] for c in INDEX.split(", ")]]

        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = files.open_output_stream(posixpath.join(root, name), compression=None)
                ids = [None if pd.isna(x) else int(x) for x in (r.record, r.refers_to)]
                data = record_bytes(ids[0], r.url, r.payload or b"", r.digest, r.n_bytes, ids[1], date)
                entries.append([ids[0], r.url, "response" if ids[1] is None else "revisit", held, len(data)])
                pending.append(data)
                held += len(data)
                if held >= frame_bytes:
                    flush()
                    if sum(f[0] for f in frames) >= bundle_bytes:
                        yield close()
                        out = None
        if out is not None:
            yield close()

    records = with_revisits(pages.select("record", "url", F.coalesce(F.col("payload"), F.lit(b"")).alias("payload")), min_bytes)
    # Ids go to Python as text: pandas would turn whole numbers beside nulls into floats.
    texts = records.withColumns({c: F.col(c).cast("string") for c in ("record", "refers_to")})
    index = f"{folder.rstrip('/')}/index"
    texts.mapInPandas(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def read_records(index: DataFrame, task_frames: int = 32) -> DataFrame:
    """The records that ``index`` lists, each frame being read once; filter the index to read a few.

    The number of tasks follows that of the frames, about ``task_frames`` for each.

    Returns ``record, url, record_type, payload, payload_bytes, payload_digest, refers_to``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, bundle in batch.groupby("bundle"):
                files, root = pafs.FileSystem.from_uri(path)
                with files.open_input_file(root) as source:
                    frames = read_seek_table(source)
                    for number, places in zip(bundle["frame"], bundle["places"]):
                        start, packed = frames[number]
                        plain = unpacker.decompress(source.read_at(packed, start))
                        rows = [parse_record(plain[p["start"]:p["start"] + p["size"]]) for p in places]
                        yield pd.DataFrame(rows).astype({"record": "Int64", "refers_to": "Int64"})

    # The index is small beside the records, so Spark would take it for the work of one task.
    tasks = -(-index.select("bundle", "frame").distinct().count() // task_frames) or 1
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    return frames.mapInPandas(read, "record bigint, url string, record_type string, payload binary, payload_bytes bigint, "
                                    "payload_digest string, refers_to bigint")
