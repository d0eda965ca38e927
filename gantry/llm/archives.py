"""Writing web pages to WARC archives, making each record seekable, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm.store import saved
from gantry.session import work_dir
from gantry.tables import read_table

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1 << 20


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_parts(page_id: int | None, url: str | None, html: str | None, response: int | None, revisit: bool, date: str) -> tuple[bytes, bytes]:
    """Header and block of a record; a revisit has the page's HTTP head only and names the ``response`` page."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Payload-Length": len(payload),
    }
    if page_id is not None:
        fields["X-Page-ID"] = page_id
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(response), "X-Refers-To-Page-ID": response}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode("utf-8", "surrogatepass"), block


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as bytes and as fields (names in lower case), or None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"no record starts with {lines[0][:40]!r}")
    while lines[-1] != b"\r\n":
        lines.append(stream.readline())
        if not lines[-1]:
            raise ValueError("the archive ends within a record's header")
    pairs = (line.decode("utf-8", "surrogatepass").partition(":") for line in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_whole_streams(pages: DataFrame, folder: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` as archives compressed as one gzip stream each; returns their paths as ``path``.

    Of pages with equal payloads the one with the largest ``page_id`` holds it
    as a response and the others are revisits; rows that share that id too are
    all responses.  Null payloads are empty.  A task that runs again writes new
    files, and only the listed ones count.
    """
    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    keepers = rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(keepers.select("digest", "response", F.lit(True).alias("shared")), "digest", "left")
    revisit = F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, store, root = TaskContext.get(), *pyarrow.fs.FileSystem.from_uri(folder)
        paths: list[str] = []
        size, out, press = file_bytes, None, None
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                if size >= file_bytes:
                    if out:
                        out.write(press.flush())
                        out.close()
                    name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(paths)}.warc.gz"
                    paths.append(name)
                    out, press, size = store.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(1, wbits=31), 0
                for part in (*record_parts(*(value.as_py() for value in row), date), b"\r\n\r\n"):
                    out.write(press.compress(part))
                    size += len(part)
        if out:
            out.write(press.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in paths], pa.string())], names=["path"])

    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return saved(joined.select("page_id", "url", "html", "response", revisit.alias("revisit")).mapInArrow(write, "path string"), "archive-list")


def split_members(source: BinaryIO, out: BinaryIO, index: BinaryIO) -> None:
    """Inflate an archive once and write each record as a gzip member of its own, with one index line a record.

    Records are copied in blocks, so their size doesn't matter.  An index line
    is a JSON object with the member's ``offset`` and ``length`` and the record's id.
    """
    stream, offset = gzip.GzipFile(fileobj=source), 0
    while head := read_head(stream):
        raw, fields = head
        press, length = zlib.compressobj(6, wbits=31), 0
        length += out.write(press.compress(raw))
        left = int(fields["content-length"]) + 4  # two line ends close a record
        while left:
            part = stream.read(min(left, BLOCK))
            if not part:
                raise ValueError("the archive ends within a record")
            length += out.write(press.compress(part))
            left -= len(part)
        length += out.write(press.flush())
        index.write(json.dumps({"offset": offset, "length": length, "id": fields.get("warc-record-id")}).encode() + b"\n")
        offset += length


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives listed in ``path`` record by record under ``folder``, each with an index beside it.

    Returns the new paths; an index has the archive's path and ``.index``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, (store, root) = TaskContext.get().taskAttemptId(), pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            names = []
            for path in batch.column(0).to_pylist():
                names.append(f"{attempt}-{path.rpartition('/')[2]}")
                old, at = pyarrow.fs.FileSystem.from_uri(path)
                new = f"{root}/{names[-1]}"
                with old.open_input_stream(at, compression=None) as source, store.open_output_stream(
                    new, compression=None
                ) as out, store.open_output_stream(f"{new}.index") as index:
                    split_members(source, out, index)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in names], pa.string())], names=["path"])

    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return saved(_one_each(paths).mapInArrow(rewrite, "path string"), "archive-list")


def _one_each(paths: DataFrame) -> DataFrame:
    """Deal archives out so that each task gets about one."""
    return paths.repartition(max(1, paths.count()))


PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of indexed archives, read member by member; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = pyarrow.fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(f"{at}.index") as index:
                    members = [json.loads(line) for line in index.read().splitlines()]
                with store.open_input_file(at) as archive:
                    for member in members:
                        archive.seek(member["offset"])
                        stream = gzip.GzipFile(fileobj=pa.BufferReader(archive.read(member["length"])))
                        _, fields = read_head(stream)
                        digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                        block = stream.read(int(fields["content-length"]))
                        size = int(fields["x-payload-length"])
                        if kind == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            if (len(payload), found) != (size, digest):
                                raise ValueError(f"{path}: the payload of {member['id']} is damaged")
                        page, refers = (fields.get(name) for name in ("x-page-id", "x-refers-to-page-id"))
                        rows.append((page and int(page), size, digest, kind, refers and int(refers)))
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    names = [part.split()[0] for part in PAGES.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return _one_each(paths).mapInArrow(read, PAGES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe every record read back from them."""
    pages = read_table(spark, folder, "pages")
    written = write_whole_streams(pages, work_dir(spark, "archives-whole"))
    return read_archives(normalise_archives(written, work_dir(spark, "archives")))
