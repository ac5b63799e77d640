"""Web archives with a two-level capture index.

Pages are written as WARC records, one archive per task. The index lists every
record under its url with the host reversed, so a site's captures stand together.
It is sorted over all tasks and cut into compressed blocks, and a sparse directory
names the first and last key of each block. A lookup searches the directory, then
the block, and reads only the byte ranges that it needs.

Archives and index lie in a folder that Spark and Arrow can both open (a shared
mount, HDFS or an object store).
"""

import base64
import hashlib
import io
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.tables import table_path

#: Records per archive at most, which bounds the file that one task scans.
ARCHIVE_RECORDS = 8192
#: Index lines per compressed block.
BLOCK_LINES = 1000
#: Repeated payloads joined by broadcast; with more of them the join shuffles.
MAX_BROADCAST_REPEATS = 500_000
#: Bytes between two wanted records that are read rather than skipped.
GAP_BYTES = 1 << 16

ENTRY = "key string, url string, file string, at long, size long"
RECORD = (
    "page_id string, url string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 from the hexadecimal one: five of its digits are
    20 bits, or four digits of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_payload: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8; null is empty. Of equal payloads of at
    least ``least_payload`` bytes, the one with the smallest page id is stored
    as a response and the others refer to it. Rows that repeat its id and payload
    are responses too. Other columns are ignored.
    """
    captures = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    repeats = (
        captures.where(F.col("bytes") >= least_payload)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
        .checkpoint()
    )
    if repeats.count() <= MAX_BROADCAST_REPEATS:
        repeats = F.broadcast(repeats)
    joined = captures.join(repeats, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "), F.lit(len(status)) + F.when(revisit, 0).otherwise(F.col("bytes"))
        ),
    )
    block = F.concat(F.lit(status), F.when(revisit, "").otherwise(F.col("html")))
    joined.select(F.concat(header, F.lit("\r\n\r\n"), block)).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS
    ).text(f"{folder}/archives")


def url_key(url: str) -> str:
    """The url with its host reversed, such as ``org,example,www)/path``."""
    rest = url.split("://", 1)[-1]
    cut = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _open(path: str) -> pa.NativeFile:
    system, inner = arrow_fs.FileSystem.from_uri(path if "://" in path else path.replace("file:/", "file:///", 1))
    return system.open_input_file(inner)


def _headers(source: io.BufferedIOBase) -> tuple[dict[str, str], int] | None:
    """Fields of the record that starts here and the bytes they take; None at the end."""
    fields, size = {}, 0
    while line := source.readline():
        size += len(line)
        if line == b"\r\n":
            return fields, size
        name, found, value = line.decode().rstrip("\r\n").partition(": ")
        if found:
            fields[name] = value
    return None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of archives, from their headers; payloads are skipped."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            entries, at = [], 0
            with _open(path) as file, io.BufferedReader(file, 1 << 20) as source:
                while record := _headers(source):
                    fields, size = record
                    size += int(fields["Content-Length"]) + 4
                    url = fields.get("WARC-Target-URI", "")
                    entries.append({"key": url_key(url), "url": url, "file": path, "at": at, "size": size})
                    at += size
                    source.seek(at)
            yield pa.RecordBatch.from_pylist(entries, _schema(ENTRY))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed blocks of a sorted partition, each of at most BLOCK_LINES."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_LINES):
            part = batch.slice(first, BLOCK_LINES)
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, part.schema) as writer:
                writer.write_batch(part)
            keys = part.column("key")
            yield pa.RecordBatch.from_pydict(
                {
                    "first_key": keys.slice(0, 1),
                    "last_key": keys.slice(part.num_rows - 1, 1),
                    "block": [hashlib.sha1(sink.getbuffer()).hexdigest()],
                    "lines": [zlib.compress(sink.getbuffer(), 6)],
                }
            )


def build_index(spark: SparkSession, folder: str) -> None:
    """Index the archives under ``folder``: sorted blocks and their directory."""
    files = spark.read.format("binaryFile").load(f"{folder}/archives").select("path")
    entries = files.mapInArrow(_scan, ENTRY)
    blocks = (
        entries.repartitionByRange("key", "file", "at")
        .sortWithinPartitions("key", "file", "at")
        .mapInArrow(_blocks, "first_key string, last_key string, block string, lines binary")
    )
    blocks.write.parquet(f"{folder}/blocks")
    spark.read.parquet(f"{folder}/blocks").drop("lines").write.parquet(f"{folder}/directory")


def _lines(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(zlib.decompress(data)).read_all()


def _read(lines: pa.Table) -> Iterator[pa.RecordBatch]:
    """Records of index lines. Ranges of a file that lie close are read at once."""
    lines = lines.sort_by([("file", "ascending"), ("at", "ascending")])
    path, source, wanted = None, None, []
    for row in lines.select(["file", "at", "size"]).to_pylist():
        if path != row["file"]:
            if source:
                yield from _range(source, wanted)
                source.close()
            path, source, wanted = row["file"], _open(row["file"]), []
        elif row["at"] > sum(wanted[-1]) + GAP_BYTES or row["at"] - wanted[0][0] > 16 << 20:
            yield from _range(source, wanted)
            wanted = []
        wanted.append((row["at"], row["size"]))
    if source:
        yield from _range(source, wanted)
        source.close()


def _range(source: pa.NativeFile, wanted: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    start = wanted[0][0]
    data = source.read_at(sum(wanted[-1]) - start, start)
    rows = []
    for at, size in wanted:
        record = data[at - start : at - start + size]
        fields, used = _headers(io.BytesIO(record))
        payload = record[record.index(b"\r\n\r\n", used) + 4 : -4]
        digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
        if fields["WARC-Type"] == "response":
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if (found, len(payload)) != (digest, length):
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page = lambda name: fields[name][len("<urn:page:") : -1] or None if name in fields else None
        rows.append(
            {
                "page_id": page("WARC-Record-ID"),
                "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"],
                "refers_to": page("WARC-Refers-To"),
                "payload_bytes": length,
                "payload_digest": digest,
                "payload": payload,
            }
        )
    yield pa.RecordBatch.from_pylist(rows, _schema(RECORD))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives, found through the index.

    ``payload`` is empty for revisits; their length and digest are those of the
    full payload. Responses are checked against their digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in batch.column("lines").to_pylist():
                yield from _read(_lines(lines))

    return spark.read.parquet(f"{folder}/blocks").select("lines").mapInArrow(read, RECORD)


def find_captures(spark: SparkSession, folder: str, urls: list[str]) -> DataFrame:
    """Records of the given urls. The directory tells which blocks can hold them;
    in a block their lines are found by binary search."""
    wanted = sorted({url_key(url) for url in urls})
    can_hold = F.lit(False)
    for key in wanted:
        can_hold = can_hold | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    names = spark.read.parquet(f"{folder}/directory").where(can_hold).select("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("lines").to_pylist():
                lines = _lines(data)
                keys = lines.column("key").to_pylist()
                for key in wanted:
                    first = bisect_left(keys, key)
                    last = bisect_left(keys, key + "\0")
                    if first < last:
                        yield from _read(lines.slice(first, last - first))

    blocks = spark.read.parquet(f"{folder}/blocks").where(can_hold)
    return blocks.join(names, "block", "left_semi").select("lines").mapInArrow(search, RECORD)


def run_warc(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and read it back through the index."""
    pages = spark.read.parquet(table_path(spark, root, "pages"))
    folder = new_scratch_dir(spark, "warc")
    write_archives(pages, folder)
    build_index(spark, folder)
    kind = pages.schema["page_id"].dataType
    return read_captures(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
