"""WARC archives in which every payload is stored once.

Only headers are shuffled to find equal payloads: of the records with one digest, that of the
largest id keeps the payload as a response, and the others become revisit records that refer to it.
Archives are written by Spark's text writer, whose line separator is the end of a WARC record, so
they can lie in any store that Spark reaches. Reading them back joins each revisit to its response.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import column, join_groups
from tillcast.session import ensure_checkpoint_dir

#: About so many bytes of payload go into an archive, so that one fits into memory when it is read.
ARCHIVE_BYTES = 16 << 20
_NEW_LINE, _RECORD_END = "\r\n", "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = ("record_id string, record_type string, page_id long, url string, payload_digest string,"
         " refers_to_record string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, as WARC headers write it."""
    sha = F.sha1(payload)
    # Five hexadecimal digits are four of base 32, which ``conv`` writes as 0 to 9 and A to V.
    parts = [F.lpad(F.conv(F.substring(sha, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def deduplicated(pages: DataFrame, payload_col: str = "html", url_col: str = "url", id_col: str = "page_id",
                 least_bytes: int = 0) -> DataFrame:
    """Every page with the id of the response that it revisits.

    Returns (page_id long, url, payload binary, payload_digest, original long); ``original`` is null for
    responses. Of the pages with equal payloads of at least ``least_bytes`` bytes, that with the largest
    id is the response. Null payloads count as empty. Rows that repeat the id of a response are
    responses, too; rows without an id revisit the response, if a row with an id has their payload.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        column(pages, id_col).cast("long").alias("page_id"), column(pages, url_col).cast("string").alias("url"),
        F.coalesce(column(pages, payload_col).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("payload_digest", payload_digest(F.col("payload")))
    heads = rows.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").checkpoint()
    found = join_groups(rows, heads, "payload_digest", "n", rows.count())
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return found.select("page_id", "url", "payload", "payload_digest", revisit.alias("original"))


def _record_id(page_id: Column, digest: Column) -> Column:
    """A name-based UUID, the same when a lost task is repeated."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest).cast("binary"))
    parts = [F.substring(name, 1, 8), F.substring(name, 9, 4), F.concat(F.lit("3"), F.substring(name, 14, 3)),
             F.concat(F.lit("8"), F.substring(name, 18, 3)), F.substring(name, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages from ``deduplicated`` as WARC 1.1 records, each file about ``ARCHIVE_BYTES`` long.

    Headers are made anew. Line breaks in a URL are percent-encoded, so that none can end a header line.
    """
    size = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("bytes")).first()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    is_revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(_RECORD_END))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    lines = [
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(is_revisit, field("WARC-Profile", F.lit(_SAME_PAYLOAD))),
        F.when(is_revisit, field("WARC-Refers-To", _record_id(F.col("original"), F.col("payload_digest")))),
        field("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string"))]
    records = pages.select(F.concat(F.concat_ws(_NEW_LINE, *lines), F.lit(_RECORD_END), block).alias("value"))
    per_file = max(1, ARCHIVE_BYTES * size["n"] // max(1, size["bytes"] or 0))
    records.write.option("lineSep", _RECORD_END).option("maxRecordsPerFile", per_file).text(folder)


def archive_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by their names in lower case, and block of each record, compressed or not."""
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode(errors="replace").split(_NEW_LINE)[1:]
        head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, length = end + 4, int(head["content-length"])
        yield head, archive[start:start + length]
        at = start + length + 4


def _payload(head: dict[str, str], block: bytes) -> bytes | None:
    """What follows the HTTP headers of a response; revisits have no payload of their own."""
    if head["warc-type"] == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder, as written by ``write_archives`` or by a crawler.

    Returns (record_id, record_type, page_id, url, payload_digest, refers_to_record, payload). An archive
    is read as a whole, so it has to fit into a task's memory; plain and gzipped ones are understood.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                            ("url", pa.string()), ("payload_digest", pa.string()), ("refers_to_record", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for head, block in archive_records(archive.as_py()):
                    page_id = head.get("page-id")
                    rows.append((head.get("warc-record-id"), head["warc-type"], int(page_id) if page_id else None,
                                 head.get("warc-target-uri"), head.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 head.get("warc-refers-to"), _payload(head, block)))
                    held += len(block)
                    if held > 4 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _READ)


def resolved(records: DataFrame) -> DataFrame:
    """Headers of records from ``read_archives``, where revisits have what their response tells.

    Returns (page_id, url, record_type, payload_digest, payload_bytes long, refers_to long). ``refers_to`` is
    the page id of a revisit's response. Where that isn't among the records, ``refers_to`` and
    ``payload_bytes`` are null.
    """
    ensure_checkpoint_dir(records.sparkSession)
    heads = records.select("record_id", "record_type", "page_id", "url", "payload_digest", "refers_to_record",
                           F.octet_length("payload").cast("long").alias("payload_bytes")).checkpoint()
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes")
    asked = revisits.groupBy("refers_to_record").agg(F.count("*").alias("n"))
    responses = heads.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"))
    found = join_groups(revisits, asked.join(responses, "refers_to_record").checkpoint(), "refers_to_record", "n",
                        heads.count())
    others = heads.where("record_type != 'revisit'")
    return found.unionByName(others, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to")
