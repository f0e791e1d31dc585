"""Web archives: write pages as WARC files, read them back, and merge their indexes.

Archives are written by Spark's text writer, whose line separator is the blank lines
that end a WARC record, so failed and repeated tasks leave no partial files. Each
archive's index is a run of captures sorted by URL key and time. Runs are cut at
common key ranges, and each range is merged by a tournament of losers into one
history in global order.

A payload that occurs before, in a page with a smaller id, is stored once; later
captures revisit it.

Defined cases: a null page is an empty payload; payloads below ``revisit_bytes`` are
always stored; repeated rows become records of their own; an empty table gives no
archives and an empty index.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.config import checkpoint_dir
from tillcast.llm.common import as_batch, map_rows, read, staged

END = "\r\n\r\n"
CAPTURE = ("url_key string, captured string, page_id long, url string, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string, archive string, offset long")


def url_key(url: Column) -> Column:
    """A sort key that puts the pages of a host, and the hosts of a domain, together."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, folder: str, captured: Column, revisit_bytes: int = 100,
                   pages_per_file: int = 2_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in ``folder``."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"),
                        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    # Only payloads that occur again are looked up, so the table is small and without texts.
    first = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left")
    again = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.when(again, "").otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Payload-Length", F.col("size").cast("string")),
        ("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    # concat_ws leaves out fields without a value.
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    (rows.select(F.concat(head, F.lit(END), body).alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", pages_per_file)
     .option("compression", "gzip").text(folder))


class ArchiveReader:
    """Takes an uncompressed archive piece by piece and gives its records as soon as they
    are complete, so that only one record is held at a time."""

    def __init__(self) -> None:
        self.at, self.held, self.size, self.fields, self.start, self.stop = 0, [], 0, None, 0, 0

    def records(self, piece: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Offset, header fields and block of each record that ends in ``piece``."""
        self.held.append(piece)
        self.size += len(piece)
        while self.size and self.size >= self.stop:
            data = b"".join(self.held)
            if self.fields is None:
                end = data.find(b"\r\n\r\n")
                if end < 0 or data.isspace():
                    self.held = [data]
                    return
                first, *lines = data[:end].decode("utf-8").split("\r\n")
                if not first.startswith("WARC/"):
                    raise ValueError(f"damaged record at byte {self.at}")
                self.fields = dict(line.split(": ", 1) for line in lines)
                self.start = end + 4
                self.stop = self.start + int(self.fields["Content-Length"]) + 4
                self.held = [data]
                continue
            if data[self.stop - 4:self.stop] != b"\r\n\r\n":
                raise ValueError(f"damaged record at byte {self.at}")
            yield self.at, self.fields, data[self.start:self.stop - 4]
            self.at += self.stop
            self.held, self.size, self.fields, self.stop = [data[self.stop:]], self.size - self.stop, None, 0

    def close(self) -> None:
        """Raise an error if the archive ends within a record."""
        if self.fields is not None or b"".join(self.held).strip(b"\r\n"):
            raise ValueError(f"incomplete record at byte {self.at}")


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``, each archive's in order. The
    digest and length of stored payloads are computed from what was read.

    Spark unpacks each archive as a stream, cut at blank lines; the pieces are put
    together again by the lengths that the records state. So memory depends on the
    longest page, not on the size of an archive.
    """
    def number(urn: str | None) -> int | None:
        return int(urn.rsplit(":", 1)[1].rstrip(">")) if urn else None

    def start():
        reader, archive = ArchiveReader(), None

        def read_piece(path: str | None, piece: bytes | None) -> Iterator[tuple]:
            nonlocal reader, archive
            if path != archive:
                reader.close()
                reader, archive = ArchiveReader(), path
            for at, f, block in reader.records(piece + END.encode()) if path else ():
                payload = block.split(b"\r\n\r\n", 1)[1]
                size, digest = int(f["WARC-Payload-Length"]), f["WARC-Payload-Digest"].removeprefix("sha256:")
                if f["WARC-Type"] == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                yield (None, f["WARC-Date"], number(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Type"],
                       number(f.get("WARC-Refers-To")), size, digest, path, at, payload)

        return read_piece

    pieces = (spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(folder)
              .select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece")))
    return map_rows(pieces, ["path", "piece"], CAPTURE + ", html binary", start, finish=True).withColumn(
        "url_key", url_key(F.col("url")))


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each step replays one path from
    the winner's leaf to the root, one comparison a level."""
    k = len(runs)
    heads = [0] * k

    def before(a: int, b: int) -> bool:
        """Whether the head of run ``a`` comes before that of run ``b``; an empty run comes last."""
        if a < 0 or b < 0:
            return a < 0  # places not yet played win, so that they move up first
        if heads[a] == len(runs[a]) or heads[b] == len(runs[b]):
            return heads[b] == len(runs[b]) and (heads[a] < len(runs[a]) or a < b)
        return (runs[a][heads[a]], a) < (runs[b][heads[b]], b)

    losers = [-1] * max(k, 1)

    def replay(run: int) -> None:
        winner, node = run, (run + k) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for run in range(k):
        replay(run)
    while k and heads[losers[0]] < len(runs[losers[0]]):
        run = losers[0]
        yield runs[run][heads[run]]
        heads[run] += 1
        replay(run)


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page: the partitions of the
    result follow each other, and so do the rows in each."""
    names = [f.name for f in T._parse_datatype_string(CAPTURE)]
    arrow = to_arrow_schema(T._parse_datatype_string(CAPTURE))

    def run(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                # The position makes keys distinct, so later fields are never compared.
                runs.setdefault(row[8], []).append((row[:3], row[9], row))
        out = []
        for *_, row in merge_runs(list(runs.values())):
            out.append(row)
            if len(out) == 10_000:
                yield as_batch(out, arrow)
                out = []
        if out:
            yield as_batch(out, arrow)

    keys = ["url_key", "captured", "page_id"]
    # Written first: finding the ranges takes a pass of its own, which need not read the archives.
    return (staged(captures.select(*names)).repartitionByRange(*keys, "offset")
            .sortWithinPartitions("archive", *keys, "offset").mapInArrow(run, CAPTURE))


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list their capture histories as read back.

    The table has no capture times; pages were captured in the order of their ids,
    one a second.
    """
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, source_dir, "pages"), folder, F.timestamp_seconds(F.col("page_id")))
    return merged_index(read_captures(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
