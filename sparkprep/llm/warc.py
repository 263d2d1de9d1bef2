"""WARC archives of web pages, and the globally ordered index of their captures.

Pages are written as WARC 1.1 records.  Where several payloads are equal, one record holds it and the
others are revisits.  Reading the archives back gives one run of captures per file, sorted by URL key
and time; the runs are kept as files, cut into key ranges, and every range merges its pieces of all
runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import scratch_dir
from sparkprep.sources.tables import read_table

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_FIELDS = ("url_key", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type",
                  "refers_to", "url", "offset")
CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string,"
                  " record_type string, refers_to long, url string, offset long")


def warc_date(time: Column) -> Column:
    """A timestamp as UTC text that sorts by time, whatever the session's time zone."""
    since = F.make_dt_interval(secs=F.unix_seconds(time).cast("decimal(18,6)"))
    day_and_time = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    micros = F.lpad(F.pmod(F.unix_micros(time), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.translate(day_and_time, " ", "T"), F.lit("."), micros, F.lit("Z"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", captured_at: str = "2024-01-01T00:00:00Z",
                   min_revisit_bytes: int = 100, time_col: str | None = None) -> None:
    """Write one record per page into gzipped WARC files under ``path``.

    ``time_col`` holds the capture times; without it, or where it is null, ``captured_at`` counts.  Ids are
    unique integers.  Of equal payloads with at least ``min_revisit_bytes`` bytes the earliest (of several,
    the smallest id's) is stored, the others refer to it.  Null payloads are empty; null URLs give records without one.
    """
    date = F.lit(captured_at)
    if time_col:
        date = warc_date(F.coalesce(F.col(time_col).cast("timestamp"), date.cast("timestamp")))
    earliest = F.min_by("page_id", F.struct("date", "page_id")) if time_col else F.min("page_id")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"),
                        F.regexp_replace(F.col(url_col), r"[\r\n]", "").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"), date.alias("date"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                 .agg(earliest.alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left")
    again = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "size", F.lit(RECORD_END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                               line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "original", F.lit(">")))))
         .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (rows.select(record.alias("value")).write.mode("errorifexists").option("lineSep", RECORD_END)
         .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels from the top level down, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_records(stream):
    """(offset, WARC headers, block) of every record in an archive stream."""
    while True:
        head, start = {}, stream.tell()
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {start}")
        while line := line.strip():
            name, _, value = line.decode().partition(": ")
            head[name.lower()] = value
            line = stream.readline()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != RECORD_END.encode():
            raise ValueError(f"record at byte {start} is cut short")
        yield start, head, block


def read_capture(offset: int, head: dict[str, str], block: bytes) -> tuple:
    """One index entry; a response's digest and size come from its stored payload."""
    number = lambda name: int(head[name].strip("<>").rpartition(":")[2]) if name in head else None
    http, _, payload = block.partition(RECORD_END.encode())
    if head["warc-type"] == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size = int(re.search(rb"(?im)^content-length: (\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha256:")
    url = head.get("warc-target-uri")
    return (url_key(url), head["warc-date"], number("warc-record-id"), size, digest, head["warc-type"],
            number("warc-refers-to"), url, offset)


class LoserTree:
    """Merge sorted sequences: each inner node remembers the loser of its match, so the next winner
    takes one comparison per level."""

    def __init__(self, runs, key):
        self.runs, self.key = [iter(run) for run in runs], key
        self.items = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(self.runs)
        for run in range(len(self.runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.items[a] is None or self.items[b] is None:
            return self.items[a] is not None
        return (self.key(self.items[a]), a) < (self.key(self.items[b]), b)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # first arrival waits for the other side
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.winner = run

    def __iter__(self):
        while self.runs and self.items[self.winner] is not None:
            run = self.winner
            yield self.items[run]
            self.items[run] = next(self.runs[run], None)
            self._play(run)


def index_archives(spark: SparkSession, path: str, runs_path: str) -> DataFrame:
    """Captures of all archives under ``path``, ordered by URL key, time and id over all partitions.

    The sorted run of every archive is written under ``runs_path`` first.  No archive gives no rows.
    """
    order = lambda capture: capture[:3]

    def sorted_run(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
                captures = sorted((read_capture(*record) for record in read_records(stream)), key=order)
                if captures:
                    yield batch_of([(name, i, *c) for i, c in enumerate(captures)], ["run", "place", *CAPTURE_FIELDS])

    def batch_of(rows, names):
        types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "offset": pa.int64(),
                 "place": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for c, n in zip(zip(*rows), names)], names)

    def merge(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        runs: dict[str, list] = {}
        for run, place, *capture in zip(*[table[n].to_pylist() for n in ("run", "place", *CAPTURE_FIELDS)]):
            runs.setdefault(run, []).append((place, capture))
        pieces = [[c for _, c in sorted(piece, key=lambda x: x[0])] for piece in runs.values()]
        merged = list(LoserTree(pieces, order))
        for lo in range(0, len(merged), 10_000):
            yield batch_of(merged[lo:lo + 10_000], list(CAPTURE_FIELDS))

    (spark.read.format("binaryFile").load(path).select("path", "content")
          .mapInArrow(sorted_run, f"run string, place long, {CAPTURE_SCHEMA}").write.parquet(runs_path))
    return (spark.read.parquet(runs_path).repartitionByRange("url_key", "captured_at", "page_id")
                 .mapInArrow(merge, CAPTURE_SCHEMA))


def archive_pages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the pages table as WARC archives, read them back and return the ordered captures."""
    output = output or scratch_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), f"{output}/warc")
    return index_archives(spark, f"{output}/warc", f"{output}/runs").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
