"""Web archives in the WARC format, and a globally ordered index of their captures.

Pages are written as WARC records by Spark's text writer, so that any file system of the
session will do and a lost task leaves no half file. Of pages with one payload, one is a
response; the others are revisits that refer to it. All records of an archive name it in their
first header line, which no payload can hold by chance; the reader splits the files there.

The index is built by an external merge. Each part of the archive gives a run of captures,
sorted locally and stored. Ranges of (URL key, time) are then dealt to tasks, and each task
merges the runs' pieces of its range with a loser tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import new_folder, stored

END = "\r\n"
CAPTURED = "2026-01-01T00:00:00Z"


def base32(hexadecimal: Column) -> Column:
    """A hexadecimal number of 40 digits in the digits A-Z and 2-7."""
    digits = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Host names from the last to the first, then path and query, in lower case: pages of a site stand together."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?", "")
    host = F.regexp_extract(bare, r"^([^/?#:]*)", 1)
    rest = F.regexp_extract(bare, r"^[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def line(field: str, value: Column) -> Column:
    return F.concat(F.lit(f"{field}: "), value, F.lit(END))


def write_archive(pages: DataFrame, folder: str, least: int = 0, captured: str = CAPTURED) -> str:
    """Write a record for every row of `pages` (page_id, url, html) to the new `folder`; returns the archive's name.

    Of records with equal payloads of `least` bytes or more, that with the smallest page_id is a
    response and the others revisit it; smaller payloads are all responses. A NULL html is an empty
    payload. `captured` is the time of all captures.
    """
    html = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", html.alias("html"), base32(F.sha1(html)).alias("digest"))
    small = F.octet_length("html") < least
    first = stored(page.where(~small).groupBy("digest").agg(F.min("page_id").alias("first")), "payloads")
    page = page.join(first, "digest", "left").withColumn("revisit", ~small & ~F.col("page_id").eqNullSafe(F.col("first")))

    name = str(uuid.uuid4())
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit(END),
    )
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    refers = line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))
    record = F.concat(
        F.lit(record_start(name)),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), number, F.lit(">"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.coalesce(refers, F.lit(""))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
        F.lit(END),
    )
    page.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)
    return name


def record_start(name: str) -> str:
    """The first two lines of every record of the archive `name`."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{name}>{END}"


def read_archive(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The records of an archive: page_id, url, captured_at, record_type, refers_to, payload_bytes, payload_digest, payload.

    The payload (binary) of a revisit is NULL; its size and digest are those of the payload it refers
    to. A response's digest is worked out from the payload that was read.
    """
    records = spark.read.text(folder, lineSep=record_start(name)).where("value != ''")
    head = F.substring_index("value", END + END, 1)
    rest = records.select(
        head.alias("head"), F.substring("value", F.length(head) + 5, F.length("value")).alias("block")
    )

    def field(name: str) -> Column:
        return F.regexp_extract("head", rf"(?m)^{name}: (.*)$", 1)

    def page(name: str) -> Column:
        number = F.regexp_extract("head", rf"(?m)^{name}: <urn:page:(-?\d+)>$", 1)
        return F.nullif(number, F.lit("")).cast("long")

    http = F.substring_index("block", END + END, 1)
    parsed = rest.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date")).alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(http, r"(?m)^Content-Length: (\d+)$", 1).cast("long").alias("payload_bytes"),
        F.regexp_extract("head", r"(?m)^WARC-Payload-Digest: sha1:(\w+)$", 1).alias("digest"),
        F.substring("block", F.length(http) + 5, F.length("block")).cast("binary").alias("body"),
    )
    payload = F.when(F.col("record_type") == "response", F.expr("substring(body, 1, CAST(payload_bytes AS int))"))
    return parsed.withColumn("payload", payload).select(
        "page_id", "url", "captured_at", "record_type", "refers_to", "payload_bytes",
        F.coalesce(base32(F.sha1("payload")), "digest").alias("payload_digest"), "payload",
    )


class LoserTree:
    """Merges sorted runs: each inner node keeps the run that lost there, so a new head plays one match per level."""

    def __init__(self, runs: Sequence[Sequence]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head comes before run b's; a used-up run comes last."""
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to come waits for its opponent
                self.losers[node] = run
                return
            if not self._before(run, other):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.runs and self.at[run := self.losers[0]] < len(self.runs[run]):
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one range in order of url_key, captured_at and page_id; `run` names each row's run."""
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    times = table.column("captured_at").cast(pa.int64())
    keys = zip(*(column.to_pylist() for column in (table.column("url_key"), times, table.column("page_id"))))
    runs: dict[int, list[tuple]] = {}
    for row, (run, key) in enumerate(zip(table.column("run").to_pylist(), keys)):
        runs.setdefault(run, []).append((*((value is not None, value) for value in key), row))
    for run in runs.values():
        run.sort()  # pieces of a stored run arrive in order; sorting such a list is one pass over it
    order = pa.array((item[-1] for item in LoserTree(list(runs.values()))), pa.int64())
    yield from table.take(order).to_batches(max_chunksize=10_000)


def capture_histories(captures: DataFrame) -> DataFrame:
    """`captures` (url, captured_at, page_id and others, but no payload) with url_key, in its order over all partitions.

    The order is that of url_key, captured_at and page_id, NULL first. Repeated rows all stay.
    """
    kept = captures.withColumn("url_key", url_key(F.col("url"))).withColumn("run", F.spark_partition_id())
    order = ["url_key", "captured_at", "page_id"]
    runs = stored(kept.sortWithinPartitions(*order), "capture-runs")
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(parts, *order).mapInArrow(_merged, runs.schema).drop("run")


def archived(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write `pages` to a new archive in the shared folder, read it back, and return its captures in order."""
    folder = new_folder(pages.sparkSession, "archive")
    name = write_archive(pages, folder, least)
    return capture_histories(read_archive(pages.sparkSession, folder, name).drop("payload"))
