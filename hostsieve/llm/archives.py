"""Convert folders of legacy ARC files to WARC with payload deduplication, and read WARC folders.

Conversion makes two passes over the ARC files. The first produces one metadata row per capture,
which Spark uses to select the original capture of each payload. The second streams each file into
its WARC file. Payloads are never shuffled, and each task holds one record in memory at a time.
"""

import gzip
import io
import ipaddress
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostsieve.llm.archive_records import (
    CorruptArchiveError,
    ArcRecord,
    digest,
    read_arc,
    read_warc,
    split_http,
    build_warc_record,
)
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize
from hostsieve.session import get_parallelism
from hostsieve.sources.paths import Folder, generate_unique_name
from hostsieve.sources.tasks import Batches, batches_to_rows

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-Id"

_CAPTURES_SCHEMA = (
    "file string, ordinal long, record_id string, url string, date string, http_head string,"
    " payload_digest string, payload_bytes long"
)
_REPORT_SCHEMA = (
    "file string, warc_file string, n_records long, n_revisits long, damage string"
)
_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string,"
    " refers_to string, payload_digest string, intact boolean, http_head string, payload binary"
)
_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_ROWS_PER_BATCH = 256


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` file `NAME` to `NAME.warc.gz` and return a report.

    The version block becomes a `warcinfo` record, HTTP captures become `response` records, and
    other captures become `resource` records. Record ids are derived from file name, position and
    content, so reruns produce identical bytes. Among responses with identical payloads of at least
    `min_revisit_bytes`, all but the first become `revisit` records. Responses are sorted ascending
    by `precedence`, an expression over `url`, `date` and `http_head` that defaults to the date.
    Nulls sort last, and ties are broken by file name and position.

    The report has the columns `file`, `warc_file`, `n_records`, `n_revisits` and `damage`. A
    corrupt file is converted up to the first error and does not affect other files. Empty payloads
    count as duplicates of each other, large payloads are not truncated, and a duplicate capture
    becomes a revisit. An empty folder produces an empty report.
    """
    source = Folder.at(spark, arc_folder)
    target = Folder.at(spark, warc_folder)
    files = _list_files(spark, arc_folder, "*.{arc,arc.gz}")
    captures = materialize(
        _for_each_file(
            files, lambda name, _: _read_captures(source, name), _CAPTURES_SCHEMA
        ).where(F.col("payload_bytes") >= min_revisit_bytes)
    )
    precedence = F.col("date") if precedence is None else precedence
    sort_key = F.struct(
        precedence.isNull(),
        precedence.alias("rank"),
        "file",
        "ordinal",
        "record_id",
        "url",
        "date",
    )
    originals = captures.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original")
    )
    revisits = (
        lookup_join(captures, originals, "payload_digest")
        .where(F.col("record_id") != F.col("original.record_id"))
        .select(
            "file", "ordinal", "original.record_id", "original.url", "original.date"
        )
    )
    # Add a sentinel row with a null ordinal per file, so files without revisits are converted too.
    work_items = revisits.unionByName(files, allowMissingColumns=True)
    with target.staging() as staging:

        def convert(name: str, rows: Iterator[dict]) -> Iterator[tuple]:
            temp_name = generate_unique_name()
            warc_name = f"{name}.warc.gz"
            with _open_archive(source, name) as arc, staging.create(temp_name) as warc:
                result = _convert_file(name, arc, rows, warc, compression_level)
            target.take(staging.path(temp_name), warc_name)
            yield name, warc_name, *result

        return materialize(
            _for_each_file(
                work_items, convert, _REPORT_SCHEMA, F.asc_nulls_last("ordinal")
            )
        )


def read_warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into one row per record.

    `intact` indicates whether the content matches the record's declared digests. A revisit has an
    empty `payload`, and its `refers_to` is the `record_id` of the record that stores the payload.
    A truncated file raises an error.
    """
    source = Folder.at(spark, folder)

    def read_file(name: str, _: Iterator[dict]) -> Iterator[tuple]:
        with _open_archive(source, name) as stream:
            for fields, block in read_warc(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_head, payload = split_http(block) if is_http else (b"", block)
                to_verify = {"warc-block-digest": block}
                if fields.get("warc-type") != "revisit":
                    to_verify["warc-payload-digest"] = payload
                intact = all(
                    fields[key] == digest(to_verify[key])
                    for key in to_verify.keys() & fields
                )
                keys = (
                    "record-id",
                    "type",
                    "target-uri",
                    "date",
                    "refers-to",
                    "payload-digest",
                )
                metadata = (fields.get(f"warc-{key}") for key in keys)
                yield name, *metadata, intact, http_head.decode("latin-1"), payload

    return _for_each_file(
        _list_files(spark, folder, "*.{warc,warc.gz}"), read_file, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame, capture_id: Column) -> DataFrame:
    """Return metadata for each capture in the WARC records, resolving revisits to their originals.

    The output has `capture_id`, `payload_bytes`, `payload_digest` without its algorithm prefix,
    `record_type` and, for revisits, the original's capture id in `refers_to`. That id and the size
    are null if the original is missing from the input. A capture that is not `intact` raises an
    error.
    """
    digest_value = F.when(F.col("intact"), F.substring_index("payload_digest", ":", -1))
    captures = materialize(
        records.where(
            F.col("record_type").isin("response", "resource", "revisit")
        ).select(
            capture_id.alias("capture_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            digest_value.otherwise(F.raise_error("a record is not intact")).alias(
                "payload_digest"
            ),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = captures.where(~is_revisit).select(
        "holder", "payload_bytes", F.col("capture_id").alias("original")
    )
    return lookup_join(
        captures.drop("payload_bytes"), originals, "holder", "left"
    ).select(
        "capture_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("original")).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, arc_folder: str, warc_folder: str) -> DataFrame:
    """Convert ARC files of pages to WARC and return each page's metadata, read from the output.

    `page_id` comes from the `PAGE_ID_HEADER` HTTP header and is null if the header is missing.
    Among pages with identical payloads, including empty ones, the lowest id becomes the response
    and the rest become revisits. Null ids sort last, and ties, such as duplicate pages, are broken
    by file name and position. Payloads are never truncated, a corrupt file raises an error, and
    empty input gives empty output.
    """
    page_id = F.regexp_extract(
        "http_head", rf"\n{PAGE_ID_HEADER}: (-?[0-9]+)", 1
    ).try_cast("long")
    report = convert_arc_to_warc(spark, arc_folder, warc_folder, precedence=page_id)
    if failure := report.where(F.col("damage").isNotNull()).first():
        raise CorruptArchiveError(f"{failure.file}: {failure.damage}")
    pages = resolve_revisits(read_warc_records(spark, warc_folder), page_id)
    return pages.withColumnRenamed("capture_id", "page_id")


def _list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    )
    return listing.select(F.substring_index("path", "/", -1).alias("file"))


def _for_each_file(
    df: DataFrame,
    process_file: Callable[[str, Iterator[dict]], Iterator[tuple]],
    schema: str,
    *order_by: Column,
) -> DataFrame:
    """Repartition by `file` and stream each file's rows, sorted by `order_by`, to a callback."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for name, file_rows in groupby(batches_to_rows(batches), itemgetter("file")):
            for results in batched(process_file(name, file_rows), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*results))), schema=arrow_schema
                )

    partitioned = df.repartition(get_parallelism(df.sparkSession), "file")
    return partitioned.sortWithinPartitions("file", *order_by).mapInArrow(
        process_partition, schema
    )


@contextmanager
def _open_archive(folder: Folder, name: str) -> Iterator[BinaryIO]:
    with folder.open(name) as file:
        stream = io.BufferedReader(file, 1 << 20)
        yield gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream


def _read_captures(source: Folder, name: str) -> Iterator[tuple]:
    """Yield a row per HTTP capture, stopping at any corruption. The conversion pass reports it."""
    with _open_archive(source, name) as stream, suppress(*_CORRUPTION_ERRORS):
        for record in read_arc(stream):
            http_head, payload = split_http(record.block)
            if http_head:
                id_fields = (
                    record.ordinal,
                    _record_id(name, record),
                    _escape_header_value(record.url),
                )
                content_fields = (
                    http_head.decode("latin-1"),
                    digest(payload),
                    len(payload),
                )
                yield name, *id_fields, record.date, *content_fields


def _convert_file(
    name: str,
    arc: BinaryIO,
    revisits: Iterator[dict],
    warc: BinaryIO,
    compression_level: int,
) -> tuple[int, int, str | None]:
    """Write each record as a separate gzip member so that readers can seek to it."""
    n_records = n_revisits = 0
    next_revisit = next(revisits)
    try:
        for record in read_arc(arc):
            original = None
            if record.ordinal == next_revisit["ordinal"]:
                original, next_revisit = next_revisit, next(revisits)
                n_revisits += 1
            warc.write(
                gzip.compress(
                    _to_warc(name, record, original), compression_level, mtime=0
                )
            )
            n_records += 1
    except _CORRUPTION_ERRORS as error:
        return n_records, n_revisits, str(error)
    return n_records, n_revisits, None


def _to_warc(name: str, record: ArcRecord, original: dict | None) -> bytes:
    common_fields = {
        "WARC-Record-ID": _record_id(name, record),
        "WARC-Date": record.date,
    }
    if record.ordinal == 0:
        info_fields = {
            "WARC-Filename": _escape_header_value(f"{name}.warc.gz"),
            "Content-Type": "text/plain",
        }
        return build_warc_record(
            {"WARC-Type": "warcinfo", **common_fields, **info_fields}, record.block
        )
    http_head, payload = split_http(record.block)
    content_type = _escape_header_value(record.content_type, also=" ")
    fields = {
        "WARC-Type": "response" if http_head else "resource",
        **common_fields,
        "WARC-Target-URI": _escape_header_value(record.url),
        "WARC-IP-Address": _valid_ip_or_none(record.ip),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_head else content_type
        ),
    }
    if original is None:
        return build_warc_record(fields, record.block)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(fields | revisit_fields, http_head)


def _record_id(name: str, record: ArcRecord) -> str:
    fingerprint = (
        f"{_escape_header_value(record.url)} {record.date} {zlib.crc32(record.block)}"
    )
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {record.ordinal} {fingerprint}')}>"


def _escape_header_value(text: str, also: str = "") -> str:
    """Percent-encode bytes not allowed in a header field. `also` lists extra safe characters."""
    return quote(text, safe=string.punctuation + also, errors="surrogateescape")


def _valid_ip_or_none(text: str) -> str | None:
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None
