"""Write pages to WARC archives, make whole-file gzip archives splittable, and read their records.

An archive stored as a single gzip stream can only be read sequentially by one task. Normalisation
decompresses it once and writes each record as a separate gzip member, with a sidecar index of their
offsets. This gives every task random access to any record.

Tasks stream to and from any file system that both Spark and pyarrow can access. Each step returns a
manifest of its output files. Only listed files are used, so orphans from failed tasks are ignored.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import warc_records
from tallyhouse.llm.warc_records import (
    BUFFER_BYTES,
    new_file,
    open_file,
    get_file_fingerprint,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import ScratchSpace

# The wbits value that makes zlib read and write gzip members.
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Number of rows per batch passed between Spark and Python.
BATCH_ROWS = 64

ARCHIVES_SCHEMA = "path string, records bigint"
INDEX_SCHEMA = "path string, offset bigint, length bigint, record_id string, record_type string, url string"
RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**28,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives; return their ``path`` and ``records``.

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the response record and the
    others get revisit records. Duplicate rows each get a record, a page with a null id is never a
    revisit target, and a null ``url`` is written as about:blank. Other columns are ignored, and
    empty input writes no files. Archives roll over at ``archive_bytes`` of uncompressed data.
    """
    spark = pages.sparkSession
    scratch, output_dir = (
        ScratchSpace(spark),
        Location(spark, output_dir).absolute().path,
    )
    warc_date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = coalesce("html", lit("")).cast("binary")
    digest = unhex(sha2(payload, 256))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    duplicate_digests = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    records = lookup(
        hashed_pages, scratch.keep(duplicate_digests, "payloads"), ["digest"], "left"
    ).select(
        _format_record_id("page_id").alias("record_id"),
        when(is_revisit, _format_record_id("original")).alias("refers_to"),
        "url",
        "payload",
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = f"{output_dir}/{uuid4().hex}.warc.gz"
            count = 0
            size = 0
            with new_file(path) as sink:
                compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
                for page in chain([first_row], rows):
                    record = warc_records.build_page_record(page, warc_date)
                    sink.write(compressor.compress(record))
                    count, size = count + 1, size + len(record)
                    if size >= archive_bytes:
                        break
                sink.write(compressor.flush())
            yield {"path": path, "records": count}

    return scratch.keep(
        _map_rows(records, write_partition, ARCHIVES_SCHEMA), "archives"
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite the gzip archive at each ``path`` to ``output_dir``, with one member per record.

    Record bytes and order are preserved, and records of any size are streamed in chunks. Each new
    archive gets a ``<name>.idx`` sidecar with one JSON line per record. Returns all index entries:
    the new ``path``, the member's ``offset`` and ``length``, ``record_id``, ``record_type`` and
    ``url``. File names are derived from the source's fingerprint, so reruns are idempotent and
    neither add nor overwrite files.

    Null and duplicate paths are skipped, other columns are ignored, and empty input writes no
    files. Multi-member archives are also accepted. A corrupt archive fails the job with an error
    that includes its path.
    """
    spark = archives.sparkSession
    output_dir = Location(spark, output_dir).absolute().path

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for source in map(itemgetter("path"), rows):
            version = hashlib.sha1(
                f"{get_file_fingerprint(source)}:{compression_level}".encode()
            ).hexdigest()[:16]
            target = f"{output_dir}/{version}-{source.rpartition('/')[2]}"
            try:
                yield from _normalise_archive(source, target, compression_level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(f"{source} is damaged: {exc}") from exc

    # Paths are tiny but expensive to process, so fix the partition count to prevent AQE coalescing.
    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(spark), "path")
    )
    return ScratchSpace(spark).keep(
        _map_rows(paths.distinct(), normalise_partition, INDEX_SCHEMA), "index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of all archives normalised into ``archive_dir`` by any run.

    An archive that is still being written has no sidecar yet, so it contributes no rows.
    """
    sidecars = spark.read.json(
        archive_dir, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.idx"
    )
    sidecar_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    archive_name = regexp_replace(sidecar_name, r"\.idx$", "")
    absolute_dir = Location(spark, archive_dir).absolute().path
    return sidecars.withColumn("path", concat(lit(f"{absolute_dir}/"), archive_name))


def read_records(index: DataFrame, range_bytes: int = 4 * 2**20) -> DataFrame:
    """Read the record at each ``path``, ``offset`` and ``length`` of a full or filtered index.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1) and ``payload``. The payload of an HTTP message is its body, with
    chunked transfer encoding decoded. For a revisit it is null, and the size and digest describe
    the original payload. Archives are partitioned across tasks in ranges of ``range_bytes``.
    """

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for path, members in groupby(entries, itemgetter("path")):
            with io.BufferedReader(open_file(path), BUFFER_BYTES) as archive:
                for member in members:
                    archive.seek(member["offset"])
                    record = zlib.decompress(archive.read(member["length"]), GZIP_WBITS)
                    yield warc_records.parse_record(record)

    num_partitions = get_shuffle_partitions(index.sparkSession)
    range_id = floor(col("offset") / range_bytes)
    ranges = index.select("path", "offset", "length").repartition(
        num_partitions, "path", range_id
    )
    return _map_rows(
        ranges.sortWithinPartitions("path", "offset"), read_partition, RECORDS_SCHEMA
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from :func:`write_archives` record ids. Returns null for other ids."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _format_record_id(page_id_col: str) -> Column:
    return format_string(
        "<urn:page:%s:%s>", page_id_col, F.hex(substring("digest", 1, 8))
    )


def _normalise_archive(
    source: str, target: str, compression_level: int
) -> Iterator[dict]:
    """Normalise one archive and yield its index entries. The sidecar is committed last."""
    with new_file(f"{target}.idx") as sidecar, new_file(target) as sink, open_file(
        source
    ) as raw:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw, mode="rb"), BUFFER_BYTES)
        offset = 0
        for fields, chunks in warc_records.split_records(stream):
            compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
            length = sum(
                sink.write(compressed)
                for compressed in map(compressor.compress, chunks)
                if compressed
            )
            length += sink.write(compressor.flush())
            entry = {
                "offset": offset,
                "length": length,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            sidecar.write(f"{json.dumps(entry)}\n".encode())
            offset += length
            yield {"path": target, **entry}


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of row dicts, producing rows of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                yield from batch.slice(start, BATCH_ROWS).to_pylist()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while rows := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
