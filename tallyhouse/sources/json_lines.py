"""Read gzipped JSON Lines into typed columns, one block of lines at a time.

Spark's built-in reader creates a parser for every line, which is slow for short documents. Instead,
Spark distributes the files across tasks and Arrow parses them.
"""

import gzip
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyarrow import json as arrow_json
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampType

from tallyhouse.schemas import BINARY, LONG, STRING, build_schema
from tallyhouse.sources.store import Release, Table

# Approximate amount of decompressed text a task buffers, in addition to its compressed files.
BLOCK_BYTES = 2 * 2**20

BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BINARY
)


def read_json_lines(release: Release, table: Table, *fields: str) -> DataFrame:
    """Read ``fields`` (all by default) from a table stored as small gzipped JSON Lines files.

    Missing fields are null. A malformed line or a type mismatch in a selected field fails the job.
    """
    schema = build_schema(
        **{name: table.schema[name].dataType for name in fields or table.schema.names}
    )
    parse_options = arrow_json.ParseOptions(
        to_arrow_schema(schema), unexpected_field_behavior="ignore"
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            with gzip.open(BytesIO(content.as_py())) as stream:
                while block := stream.read(BLOCK_BYTES) + stream.readline():
                    read_options = arrow_json.ReadOptions(
                        use_threads=False, block_size=len(block)
                    )
                    arrow_table = arrow_json.read_json(
                        pa.BufferReader(block), read_options, parse_options
                    )
                    yield from arrow_table.to_batches()

    files = release.read(Table(table.name, BINARY_FILE_SCHEMA, format="binaryFile"))
    return files.select("content").mapInArrow(parse_files, schema)
