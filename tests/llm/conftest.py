"""Fixtures for building small document tables and reading the sample corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table_of(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames, with ``doc_id`` and ``text`` by default."""

    def create_table(rows, schema: str = "doc_id bigint, text string", files: int = 3):
        table_dir = tmp_path_factory.mktemp("table")
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        for part in range(files):
            records = [
                dict(zip(arrow_schema.names, row)) for row in list(rows)[part::files]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema),
                table_dir / f"part-{part}.parquet",
            )
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_table


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads selected columns of a sample table as tuples."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_columns
