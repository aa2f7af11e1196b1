"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location, UniqueFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A private directory for one job's intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it lasts as long as the Spark
    application, so that a returned DataFrame can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = UniqueFolder(
            Location(spark, get_checkpoint_dir(spark)), "tallyhouse-"
        )
        self._folder.create_until_exit()
        self._serials = count(1)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self, label: str) -> str:
        """Return a new unique path inside the scratch directory."""
        return (self._folder / f"{next(self._serials)}-{label}").path

    def keep(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates the lineage, freezes any partitioning-dependent values, and gives the
        optimizer accurate size statistics.
        """
        path = self.new_path(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
