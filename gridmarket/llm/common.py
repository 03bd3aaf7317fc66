"""Helpers the corpus operators share: written intermediate tables and word rules."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gridmarket.sources.store import shared_dir

# Workers unpickle this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# A word is a run of anything but the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Scratch:
    """Tables one run writes to the session's shared folder to cut lineage.

    A written table survives lost executors and is computed once however often
    it is read. Each run has its own folder, so ``drop`` only ever removes
    tables this object wrote. Tables a returned DataFrame still reads stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables written by this object that nothing reads any more."""
        for name in names:
            if name in self._written:
                self._written.remove(name)
                path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
                path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name ``df`` does not have yet, starting with ``wanted``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
