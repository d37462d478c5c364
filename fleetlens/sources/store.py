"""Tables that last from run to run.

A run first writes its files to a folder of its own and then adds one line to the table's log.
Readers follow the log, so they see whole runs only: what a failed run left behind never shows,
and a run that is repeated under its name changes nothing.  A run may add rows or put new rows
in the place of some partitions; files of other partitions stay as they are.

``<path>/rows/run=<id>/<partition>=<value>/`` holds the rows, ``<path>/log/`` one small file per
run.  Files that no reader needs any more are left for the owner to delete.  One run writes at a
time; readers may come at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows whose partition value is null
LOG = "version long, run string, folder string, added array<string>, replaced array<string>, position long"


@dataclass(frozen=True)
class Store:
    """The table at ``path`` with the columns ``schema``, partitioned by its column ``partition``."""
    spark: SparkSession
    path: str
    schema: str
    partition: str = "day"

    def log(self) -> list:
        """The committed runs, oldest first."""
        try:
            return sorted(self.spark.read.schema(LOG).parquet(f"{self.path}/log").collect())
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def position(self) -> int | None:
        """How far the runs so far have read their input, if they said so."""
        return max((run["position"] for run in self.log() if run["position"] is not None), default=None)

    def folders(self) -> dict[str, list[str]]:
        """For each partition value the folders that hold its current rows."""
        live: dict[str, list[str]] = {}
        for run in self.log():
            for value in run["replaced"]:
                live.pop(value, None)
            for value in run["added"]:
                live.setdefault(value, []).append(f"{self.path}/rows/run={run['folder']}/{self.partition}={value}")
        return live

    def read(self, first=None, last=None, only: Sequence | None = None) -> DataFrame:
        """The current rows; of partitions from ``first`` to ``last``, or those in ``only``, when given.
        Other partitions aren't even listed."""
        bounds = [str(v) if v is not None else None for v in (first, last)]
        wanted = None if only is None else {NO_VALUE if v is None else str(v) for v in only}
        paths = [path for value, parts in sorted(self.folders().items()) for path in parts
                 if (wanted is None or value in wanted) and (first is None or value >= bounds[0])
                 and (last is None or value <= bounds[1])]
        rows = self._rows(paths)
        if first is not None:
            rows = rows.filter(F.col(self.partition) >= F.lit(first))
        return rows if last is None else rows.filter(F.col(self.partition) <= F.lit(last))

    def read_run(self, run: str) -> DataFrame:
        """The rows that one run wrote."""
        return self._rows([f"{self.path}/rows/run={done['folder']}/{self.partition}={value}"
                           for done in self.log() if done["run"] == run for value in done["added"]])

    def _rows(self, paths: list[str]) -> DataFrame:
        types = StructType.fromDDL(self.schema)
        if not paths:
            return self.spark.createDataFrame([], types)
        return self.spark.read.schema(types).option("basePath", f"{self.path}/rows").parquet(*paths).select(types.names)

    def append(self, rows: DataFrame, run: str | None = None, position: int | None = None) -> bool:
        """Add rows as the run named ``run``; False if there was nothing to do."""
        return self._commit(rows, [], run, position)

    def rewrite(self, rows: DataFrame, partitions: Sequence, run: str | None = None,
                position: int | None = None) -> bool:
        """Put ``rows`` in the place of all rows of ``partitions``, to which they must belong."""
        return self._commit(rows, [str(v) for v in partitions], run, position)

    def _commit(self, rows: DataFrame, replaced: list[str], run: str | None, position: int | None) -> bool:
        log, folder = self.log(), uuid.uuid4().hex
        if run is not None and any(done["run"] == run for done in log):
            return False
        names = StructType.fromDDL(self.schema).names
        path = f"{self.path}/rows/run={folder}"
        rows.select(names).write.partitionBy(self.partition).parquet(path)
        try:
            written = self.spark.read.parquet(path).select(F.col(self.partition).cast("string")).distinct().collect()
        except AnalysisException:  # no rows, so no files to tell a schema from
            written = []
        added = sorted("__HIVE_DEFAULT_PARTITION__" if value is None else value for value, in written)
        if not added and not replaced and position is None:
            return False
        entry = (log[-1]["version"] + 1 if log else 0, run or folder, folder, added, replaced, position)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True
