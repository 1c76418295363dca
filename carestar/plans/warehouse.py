"""Table storage for the warehouse on plain Parquet.

Plain Parquet has no MERGE, UPDATE or atomic replace, so:

* a *replaced* table (a dimension after a load, a mart) is published as a new
  numbered snapshot folder written by one Spark job; readers take the newest
  snapshot whose job committed (``_SUCCESS`` present). Spark never reads and
  overwrites the same folder, and a failed write leaves the previous
  snapshot current.
* an *appended* table (raw feeds, facts) takes a folder for each run.

A run that stopped halfway is simply begun again: it overwrites the folders that it
had appended, and starts from the snapshots that were current before it. Both follow from
two small tables, written when a run begins and when it has ended.

One writer per warehouse is assumed, as for any Parquet warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.keys import max_key, stored_keys

_SNAPSHOT = "snapshot="
_RUN = "run="
# The snapshots that were current when each run began, and what each finished run took in.
STARTED = "runs_started"
FINISHED = "runs_finished"


class Warehouse:
    """Tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number = 1
        self._base: dict[str, int] = {}

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folders(self, path: str) -> list:
        fs, p = self._fs_path(path)
        return [status.getPath() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []

    def _numbers(self, name: str, prefix: str) -> list[int]:
        """Numbers of a table's folders whose writing has ended."""
        fs, _ = self._fs_path(self.root)
        found = [folder for folder in self._folders(self.path(name)) if folder.getName().startswith(prefix)]
        return sorted(int(folder.getName()[len(prefix):]) for folder in found if fs.exists(folder.suffix("/_SUCCESS")))

    def _snapshots(self, name: str) -> list[int]:
        return self._numbers(name, _SNAPSHOT)

    # -- runs --------------------------------------------------------------
    def _run_folder(self, name: str, number: int | None = None) -> str:
        return f"{self.path(name)}/{_RUN}{number or self.number:06d}"

    @contextmanager
    def run(self, taken: DataFrame | None = None) -> Iterator[None]:
        """Everything that one run changes; ``taken`` is kept as what it took in.

        After an error the run counts as not done, and the next one takes its place.
        """
        self.number = max(self._numbers(FINISHED, _RUN), default=0) + 1
        if self.number not in self._numbers(STARTED, _RUN):
            tables = [folder.getName() for folder in self._folders(self.root)]
            current = [(name, max(self._snapshots(name))) for name in tables if self._snapshots(name)]
            (self.spark.createDataFrame(current, "name string, snapshot int").coalesce(1)
             .write.mode("overwrite").parquet(self._run_folder(STARTED)))
        self._base = dict(map(tuple, self.spark.read.parquet(self._run_folder(STARTED)).collect()))
        yield
        if taken is None:
            taken = self.spark.createDataFrame([], "ingest string")
        taken.write.mode("overwrite").parquet(self._run_folder(FINISHED))

    def before(self, name: str) -> DataFrame | None:
        """A replaced table as it was before this run; None if there was none."""
        version = self._base.get(name)
        return version and self.spark.read.parquet(f"{self.path(name)}/{_SNAPSHOT}{version:06d}")

    def added_before(self, name: str) -> DataFrame | None:
        """What earlier runs appended to a table; None if there was no such run."""
        if not any(number < self.number for number in self._numbers(name, _RUN)):
            return None
        return self.spark.read.parquet(self.path(name)).where(F.col("run") < self.number).drop("run")

    def added(self, name: str) -> DataFrame:
        """What this run appended to a table."""
        return self.spark.read.parquet(self._run_folder(name))

    # -- tables ----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return bool(self._snapshots(name) or self._numbers(name, _RUN))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``name`` with ``df`` in one write; returns the new snapshot."""
        versions = self._snapshots(name)
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.path(name)}/{_SNAPSHOT}{nxt:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name``, once a run; returns the whole table."""
        df.write.mode("overwrite").parquet(self._run_folder(name))
        return self.read(name)

    def append_keyed(self, name: str, rows: DataFrame, sk: str, columns) -> DataFrame:
        """Add ``rows`` to ``name`` with keys that go on from the largest stored one."""
        earlier = self.added_before(name)
        start = 0 if earlier is None else max_key(earlier, sk)
        with stored_keys(rows, sk, start) as keyed:
            return self.append(name, keyed.select(*columns))

    def read(self, name: str) -> DataFrame:
        versions = self._snapshots(name)
        if versions:
            return self.spark.read.parquet(f"{self.path(name)}/{_SNAPSHOT}{versions[-1]:06d}")
        return self.spark.read.parquet(self.path(name)).drop("run")

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a session view (views store no data)."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
