"""Execution helpers shared by the iterative jobs.

Iterative graph jobs (clique seeding, label propagation, HITS) build a new
DataFrame every round from the previous one.  Left alone, the logical plan and
the planner's size estimates grow with every round, and a lost executor would
have to replay every earlier round.  ``Workspace.materialize`` cuts the lineage
by writing the round's result as Parquet under the session's checkpoint folder
(a shared file system on a cluster) and reading it back; file-based statistics
then stay accurate for join planning.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that a join may broadcast.  The size is
# checked from an exact row count before a broadcast hint is given.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    Uses the folder the session already names (``SparkContext`` checkpoint
    directory or ``spark.checkpoint.dir``).  Only a local-mode session without
    such a setting gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        root = tempfile.mkdtemp(prefix="graphloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


class Workspace:
    """Folder of intermediate tables owned by one job run.

    Every table written here lives under a run-specific sub-folder, so
    ``drop`` and ``close`` only ever remove files this run created.
    """

    def __init__(self, spark: SparkSession, name: str = "run"):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/graphloom-{name}-{uuid.uuid4().hex}"
        self._n = 0
        # The tables written, by the identity of their DataFrame, which is held so that it stays theirs.
        self._tables: dict[int, tuple[DataFrame, str, str | None]] = {}

    def path(self, tag: str) -> str:
        self._n += 1
        return f"{self.base}/{self._n:05d}-{tag}"

    def materialize(self, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame reading it back."""
        path = self.path(tag)
        df.write.mode("errorifexists").parquet(path)
        return self._hold(self.spark.read.parquet(path), path)

    def materialize_by(self, df: DataFrame, tag: str, *keys: str, dealt: bool = False) -> DataFrame:
        """Like ``materialize``, with the rows stored by a hash of ``keys``.  A join on these keys
        reads the table as it lies and shuffles only its other side.

        Rows that are ``dealt`` by these keys already are not shuffled again.  The layout is
        recorded in the session's catalog until the table is dropped."""
        path, name = self.path(tag), f"graphloom_{uuid.uuid4().hex}"
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = df if dealt else df.repartition(n, *keys)
        rows.write.format("parquet").bucketBy(n, *keys).option("path", path).saveAsTable(name)
        return self._hold(self.spark.table(name), path, name)

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """Read several tables of one schema that ``materialize`` wrote as one, in a single scan."""
        return self.spark.read.parquet(*[self._tables[id(df)][1] for df in tables])

    def _hold(self, df: DataFrame, path: str, name: str | None = None) -> DataFrame:
        self._tables[id(df)] = df, path, name
        return df

    def drop(self, df: DataFrame | None) -> None:
        """Delete the files behind a table this workspace wrote."""
        _, path, name = self._tables.pop(id(df), (None, None, None))
        if name is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if path is not None:
            _delete(self.spark, path)

    def close(self, keep: tuple[DataFrame, ...] = ()) -> None:
        """Delete every table of this run except those in ``keep``."""
        kept = {id(df) for df in keep}
        for key, (df, _, _) in list(self._tables.items()):
            if key not in kept:
                self.drop(df)


class RoundChain:
    """The evolving state of an iterative job, written to the workspace every round.

    Each round's plan refers to the previous state several times (a vertex
    aggregate joined back onto the rows it came from), so a lineage of cached
    rounds would grow geometrically in plan size.  Writing every round keeps
    each plan one round deep and lets a lost executor replay a single round.
    The two rounds before the current one stay, because the stop rule's cached
    reference is a minimum over both and may have to be computed again when an
    executor is lost; older rounds are deleted."""

    def __init__(self, ws: Workspace, tag: str, start: DataFrame):
        self.ws, self.tag = ws, tag
        self.superseded: list[DataFrame] = []
        self.current = start

    def advance(self, df: DataFrame, count: bool = True) -> tuple[DataFrame, int | None]:
        """Make ``df`` the current state; return it and its row count (``None``
        when ``count`` is off, for callers that learn it from their own
        aggregates and save the extra job)."""
        out = self.ws.materialize(df, self.tag)
        n = out.count() if count else None
        self.superseded.append(self.current)
        self.current = out
        while len(self.superseded) > 2:
            self.ws.drop(self.superseded.pop(0))
        return out, n


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def fits_broadcast(n_rows: int, row_bytes: int, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether a side of ``n_rows`` rows of about ``row_bytes`` each may be broadcast."""
    return n_rows * row_bytes <= limit


def maybe_broadcast(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Broadcast-hint ``df`` only when its checked size is under the limit;
    otherwise leave the choice to the planner (a shuffle join, with adaptive
    execution splitting skewed partitions)."""
    return F.broadcast(df) if fits_broadcast(n_rows, row_bytes) else df


def scalar(df: DataFrame):
    """Value of the single cell of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
