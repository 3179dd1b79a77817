"""Materialise the steps of an iterative job as tables in the shared checkpoint folder.

Both graph loops (peeling and connected components) run a driver loop of
DataFrame jobs.  Each step is written as a parquet table and read back,
which cuts the lineage (so plans do not grow with the number of passes),
survives the loss of executors, and lets a stopped job resume from the
last finished step when the caller names a state folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphpeel.sources import fs


# Largest tables, in rows, that a step sends to every task.
BROADCAST_ROWS = 4_000_000


def sent_whole(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, ``n`` at most, for a join: sent to every task if few, so that the other side stays in place."""
    return F.broadcast(rows) if n <= BROADCAST_ROWS else rows


class ResumeError(ValueError):
    """A state folder holds the steps of another job, input or parameter."""


def fingerprint(rows: DataFrame) -> list[str]:
    """Row count and sum of row hashes: tells inputs apart whatever their order."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(20, 0)"))
    return [str(x) for x in rows.agg(F.count(F.lit(1)), digest).first()]


class StepStore:
    """Folder of per-step tables plus a small JSON document of loop state.

    ``state_dir`` names a folder that survives a restart; when it is given,
    a job that finds a saved state there continues from it.  Otherwise a
    fresh folder is taken under the session's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, job: str, state_dir: str | None = None):
        self.spark = spark
        self.resumable = state_dir is not None
        if state_dir is None:
            state_dir = f"{fs.checkpoint_root(spark)}/graphpeel/{job}-{uuid.uuid4().hex[:12]}"
        self.root = state_dir.rstrip("/")
        self._made: set[str] = set()
        self._schemas: dict = {}
        self.identity: dict | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, read_back: bool = True
    ) -> DataFrame | None:
        """Write ``df`` as the table ``name``; return a DataFrame reading it
        (``read_back=False`` skips listing the new files)."""
        path = self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.add(path)
        self._schemas[name] = df.schema
        return self.read(name) if read_back else None

    def read_all(self, name: str, schema) -> DataFrame:
        """Read a table written in ``<name>/<column>=<value>`` folders as one table."""
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(self.path(name))

    def read(self, *names: str) -> DataFrame:
        """Read one table, or the union of several with the same schema."""
        reader = self.spark.read
        schema = self._schemas.get(names[0])
        if schema is not None:
            # The schema is known from the write: skip footer inference (and
            # read an empty table, which has no footer to infer from).
            reader = reader.schema(schema)
        if len(names) == 1:
            reader = reader.option("basePath", self.path(names[0]))
        return reader.parquet(*[self.path(n) for n in names])

    def release(self, name: str) -> None:
        """Delete a table this run wrote once no later step reads it."""
        path = self.path(name)
        if path in self._made:
            fs.delete(self.spark, path)
            self._made.discard(path)

    def load_state(self, rows: DataFrame | None = None, **parameters) -> dict | None:
        """Saved loop state, if this store may resume and one was saved.

        The state must come from the same input ``rows`` and ``parameters``;
        :class:`ResumeError` tells which of them differ.
        """
        if not self.resumable:
            return None
        self.identity = {**parameters, "input": None if rows is None else fingerprint(rows)}
        state = fs.read_json(self.spark, self.path("_state.json"))
        if state is not None:
            saved = state.pop("identity", {})
            other = [name for name, value in self.identity.items() if saved.get(name) != value]
            if other:
                raise ResumeError(f"{self.root} holds a run with another {', '.join(other)}")
        return state

    def save_state(self, state: dict) -> None:
        if self.resumable:
            fs.write_json(self.spark, self.path("_state.json"), {**state, "identity": self.identity})


def observed(obs: Observation, fallback: Callable[[], dict]) -> dict:
    """Metrics an ``observe`` collected during a job, or ``fallback()`` if none came.

    Adaptive execution replaces a subtree whose input turns out empty at run
    time with an empty relation, and the metrics node goes with it; the
    fallback then counts directly.
    """
    try:
        return dict(obs.get)
    except Exception:
        return fallback()
