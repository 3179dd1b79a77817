"""Saved results of an export queue, redone only where the input has changed.

Under one folder lie each export's two text files,
``<export_id>/<stamp>-nodes.csv`` and ``<stamp>-edges.csv``, and beside them, in
``_runs``, what each run computed.  A run's manifest names, for every export of the
queue, a fingerprint of its request and lines, its outcome, and the run that
holds its result.  An export with the same fingerprint is not computed again
and its files are left alone.

A run computes all changed exports together and writes their files in parallel
under ``_runs``.  It then names its manifest in ``_state.json`` and moves the files into
place.  A job stopped while it moves them goes on there when it is run again.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.functions import utc_stamp
from graphpeel.plans.exports import BY, ExportRun, load_queue
from graphpeel.sources import fs

log = logging.getLogger(__name__)

MANIFEST = "export_id bigint, fingerprint string, status string, stamp string, run string, nodes bigint, edges bigint"
VERTICES = "export_id bigint, id bigint, name string"
EDGES = "export_id bigint, src bigint, dst bigint"
#: Files moved at the same time, and rows of the manifest held for it.
MOVES, ROWS_AT_ONCE = 16, 10_000


def fingerprints(requests: DataFrame, node_lines: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """``(export_id, fingerprint)``: tells apart requests with another ``k``, time or set of lines."""
    line = ["kind", "file_name", "line_no", "value"]
    lines = node_lines.withColumn("kind", F.lit("nodes")).unionByName(edge_lines.withColumn("kind", F.lit("edges")))
    sums = [F.sum(F.xxhash64(*line, F.lit(i)).cast("decimal(20, 0)")).cast("string").alias(f"s{i}") for i in range(2)]
    per_export = lines.groupBy(*BY).agg(F.count(F.lit(1)).cast("string").alias("n"), *sums)
    parts = [F.col("k").cast("string"), utc_stamp(F.col("requested_at")), F.col("n"), F.col("s0"), F.col("s1")]
    return requests.join(per_export, BY, "left").select(
        *BY, F.concat_ws(" ", *[F.coalesce(p, F.lit("none")) for p in parts]).alias("fingerprint")
    )


class SavedExports:
    """The saved results under one folder; see the module's description.

    Files that an export no longer has, because it fails now or has another
    stamp, are removed if this object wrote them; others stay, and the log names them.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self._made: set[tuple[int, str]] = set()

    def _read(self, run: str, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.out}/_runs/{run}/{name}")

    def _state(self) -> dict:
        return fs.read_json(self.spark, f"{self.out}/_state.json") or {"run": None, "moving": False}

    def manifest(self, run: str | None = None) -> DataFrame:
        """One row per export of the last finished run, or of ``run``."""
        run = run or self._state()["run"]
        return self._read(run, "manifest", MANIFEST) if run else self.spark.createDataFrame([], MANIFEST)

    def _results(self, name: str, schema: str, manifest: DataFrame) -> DataFrame:
        found = self.spark.createDataFrame([], schema)
        for (run,) in manifest.where("status = 'ok'").select("run").distinct().collect():  # a row per run
            own = manifest.where(F.col("run") == run).select(*BY)
            found = found.unionByName(self._read(run, name, schema).join(own, BY, "left_semi"))
        return found

    def vertices(self) -> DataFrame:
        """The result of every good export: ``(export_id, id, name)``."""
        return self._results("vertices", VERTICES, self.manifest())

    def edges(self) -> DataFrame:
        """The result of every good export: ``(export_id, src, dst)``."""
        return self._results("edges", EDGES, self.manifest())

    def lines(self) -> DataFrame:
        """Every line of the files in place: ``(export_id, file, line)``."""
        path = F.split(F.col("_metadata.file_path"), "/")
        rows = (
            self.spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .text(self.out)
            .select(F.element_at(path, -2).cast("bigint").alias("export_id"), F.element_at(path, -1).alias("file"),
                    F.col("value").alias("line"))
        )
        names = F.explode(F.array(*[F.concat("stamp", F.lit(f"-{kind}.csv")) for kind in ("nodes", "edges")])).alias("file")
        return rows.join(self.manifest().where("status = 'ok'").select(*BY, names), [*BY, "file"], "left_semi")

    def update(self, requests: DataFrame, node_lines: DataFrame, edge_lines: DataFrame, redo: bool = False) -> DataFrame:
        """Bring the folder up to date with the queue; ``redo`` computes every export again.

        Returns one row per export: ``export_id``, ``action`` (``kept`` or ``redone``),
        ``status``, and how many vertices its result gained and lost (``added``, ``removed``).
        """
        state = self._state()
        if state["moving"]:
            self._move(state)
        before = self.manifest()
        run = uuid.uuid4().hex[:12]
        root = f"{self.out}/_runs/{run}"
        known = before.select(*BY, "fingerprint", F.lit(not redo).alias("known"))
        fingerprints(requests, node_lines, edge_lines).join(known, [*BY, "fingerprint"], "left").select(
            *BY, "fingerprint", F.coalesce("known", F.lit(False)).alias("known")
        ).write.parquet(f"{root}/asked")
        asked = self._read(run, "asked", "export_id bigint, fingerprint string, known boolean")
        todo = asked.where("NOT known").select(*BY)
        if todo.isEmpty() and before.join(asked, BY, "left_anti").isEmpty():
            return self._report(before, before, asked)

        result = ExportRun(self.spark, tables=[t.join(todo, BY, "left_semi") for t in (requests, node_lines, edge_lines)])
        result.vertices.write.parquet(f"{root}/vertices")
        result.edges.write.parquet(f"{root}/edges")
        result.checks.select(*BY, "status", "stamp").write.parquet(f"{root}/checks")
        checks = self._read(run, "checks", "export_id bigint, status string, stamp string")
        nodes = self._read(run, "vertices", VERTICES).join(checks.select(*BY, "stamp"), BY).where("name IS NOT NULL")
        edges = self._read(run, "edges", EDGES).join(checks.select(*BY, "stamp"), BY)
        # Names come from single fields of lines, so only a CR can be in them; it is written as it is.
        lines = nodes.select(
            *BY, F.concat("stamp", F.lit("-nodes.csv")).alias("file"), F.concat_ws(",", F.col("id").cast("string"), "name").alias("value")
        ).unionByName(
            edges.select(
                *BY, F.concat("stamp", F.lit("-edges.csv")).alias("file"),
                F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"),
            )
        )
        lines.repartition(*BY, "file").write.partitionBy(*BY, "file").text(f"{root}/files")
        counts = [rows.groupBy(*BY).agg(F.count(F.lit(1)).alias(name)) for name, rows in (("nodes", nodes), ("edges", edges))]
        new = asked.join(checks, BY).join(counts[0], BY, "left").join(counts[1], BY, "left").select(
            *BY, "fingerprint", "status", "stamp", F.lit(run).alias("run"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("nodes", "edges")]
        )
        kept = before.join(asked.where("known"), BY, "left_semi")
        kept.unionByName(new).write.parquet(f"{root}/manifest")
        state = {"run": run, "moving": True, "before": state["run"]}
        fs.write_json(self.spark, f"{self.out}/_state.json", state)
        self._move(state)
        return self._report(before, self.manifest(run), asked)

    def _each(self, rows: DataFrame, act: Callable) -> None:
        """``act`` on every row, several at a time."""
        with ThreadPoolExecutor(MOVES) as pool:
            for some in batched(rows.toLocalIterator(), ROWS_AT_ONCE):
                list(pool.map(act, some))

    def _move(self, state: dict) -> None:
        """Put the files of a run in place, and take away those that its exports no longer have."""
        run, spark = state["run"], self.spark
        now = self.manifest(run)

        def place(r) -> None:
            fs.mkdirs(spark, f"{self.out}/{r.export_id}")
            for kind, lines in (("nodes", r.nodes), ("edges", r.edges)):
                name = f"{r.stamp}-{kind}.csv"
                final = f"{self.out}/{r.export_id}/{name}"
                part_dir = f"{self.out}/_runs/{run}/files/export_id={r.export_id}/file={name}"
                parts = [p for p in fs.list_names(spark, part_dir) if p.startswith("part-")]
                if parts:
                    fs.replace(spark, f"{part_dir}/{parts[0]}", final)
                elif not lines:
                    fs.touch(spark, final)
                self._made.add((r.export_id, name))

        self._each(now.where((F.col("run") == run) & (F.col("status") == "ok")), place)

        def remove(r) -> None:
            for name in (f"{r.stamp}-nodes.csv", f"{r.stamp}-edges.csv"):
                if (r.export_id, name) in self._made:
                    fs.delete(spark, f"{self.out}/{r.export_id}/{name}")
                    self._made.discard((r.export_id, name))
                else:
                    log.warning("%s/%s/%s is no longer a result", self.out, r.export_id, name)

        if state["before"]:
            before = self.manifest(state["before"]).where("status = 'ok'")
            self._each(before.join(now.where("status = 'ok'"), [*BY, "stamp"], "left_anti"), remove)
        fs.write_json(spark, f"{self.out}/_state.json", {**state, "moving": False})

    def _report(self, before: DataFrame, now: DataFrame, asked: DataFrame) -> DataFrame:
        redone = asked.where("NOT known").select(*BY)
        ids = [
            self._results("vertices", VERTICES, m.join(redone, BY, "left_semi")).select(*BY, "id", F.lit(True).alias(name))
            for m, name in ((before, "old"), (now, "new"))
        ]
        moved = ids[0].join(ids[1], [*BY, "id"], "full").groupBy(*BY).agg(
            F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed")
        )
        return asked.join(now.select(*BY, "status"), BY).join(moved, BY, "left").select(
            *BY,
            F.when(F.col("known"), "kept").otherwise("redone").alias("action"),
            "status",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed")],
        )


def saved_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> SavedExports:
    """The results saved in ``out_dir``, or in a default folder that each input folder has of its own."""
    key = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return SavedExports(spark, out_dir or f"{fs.checkpoint_root(spark)}/graphpeel-output/exports/{key}")


def export_core_vertices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per good export: labelled vertices of the largest connected component of its k-core.

    Each good export's result is also saved as its two headerless files.  A rerun
    computes only exports whose request or lines have changed.  Failed exports write nothing.
    """
    saved = saved_exports(spark, folder, out_dir)
    saved.update(*load_queue(spark, folder))
    return saved.vertices()


def export_core_edges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per good export: canonical edges of the largest connected component of its k-core,
    saved with the vertices as in :func:`export_core_vertices`."""
    saved = saved_exports(spark, folder, out_dir)
    saved.update(*load_queue(spark, folder))
    return saved.edges()


def save_graph(spark: SparkSession, folder: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Save each good export's result as ``<out>/<export_id>/<stamp>-nodes.csv``
    and ``<stamp>-edges.csv`` (headerless, one file each) and list the lines
    written: ``(export_id, file, line)``.

    Same-named files are replaced.  With ``resume``, exports that have not changed
    since the last run are left as they are.
    """
    saved = saved_exports(spark, folder, out_dir)
    saved.update(*load_queue(spark, folder), redo=not resume)
    return saved.lines()
