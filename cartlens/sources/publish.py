"""Publishing datasets whole or not at all.

A job run writes each dataset into a folder of its own
(``<root>/<dataset>/run-<run_id>``), which no reader looks at yet. When every
dataset of the run is written and every gate has passed, one small append to
``<root>/_commits`` names the run's folders; each run commits a single file in
a folder of its own there, written by Spark's output committer, so either all of the run's datasets
become current or none do. Readers resolve a dataset through the newest
commit that names it. A dataset can also take in folders that earlier runs
committed, so what has not changed is not written again.

Consequences:

* a run that crashes or fails a gate, at any point, leaves the previously
  published datasets current; its own half-written folders are never read;
* a rerun writes to new folders, so nothing of a stopped run is read twice;
* nothing is overwritten in place, and nothing is deleted except folders this
  process wrote in the same run and then abandoned. Old runs' folders stay
  until a retention job removes them; it must spare those that a current
  dataset has among its `parts`.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.session import checkpoint_root, output_root

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)

# CSV exports: header row, the shop's plain timestamp layout, and text kept
# exactly (Spark trims surrounding white space by default).
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def new_run_id() -> str:
    """Sortable, unique run id: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass
class Written:
    dataset: str
    path: str
    fmt: str
    schema_json: str
    metrics: dict = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)


class Publication:
    """The datasets one run writes, made current together by `commit()`."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()
        self.written: dict[str, Written] = {}
        self.staged: list[str] = []
        self.attempted: list[str] = []
        self.committed = False

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/run-{self.run_id}"

    def write(
        self,
        dataset: str,
        df: DataFrame,
        fmt: str = "parquet",
        metrics: dict[str, Column] | None = None,
        options: dict[str, str] | None = None,
        parts: list[str] | None = None,
    ) -> Written:
        """Write `df` as `dataset` of this run; returns the metrics observed while writing.

        The row count is always observed (`rows`); extra aggregate
        expressions in `metrics` are computed in the same pass as the write.
        `parts` are folders with more rows of the dataset, in the same format
        and with the same columns; they are not counted.
        """
        exprs = {"rows": F.count(F.lit(1)), **(metrics or {})}
        obs = Observation(f"{dataset}-{self.run_id}")
        observed = df.observe(obs, *[e.alias(k) for k, e in exprs.items()])
        path = self.path(dataset)
        opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
        opts.update(options or {})
        # Recorded before writing, so a failed write's folder is removed too.
        self.attempted.append(path)
        observed.write.mode("errorifexists").format(fmt).options(**opts).save(path)
        result = Written(dataset, path, fmt, df.schema.json(), dict(obs.get), list(parts or []))
        self.written[dataset] = result
        return result

    def publish_also_as(self, name: str, dataset: str) -> None:
        """Let `name` stand for what this run has written as `dataset`, too."""
        self.written[name] = replace(self.written[dataset], dataset=name)

    def stage(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Write an intermediate table for this run only and read it back.

        Cuts the lineage where several outputs share an expensive input:
        the input is computed once, and every later job reads compact
        Parquet. Staged tables live under the session's checkpoint folder,
        are never published, and are removed when the run commits or is
        abandoned. Rows with other values in the columns `by` go to other
        files, so a filter on these columns reads only what it needs.
        """
        path = f"{checkpoint_root(self.spark)}/cartlens-staging/run-{self.run_id}/{name}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        self.staged.append(path)
        return self.spark.read.parquet(path)

    def read(self, dataset: str) -> DataFrame:
        """Read back a dataset this run has written (committed or not)."""
        w = self.written[dataset]
        return _read(self.spark, [w.path, *w.parts], w.fmt, w.schema_json)

    def commit(self) -> None:
        """Make every dataset written by this run current, in one step."""
        if not self.written:
            return
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(self.run_id, w.dataset, w.path, w.fmt, w.schema_json, now, w.parts) for w in self.written.values()]
        # From here on readers may see the commit, even if writing it reports an
        # error, so the run's folders must stay.
        self.committed = True
        (
            self.spark.createDataFrame(rows, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/{COMMIT_LOG}/run-{self.run_id}")
        )
        self._drop_staged()

    def _drop_staged(self) -> None:
        for path in self.staged:
            _delete_own_folder(self.spark, path)
        self.staged.clear()

    def abandon(self) -> None:
        """Remove the folders this run wrote, if it did not commit them."""
        self._drop_staged()
        if self.committed:
            return
        for path in self.attempted:
            _delete_own_folder(self.spark, path)
        self.attempted.clear()
        self.written.clear()


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Best-effort removal of a folder this run wrote.

    Tidying only: an abandoned folder is never named by a commit, so leaving
    it behind (for example where the session has no JVM gateway) changes no
    result.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
    except Exception as err:
        # The folder stays unreferenced either way.
        logging.getLogger(__name__).warning("could not remove %s: %s", path, err)


def _read(spark: SparkSession, paths: list[str], fmt: str, schema_json: str | None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
        if schema_json:
            reader = reader.schema(T.StructType.fromJson(json.loads(schema_json)))
    return reader.load(paths)


def current_versions(spark: SparkSession, root: str | None = None) -> dict[str, Row]:
    """Newest committed version of every dataset under `root` (one row each)."""
    root = (root or output_root(spark)).rstrip("/")
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{COMMIT_LOG}/run-*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = log.groupBy("dataset").agg(
        F.max_by(
            F.struct("path", "format", "schema_json", "run_id", "parts"),
            F.struct("committed_at", "run_id"),
        ).alias("v")
    )
    return {r.dataset: r.v for r in newest.collect()}


def read_published(spark: SparkSession, dataset: str, root: str | None = None) -> DataFrame:
    """The current version of a published dataset; raises if none was committed."""
    versions = current_versions(spark, root)
    if dataset not in versions:
        raise FileNotFoundError(f"no committed version of dataset {dataset!r}")
    v = versions[dataset]
    return _read(spark, [v.path, *(v.parts or [])], v.format, v.schema_json)
