"""The whole event study as one restartable run that writes every intermediate table.

Each stage reads the Parquet table written by the stage before it, so the run
never holds a long lineage, a lost executor costs at most the current stage,
and later stages profit from Parquet pruning (the market index rows, for
example, are read with a pushed-down filter).

Every attempt at a stage writes to a new folder ``<out_dir>/<stage>/attempt=<id>``
and nothing is overwritten or deleted. An attempt folder that holds Spark's
``_SUCCESS`` marker is complete; a restarted run reads the completed attempt,
skips the stage and resumes after the last completed table. Folders of
attempts that failed part way are left in place and never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketshock import __version__
from marketshock.plans import events as ev
from marketshock.plans import prices as pr
from marketshock.plans import sales as sa
from marketshock.plans import study as st
from marketshock.session import checkpoint_root
from marketshock.sources.tables import StudyTables, table_path

#: Tables the run writes, in the order it writes them.
STAGES = ("price_panel", "price_panel_skipped_lines", "return_panel", "abnormal_return_panel",
          "event_ingest", "unparsed_event_dates", "labeled_events", "aligned_events", "events_with_car",
          "clean_sales")

RESULT_COLUMNS = ["event_id", "trading_date", "CAR_m1_p1", "CAR_m5_p5", "CAR_0_1", "CAR_0_3",
                  "CAR_0_5", "impact_label"]

_INPUTS = ("quotes", "quote_lines", "listings", "game_events", "title_sales")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds the ``_SUCCESS`` marker of a finished write."""
    fs, p = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Short hash of the library version and the input files' paths, sizes and times.

    A run folder named by it is reused only for the same code version and
    unchanged inputs.
    """
    h = hashlib.sha1(f"{__version__}|{data_dir}".encode())
    for name in _INPUTS:
        fs, p = _fs_path(spark, table_path(data_dir, name))
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        files = []
        while it.hasNext():
            st_ = it.next()
            files.append(f"{st_.getPath().toString()}:{st_.getLen()}:{st_.getModificationTime()}")
        for f in sorted(files):
            h.update(f.encode())
    return h.hexdigest()[:16]


def default_run_dir(spark: SparkSession, data_dir: str) -> str:
    """Run folder under the shared checkpoint folder, stable for unchanged inputs."""
    return f"{checkpoint_root(spark)}/event_study/{input_fingerprint(spark, data_dir)}"


def work_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for exports and streams of a data folder, the same whatever files it holds."""
    name = hashlib.sha1(f"{__version__}|{data_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/event_study/{name}"


class StudyRun:
    """Writes the study's tables under ``out_dir``, skipping tables already complete."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 stop_after: str | None = None):
        self.spark = spark
        self.tables = StudyTables(spark, data_dir)
        self.out_dir = (out_dir or default_run_dir(spark, data_dir)).rstrip("/")
        self.stop_after = stop_after
        self.attempt = f"attempt={uuid.uuid4().hex[:16]}"
        self.written: list[str] = []
        self.skipped: list[str] = []

    def path(self, name: str) -> str:
        """Folder holding the attempts at stage ``name``."""
        return f"{self.out_dir}/{name}"

    def completed(self, name: str) -> str | None:
        """Folder of a completed attempt at stage ``name``, or None."""
        fs, p = _fs_path(self.spark, self.path(name))
        if not fs.exists(p):
            return None
        attempts = sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())
        done = [a for a in attempts if is_complete(self.spark, a)]
        return done[0] if done else None

    def table(self, name: str) -> DataFrame:
        """The written table of a completed stage."""
        path = self.completed(name)
        if path is None:
            raise FileNotFoundError(f"stage {name} has no completed table under {self.out_dir}")
        return self.spark.read.parquet(path)

    def stage(self, name: str, build) -> DataFrame:
        path = self.completed(name)
        if path is not None:
            self.skipped.append(name)
        else:
            path = f"{self.path(name)}/{self.attempt}"
            build().write.mode("errorifexists").parquet(path)
            self.written.append(name)
        if self.stop_after == name:
            raise StopAfterStage(name)
        return self.spark.read.parquet(path)

    def run(self) -> DataFrame:
        t = self.tables
        lines = t.quote_lines
        panel = self.stage("price_panel", lambda: pr.price_panel(t.quotes, lines, t.listings))
        self.stage("price_panel_skipped_lines", lambda: pr.price_panel_skipped_lines(lines))
        returns = self.stage("return_panel", lambda: pr.return_panel(panel))
        ar = self.stage("abnormal_return_panel", lambda: st.abnormal_return_panel(returns))
        events = self.stage("event_ingest", lambda: ev.ingest_events(t.game_events, t.listings))
        self.stage("unparsed_event_dates",
                   lambda: ev.unparsed_event_dates(t.game_events, t.listings))
        labeled = self.stage("labeled_events", lambda: st.labeled_events(events, ar))
        # The narrower tables hold columns of the labeled events: one join serves all three.
        self.stage("aligned_events", lambda: labeled.select(*st.ALIGNED_COLUMNS))
        self.stage("events_with_car", lambda: labeled.select(*st.CAR_COLUMNS))
        self.stage("clean_sales", lambda: sa.clean_sales(t.title_sales, t.listings))
        return labeled.select(*RESULT_COLUMNS)


class StopAfterStage(Exception):
    """Raised to stop a run after a named stage (used to exercise restarts)."""


def run_event_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run (or resume) the study and return the labeled events' key results."""
    return StudyRun(spark, data_dir, out_dir).run()
