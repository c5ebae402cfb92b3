"""Writers: clean-trip CSV, the audit document and versioned table sets.

Tables are published as a *set*: every table of one run is written below its
own run folder, and only after all of them are complete is a one-row commit
record appended under ``_commits``.  Readers resolve the latest committed run,
so a run that stops part way is never visible, and a rerun publishes a new,
complete set with the same rows.

Nothing here deletes earlier runs.  Every run also leaves a start record, so
``expired_runs`` can name those that no reader needs any more, replaced and
abandoned ones, for whoever manages the storage to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMMITS, STARTS = "_commits", "_starts"


# Text values keep their padding: the CSV writer and reader trim it by default.
# A quote inside a text is doubled, so a backslash is an ordinary character.
_CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}
# Read as NULL besides a missing value; no text holds it, so "" stays an empty string.
_NO_TEXT = "\x00null"
# A text with line breaks keeps Spark from splitting its file, so files stay small enough for one task.
CSV_FILE_ROWS = 1_000_000


def write_clean_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Clean trips as CSV with a header, no index column, times without fractions.

    NULL is written as nothing and an empty string as ``""``; texts may hold line
    breaks.  A file has at most ``file_rows`` rows.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read clean-trip CSV back with the schema it was written from, unchanged."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True, nullValue=_NO_TEXT).csv(path)


def write_audit_json(document: DataFrame, path: str) -> None:
    """The one-row audit document as a JSON text file."""
    document.select("document").coalesce(1).write.mode("overwrite").text(path)


def new_run_id(now: datetime | None = None) -> str:
    stamp = (now or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableSet:
    """A folder of tables published together, one committed run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Rows of each table that this object has written, by run and name.
        self.row_counts: dict[tuple[str, str], int] = {}

    def run_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def begin(self) -> str:
        """The id of a new run, after noting its start."""
        run_id = new_run_id()
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(run_id, started)], "run_id string, started_at timestamp_ntz")
        record.coalesce(1).write.parquet(self.run_path(run_id, STARTS))
        return run_id

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a run and return it read back from storage.

        Reading back cuts the lineage: later tables build on the written rows,
        not on a recomputation of the plan that produced them.  The rows are
        counted while they are written.
        """
        path = self.run_path(run_id, name)
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self.row_counts[run_id, name] = written.get["rows"]
        return self.spark.read.parquet(path)

    def commit(self, run_id: str, names: Iterable[str], refreshed_at: datetime, rejected_rows: int = 0) -> DataFrame:
        """Record the run as complete; until this record exists no reader sees the run."""
        committed_at = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(run_id, refreshed_at, committed_at, name, self.row_counts[run_id, name], rejected_rows) for name in names]
        schema = (
            "run_id string, refreshed_at timestamp, committed_at timestamp_ntz, "
            "table_name string, row_count bigint, rejected_rows bigint"
        )
        record = self.spark.createDataFrame(rows, schema)
        path = self.run_path(run_id, COMMITS)
        record.coalesce(1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def rejected_rows(self, run_id: str) -> int:
        """Trips that a committed run could not load."""
        return self.spark.read.parquet(self.run_path(run_id, COMMITS)).agg(F.max("rejected_rows")).first()[0]

    def _records(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed_runs(self, most: int) -> list[str]:
        """Ids of the ``most`` runs committed last, the latest first."""
        commits = self._records(COMMITS)
        if commits is None:
            return []
        runs = commits.groupBy("run_id").agg(F.max("committed_at").alias("at"))
        return [r["run_id"] for r in runs.orderBy(F.desc("at"), F.desc("run_id")).limit(most).collect()]

    def latest_run(self) -> str | None:
        """Id of the most recently committed run."""
        return next(iter(self.committed_runs(1)), None)

    def expired_runs(self, kept: int = 2) -> DataFrame:
        """run_id and state of the runs that can be removed.

        ``replaced`` runs were committed before the last ``kept`` ones; ``abandoned``
        runs began before the latest committed one began and never ended.
        """
        starts, commits = self._records(STARTS), self._records(COMMITS)
        latest = self.committed_runs(kept)
        if starts is None or commits is None:
            return self.spark.createDataFrame([], "run_id string, state string")
        runs = starts.select("run_id", "started_at").join(commits.select("run_id", "committed_at").distinct(), "run_id", "left")
        since = runs.where(F.col("run_id") == latest[0]).select("started_at").scalar()
        state = F.when(F.col("committed_at").isNotNull(), "replaced").when(F.col("started_at") < since, "abandoned")
        return runs.where(~F.col("run_id").isin(latest)).select("run_id", state.alias("state")).where("state is not null")

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(self.run_path(run_id, name))
