"""A results table that jobs replace and micro-batches update in place, exactly once.

Spark's built-in file sinks only append.  A running aggregate (update
output mode) instead needs an upsert keyed by the aggregate's key, and it
must stay correct when a micro-batch is replayed after a failure; a batch
job must replace its table without readers ever seeing half a run.

Every write produces a complete new *version* of the table, named by the
caller (a micro-batch id, or a run number).  Its rows go to a fresh attempt
folder, ``data/v=<version>/a=<attempt>``, and only then is a commit marker
``commits/v=<version>/a=<attempt>`` written.  Readers take the committed
attempt of the highest committed version.  A replayed micro-batch whose
version is already committed is skipped; one that was interrupted before its
commit writes a new attempt, and the abandoned attempt is never read.
Nothing is overwritten or deleted; superseded versions remain as the
table's history, for the operator to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys or []

    def _commits(self) -> dict[int, str]:
        """Committed version -> its attempt (the first committed attempt wins)."""
        try:
            rows = (self.spark.read.parquet(f"{self.path}/commits")
                    .select(F.col("v").cast("bigint").alias("v"), F.col("a").cast("string").alias("a"),
                            "committed_at")
                    .collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        chosen: dict[int, tuple] = {}
        for r in rows:
            key = (r["committed_at"], r["a"])
            if r["v"] not in chosen or key < chosen[r["v"]]:
                chosen[r["v"]] = key
        return {v: k[1] for v, k in chosen.items()}

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._commits() if before is None or v < before]
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: the latest committed one), or None."""
        commits = self._commits()
        v = max(commits) if version is None and commits else version
        if v is None or v not in commits:
            return None
        return self.spark.read.parquet(f"{self.path}/data/v={v}/a={commits[v]}")

    def _commit(self, df: DataFrame, version: int, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> None:
        if version in self._commits():
            return
        attempt = uuid.uuid4().hex
        writer = df.write.options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/data/v={version}/a={attempt}")
        marker = self.spark.createDataFrame([(version,)], "version bigint").select(
            "version", F.current_timestamp().alias("committed_at"))
        marker.write.parquet(f"{self.path}/commits/v={version}/a={attempt}")

    def replace(self, df: DataFrame, version: int, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> None:
        """Make ``df`` the whole table as of ``version``."""
        self._commit(df, version, partition_by, options)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Rows of ``updates`` replace rows with the same key; other rows stay.

        Keys match null-safely, so a null key is one row like any other.
        """
        if version in self._commits():
            return
        previous = self.read(self.latest_version(before=version))
        if previous is None:
            merged = updates
        else:
            cond = None
            for k in self.keys:
                c = previous[k].eqNullSafe(updates[k])
                cond = c if cond is None else cond & c
            kept = previous.join(updates.select(*self.keys), cond, "left_anti")
            merged = kept.unionByName(updates.select(*previous.columns))
        self._commit(merged, version)

    def merge(self, incoming: DataFrame, version: int, compare: list[str]) -> dict[str, int]:
        """Upsert and report how many keys were inserted and how many changed."""
        previous = self.read(self.latest_version(before=version))
        if previous is None:
            inserted = incoming.count()
            self._commit(incoming, version)
            return {"inserted": inserted, "updated": 0}
        old = previous.select(*self.keys, *[F.col(c).alias(f"_old_{c}") for c in compare],
                              F.lit(True).alias("_present"))
        joined = incoming.join(old, self.keys, "left")
        is_new = F.col("_present").isNull()
        differs = None
        for c in compare:
            d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
            differs = d if differs is None else differs | d
        stats = joined.agg(F.count_if(is_new).alias("inserted"),
                           F.count_if(~is_new & differs).alias("updated")).collect()[0]
        changes = joined.filter(is_new | differs).select(*incoming.columns)
        self.upsert(changes, version)
        return {"inserted": int(stats["inserted"]), "updated": int(stats["updated"])}
