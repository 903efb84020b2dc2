"""Removes old builds without taking their files from a running reader.

A reader holds a lease on the build that it reads. A clean-up first marks the builds that it means to remove and
then looks for leases; a reader first writes its lease and then looks for marks. Whichever comes second sees the
other, so no build goes while it is read. The current build, and any that is still being written, stay.

Only builds that the same `BuildKeeper` made are removed, those of a stopped or failed run included. `expired_builds`
names all others that nobody needs, for whoever owns them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.plans import publish
from loanlens.session import path_exists


@dataclass
class Reader:
    """The tables of one build, which stay until `close` is called."""

    keeper: BuildKeeper
    lease: str
    run_dir: str

    @property
    def tables(self) -> dict[str, DataFrame]:
        return publish.stored_tables(self.keeper.spark, self.run_dir)

    def close(self) -> None:
        self.keeper.note("closed", self.lease, self.run_dir)

    def __enter__(self) -> Reader:
        return self

    def __exit__(self, *_) -> None:
        self.close()


@dataclass
class BuildKeeper:
    """Publishes builds under `root`, hands them to readers and removes those it made once nobody needs them."""

    spark: SparkSession
    root: str
    made: dict[str, bool] = field(default_factory=dict)  # by folder: whether it is still being written

    def publish(self, bronze: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF, cleaned: DataFrame | None = None) -> publish.PublishedBuild:
        """As `publish_layers`, in a folder that this keeper may remove later."""
        run_id = publish.new_run_id()
        folder = publish.run_folder(self.root, run_id)
        self.made[folder] = True
        try:
            return publish.publish_layers(self.spark, bronze, self.root, as_of, run_id=run_id, **({} if cleaned is None else {"cleaned": cleaned}))
        finally:
            self.made[folder] = False

    def note(self, event: str, lease: str, run_dir: str) -> None:
        row = self.spark.createDataFrame([(event, lease, run_dir)], "event string, lease string, run_dir string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/leases")

    def _events(self) -> DataFrame:
        path, schema = f"{self.root}/leases", "event string, lease string, run_dir string"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def open(self) -> Reader:
        """The current build, held until the reader closes it."""
        while True:
            reader = Reader(self, uuid.uuid4().hex, publish.current_build(self.spark, self.root))
            self.note("opened", reader.lease, reader.run_dir)
            marked = self._events().where((F.col("event") == "marked") & (F.col("run_dir") == reader.run_dir))
            if marked.isEmpty():
                return reader
            reader.close()  # a newer build has replaced it in the meantime

    def _free(self, folders: list[str]) -> list[str]:
        """Those of the folders that no reader holds."""
        held = self._events().groupBy("lease", "run_dir").agg(F.count_if(F.col("event") == "closed").alias("closed"),
                                                              F.count_if(F.col("event") == "opened").alias("opened"))
        held = {r.run_dir for r in held.where("opened > 0 and closed = 0").select("run_dir").distinct().collect()}
        return [f for f in folders if f not in held]

    def expired_builds(self) -> list[str]:
        """Folders of published builds that are neither current nor being read, whoever made them."""
        current = publish.current_build(self.spark, self.root)
        return self._free([f for f in publish.published_builds(self.spark, self.root) if f != current and path_exists(self.spark, f)])

    def expire(self) -> list[str]:
        """Removes this keeper's builds that nobody needs any more; returns their folders."""
        current = publish.current_build(self.spark, self.root)
        old = self._free([f for f, busy in self.made.items() if not busy and f != current])
        for folder in old:
            self.note("marked", "", folder)
        removed = self._free(old)
        for folder in removed:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self.made[folder]
        return removed
