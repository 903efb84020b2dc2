"""Takes a faulty file, or a borrower who asks for it, out of every layer, as if they had never been loaded.

Bronze and the payments are stored in parts, one for each load. A removal first notes what must go. It then rewrites only
the parts that hold such rows, rebuilds Silver and Gold from what is left, and logs itself. Readers see the parts
change by one small write and the built tables by another. If the current build was made from the stored rows, only loans that lose
the record that counts are cleaned anew. The note stays: later loads pass by it, so that nothing comes back,
and `resume` completes a removal that was stopped.

Borrowers are noted and logged as hashes with a `secret` that is kept elsewhere, never by their ids.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import audit, silver
from loanlens.plans.expiry import BuildKeeper
from loanlens.plans.layers import utc_now
from loanlens.plans.publish import current_build, published_tables, stored_tables
from loanlens.session import path_exists

BRONZE, PAYMENTS, WITHDRAWN, SILVER = "loans_raw", "loan_payments", "withdrawn_loans", "int_loans_cleaned"
FEW = 1_000_000  # keys that every task may hold
LAYERS = {"INT_LOANS_CLEANED": "SILVER", "STG_LOANS": "SILVER", "STG_LOANS_REJECTED": "SILVER", "FCT_LOANS": "GOLD"}


def _state() -> Column:
    return F.when(F.col("is_dq_passed"), "accepted").otherwise("rejected")


def _counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(layer, table_name, rows)"""
    return reduce(DataFrame.unionByName, [df.agg(F.count("*").alias("rows")).select(
        F.lit(LAYERS.get(name, "BRONZE")).alias("layer"), F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])


def _sent(keys: DataFrame) -> DataFrame | None:
    """`keys`, None without any; up to FEW are sent to all tasks, so that wide rows needn't be shuffled to meet them."""
    count = keys.limit(FEW + 1).count()
    return (F.broadcast(keys) if count <= FEW else keys) if count else None


@dataclass
class LoanStore:
    """Bronze rows, payments, their builds and the audit ledger under `root`. Loads and removals run one at a time."""

    spark: SparkSession
    root: str
    secret: str = ""
    made: set[str] = field(default_factory=set)  # folders of the parts that this object wrote

    def __post_init__(self):
        self.keeper = BuildKeeper(self.spark, f"{self.root}/builds")

    # Small logs, each entry written at once.

    def _log(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _note(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    _PARTS = "number bigint, parts map<string, array<string>>"
    _REMOVALS = "removal string, source_file string, event string"
    _BUILT = "run_dir string, parts array<string>"

    def _parts(self) -> tuple[int, dict[str, list[str]]]:
        newest = self._log("parts", self._PARTS).agg(F.max_by(F.struct("number", "parts"), "number")).first()[0]
        return (newest.number, newest.parts) if newest else (0, {})

    # Rows

    def rows(self, table: str) -> DataFrame:
        """The stored rows of a table to which rows were added before."""
        return self._stored(table).drop("part")

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("part").isin(self._parts()[1][table]))

    def _write(self, table: str, rows: DataFrame) -> str:
        part = f"load-{uuid.uuid4().hex}"
        self.made.add(f"{self.root}/{table}/part={part}")
        rows.write.parquet(f"{self.root}/{table}/part={part}")
        return part

    def add(self, table: str, rows: DataFrame) -> None:
        """Stores newly loaded rows, except those of withdrawn files and erased borrowers."""
        part = self._write(table, self._marked(table, rows).where(~F.col("_gone")).drop("_gone"))
        number, parts = self._parts()
        self._note("parts", [(number + 1, {**parts, table: [*parts.get(table, []), part]})], self._PARTS)

    def withdrawn_files(self) -> DataFrame:
        """(path) of the files taken out; give them to an ingest run as seen."""
        return self._log("removals", self._REMOVALS).where("source_file is not null").select(F.col("source_file").alias("path")).distinct()

    def _hash(self, kind: str, key: str) -> Column:
        return F.sha2(F.concat(F.lit(f"{self.secret}/{kind}/"), key), 256)

    def _erased(self, kind: str, flag: str) -> DataFrame:
        keys = self._log("erased", "kind string, key string")
        return keys.where(F.col("kind") == kind).select(F.col("key").alias(f"{flag}_key")).distinct().withColumn(flag, F.lit(True))

    def _marked(self, table: str, rows: DataFrame) -> DataFrame:
        """`rows` and whether each is `_gone`: it belongs to a withdrawn file, an erased borrower or one of their loans."""
        columns, loan = rows.columns, "id" if table == BRONZE else "loan_id"
        marks = {"_loan": (self._erased("loan", "_loan"), self._hash("loan", loan))}
        if table in (BRONZE, SILVER):
            marks["_member"] = (self._erased("member", "_member"), self._hash("member", "member_id"))
            marks["_file"] = (self.withdrawn_files().select(F.col("path").alias("_file_key"), F.lit(True).alias("_file")), F.col("_source_file"))
        found = []
        for flag, (keys, key) in marks.items():
            if (keys := _sent(keys)) is not None:
                rows = rows.join(keys, key == F.col(f"{flag}_key"), "left")
                found.append(flag)
        return rows.select(*columns, F.coalesce(*found, F.lit(False)).alias("_gone"))

    # Builds

    def build(self, as_of: dt.date = rules.DEFAULT_AS_OF) -> None:
        """Builds Silver and Gold from the stored rows and publishes them."""
        self._publish(as_of)

    def _publish(self, as_of: dt.date, *cleaned: DataFrame) -> None:
        built = self.keeper.publish(self.rows(BRONZE), as_of, *cleaned)
        self._note("built", [(built.run_dir, self._parts()[1][BRONZE])], self._BUILT)

    def _built_silver(self) -> DataFrame | None:
        """Silver of the current build, if that was made from the rows as they are stored now."""
        built = self._log("built", self._BUILT)
        if built.isEmpty():
            return None
        run_dir = current_build(self.spark, self.keeper.root)
        made_from = built.where(F.col("run_dir") == run_dir).first()
        same = made_from is not None and set(made_from.parts) == set(self._parts()[1][BRONZE])
        return stored_tables(self.spark, run_dir)[SILVER] if same else None

    def _silver_left(self, before: DataFrame, as_of: dt.date) -> DataFrame:
        """Silver after a removal. A loan whose counting record stays keeps its row; the others fall back to what is left of them."""
        marked = self._marked(SILVER, before)
        left = silver.as_of_day(marked.where(~F.col("_gone")).drop("_gone"), as_of)
        lost = _sent(marked.where("_gone").select("loan_id"))
        if lost is None:
            return left
        return left.unionByName(silver.clean_loans(self.rows(BRONZE).join(lost, F.col("id") == F.col("loan_id"), "left_semi"), as_of))

    # Removals

    def _begin(self, removal: str, source_file: str | None) -> None:
        self._note("removals", [(removal, source_file, "begun")], self._REMOVALS)

    def _complete(self, removal: str, as_of: dt.date) -> None:
        """Rewrites what holds marked rows, rebuilds the layers, logs the removal and notes its end."""
        started, found = utc_now(), self._log("removals", self._REMOVALS).where(F.col("removal") == removal).first()
        before, (number, parts) = self._built_silver(), self._parts()
        for table in parts:
            marked = self._marked(table, self._stored(table))
            hit = {r.part for r in marked.where("_gone").select("part").distinct().collect()}
            if hit:
                left = marked.where(F.col("part").isin(list(hit)) & ~F.col("_gone")).drop("part", "_gone")
                parts[table] = [p for p in parts[table] if p not in hit] + [self._write(table, left)]
        self._note("parts", [(number + 1, parts)], self._PARTS)
        self._publish(as_of, *([] if before is None else [self._silver_left(before, as_of)]))
        counts = self.spark.read.parquet(f"{self.root}/removed/{removal}/counts")
        what = "WITHDRAWN" if found.source_file else "ERASED"
        ended = utc_now()
        ledger = counts.where(F.col("layer") == "BRONZE").select(
            audit.audit_id(F.lit(removal), F.col("layer"), F.col("table_name")).alias("audit_id"), "layer", "table_name",
            F.lit(found.source_file).alias("source_file"), F.lit(0).cast("bigint").alias("rows_loaded"), F.col("rows").alias("rows_rejected"),
            F.lit(what).alias("status"), silver.timestamp_literal(started).alias("started_at"), silver.timestamp_literal(ended).alias("completed_at"),
            F.lit((ended - started).total_seconds()).alias("duration_seconds"))
        path = f"{self.keeper.root}/audit/pipeline_audit_log"
        ledger.join(self.spark.read.parquet(path).select("audit_id"), "audit_id", "left_anti").write.mode("append").parquet(path)
        self._note("removals", [(removal, found.source_file, "ended")], self._REMOVALS)

    def resume(self, as_of: dt.date = rules.DEFAULT_AS_OF) -> list[str]:
        """Completes the removals that were stopped; returns them."""
        events = self._log("removals", self._REMOVALS).groupBy("removal").agg(F.count_if(F.col("event") == "ended").alias("ended"))
        stopped = [r.removal for r in events.where("ended = 0").collect()]
        for removal in stopped:
            self._complete(removal, as_of)
        return stopped

    def withdraw_file(self, source_file: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
        """Takes one landing file out; returns what that changed for each loan in it.

        (loan_id, rows_removed, state_before, state_after, counts_from): a loan falls back to its latest other record,
        found in the file `counts_from`, and may so become accepted, rejected or absent.
        """
        removal, bronze = uuid.uuid4().hex, self.rows(BRONZE)
        rows = bronze.where(F.col("_source_file") == source_file)
        loans = rows.where("id is not null").groupBy(F.col("id").alias("loan_id")).agg(F.count("*").alias("rows_removed"))
        sent = _sent(loans.select("loan_id"))
        judged = silver.clean_loans(bronze.limit(0) if sent is None else bronze.join(sent, F.col("id") == F.col("loan_id"), "left_semi"), as_of)
        self.add(WITHDRAWN, loans.join(judged.select("loan_id", _state().alias("state_before")), "loan_id").withColumn("removal", F.lit(removal)))
        _counts({"LOANS_RAW": rows}).write.parquet(f"{self.root}/removed/{removal}/counts")
        self._begin(removal, source_file)
        self._complete(removal, as_of)
        after = published_tables(self.spark, self.keeper.root)["int_loans_cleaned"].select(
            "loan_id", _state().alias("state_after"), F.col("_source_file").alias("counts_from"))
        return self.rows(WITHDRAWN).where(F.col("removal") == removal).join(after, "loan_id", "left").select(
            "loan_id", "rows_removed", "state_before", F.coalesce("state_after", F.lit("absent")).alias("state_after"), "counts_from")

    def _old_parts(self) -> list[str]:
        """Folders of parts that no table consists of any more, half-written ones included."""
        found = []
        for table, parts in self._parts()[1].items():
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
            names = [f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
            found += [f"{self.root}/{table}/{n}" for n in names if n.startswith("part=") and n.removeprefix("part=") not in parts]
        return found

    def leftovers(self) -> list[str]:
        """Folders of superseded parts and builds that are still there, whoever wrote them."""
        return self._old_parts() + self.keeper.expired_builds()

    def layer_counts(self) -> DataFrame:
        """(layer, table_name, rows) of the stored tables and the current build."""
        built = published_tables(self.spark, self.keeper.root)
        return _counts({t.upper(): self.rows(t) for t in (BRONZE, PAYMENTS)} | {t: built[t.lower()] for t in LAYERS})

    def erase_borrowers(self, members: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
        """Erases all data of the borrowers in `members` (member_id); returns (layer, table_name, rows_before, rows_erased, rows_left).

        All rows of a loan go if one of them names such a borrower, and so do its payments. Needs a published build.
        Superseded parts and builds are deleted if this object wrote them; `leftovers` names the others, which whoever owns them must delete.
        """
        removal = uuid.uuid4().hex
        member = members.where("member_id is not null").select(self._hash("member", "member_id").alias("key")).distinct()
        loans = (self.rows(BRONZE).join(members.select("member_id"), "member_id", "left_semi").where("id is not null")
                 .select(self._hash("loan", "id").alias("key")).distinct())
        self.layer_counts().write.parquet(f"{self.root}/removed/{removal}/before")
        noted = member.select(F.lit("member").alias("kind"), "key").unionByName(loans.select(F.lit("loan").alias("kind"), "key"))
        noted.write.mode("append").parquet(f"{self.root}/erased")
        gone = {t.upper(): self._marked(t, self.rows(t)).where("_gone") for t in (BRONZE, PAYMENTS)}
        _counts(gone).write.parquet(f"{self.root}/removed/{removal}/counts")
        self._begin(removal, None)
        self._complete(removal, as_of)
        for table in self._parts()[1]:
            if not self._marked(table, self.rows(table)).where("_gone").isEmpty():
                raise RuntimeError(f"{table} still holds rows of erased borrowers")
        self.keeper.expire()
        for folder in self._old_parts():
            if folder in self.made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        before = self.spark.read.parquet(f"{self.root}/removed/{removal}/before").withColumnRenamed("rows", "rows_before")
        after = self.layer_counts().withColumnRenamed("rows", "rows_left")
        return before.join(after, ["layer", "table_name"]).select(
            "layer", "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
