"""Silver, the loan fact and the vintage mart kept up to date from newly loaded Bronze rows.

Loans are stored in buckets of consecutive loan ids. A refresh cleans the new rows alone, since a loan's Silver row
is that of its latest record, and rewrites only the buckets that hold a loan delivered again or for the first time;
the files of all other buckets stay as they are. The vintage mart is kept as exact sums per issue date: what
the replaced rows had added is taken off, and what the new ones add is put on.

What depends on the day of the build (a loan's age, the rule on issue dates, the verdict) is worked out when
the tables are read, so a new day needs no rewrite. Everything equals a full build row for row.

A refresh writes to folders of its own and becomes visible by one small write at its end. A stopped one
changes nothing for readers, and one that runs again gives the same tables. Refreshes run one at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions import rules
from loanlens.functions.cache import per_jvm
from loanlens.operators import gold, reports, silver, star
from loanlens.session import path_exists

IDS_PER_BUCKET = 1_000_000
OTHER_IDS = -1  # the bucket of ids that aren't whole numbers

CHANGES = ("entered", "left", "status_changed", "defaults_change", "funded_change", "outstanding_change")


def refresh_silver(old_silver: DataFrame, new_loans: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Silver after applying `new_loans`, the stored Silver rows of newly loaded records.

    A stored row of a later load stays. The records of one load must all be old or all be new. Old rows are
    matched by id only, so Spark broadcasts the new loans while they are few and shuffles by id otherwise.
    """
    order = F.struct("_loaded_at", "_source_file")
    stored = (old_silver.select("loan_id", order.alias("_stored"))
              .join(new_loans.select("loan_id"), "loan_id", "left_semi"))
    newer = (new_loans.join(stored, "loan_id", "left")
             .where(F.col("_stored").isNull() | (order >= F.col("_stored"))).drop("_stored"))
    kept = old_silver.join(newer.select("loan_id"), "loan_id", "left_anti")
    return silver.as_of_day(kept, as_of).unionByName(newer)


def _star_rows(cleaned: DataFrame, as_of: dt.date | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """What the vintage mart reads of the reportable loans, and `carry`: those of `as_of`, or of any day."""
    accepted = silver.accepted_on_some_day(cleaned)
    if as_of is not None:
        accepted = accepted.where(F.col("issue_date") <= F.lit(as_of))
    return star.reportable_loans(accepted).select(
        "loan_id", "date_key", "vintage_date_key", "status_name", "is_default", "funded_amnt", "outstanding_principal", "int_rate", *carry)


def vintage_changes(before: DataFrame, after: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """What replacing some loans' Silver rows `before` by those `after` changes in each vintage quarter of the star.

    A loan whose issue date moves to another quarter leaves one and enters the other. Quarters without a
    change have no row.
    """
    sides = (_star_rows(before, as_of).withColumn("side", F.lit(-1))
             .unionByName(_star_rows(after, as_of).withColumn("side", F.lit(1))))
    return _quarter_changes(sides)


def _quarter_changes(sides: DataFrame, *keys: str) -> DataFrame:
    """Changes per `keys` and quarter, from star rows that go (`side` -1) or come (1)."""
    side, money = F.col("side"), "decimal(18,2)"

    def change(c: str) -> Column:
        return F.sum(side * F.coalesce(F.col(c), F.lit(0)))

    loans = sides.groupBy(*keys, "loan_id", "vintage_date_key").agg(
        (F.sum(side) > 0).alias("enters"), (F.sum(side) < 0).alias("leaves"),
        ((F.count("*") == 2) & (F.min("status_name") != F.max("status_name"))).alias("changes"),
        change("is_default").alias("defaults"), change("funded_amnt").cast(money).alias("funded"),
        change("outstanding_principal").cast(money).alias("outstanding"))
    quarters = loans.groupBy(*keys, "vintage_date_key").agg(
        F.count_if("enters").alias("entered"), F.count_if("leaves").alias("left"), F.count_if("changes").alias("status_changed"),
        F.sum("defaults").cast("bigint").alias("defaults_change"), F.sum("funded").cast("decimal(38,2)").alias("funded_change"),
        F.sum("outstanding").cast("decimal(38,2)").alias("outstanding_change"))
    return quarters.where(" or ".join(f"{c} <> 0" for c in CHANGES))


def star_steps(old_silver: DataFrame, new_rows: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The star rows that go (`side` -1) or come (1) with each load of `new_rows` (`loaded_at`), of any day.

    A loan's record of one load stands until its next delivery, so all loads are followed in one pass over each loan's
    deliveries. Deliveries before the stored row change nothing.
    """
    order = F.struct("_loaded_at", "_source_file")
    rows = silver.clean_deliveries(new_rows, as_of).withColumn("_new", F.lit(True)).unionByName(old_silver.withColumn("_new", F.lit(False)))
    loan = Window.partitionBy("loan_id")
    stored = F.max(F.when(~F.col("_new"), order)).over(loan)
    rows = rows.withColumn("_stored", stored).where(F.col("_stored").isNull() | (order >= F.col("_stored")))
    rows = rows.withColumn("_until", F.lead("_loaded_at").over(loan.orderBy("_loaded_at", "_source_file", "_new")))
    known = _star_rows(rows, carry=("_loaded_at", "_until", "_new"))
    step = lambda at, side: F.struct(at.alias("loaded_at"), F.lit(side).alias("side"))
    steps = F.array(step(F.when(F.col("_new"), F.col("_loaded_at")), 1), step(F.col("_until"), -1))
    return known.select("*", F.inline(steps)).where("loaded_at is not null").drop("_loaded_at", "_until", "_new")


@per_jvm
def _fact_schema() -> StructType:
    return gold.fct_loans(SparkSession.active().createDataFrame([], silver.silver_schema())).schema


@dataclass
class LoanTables:
    """The tables under `root`; a new or empty folder holds no loans."""

    spark: SparkSession
    root: str
    ids_per_bucket: int = IDS_PER_BUCKET

    def _versions(self) -> DataFrame | None:
        path = f"{self.root}/versions"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _current(self) -> dict[int, tuple[str, int]]:
        """Per bucket, the version that holds its files and its number of fact rows. Only these pass through Spark's driver."""
        versions = self._versions()
        if versions is None:
            return {}
        newest = versions.groupBy("bucket").agg(F.max_by(F.struct("version", "fact_rows"), "number").alias("v"))
        return {r.bucket: tuple(r.v) for r in newest.collect()}

    def files(self, table: str) -> list[str]:
        """The folders that hold the current rows of 'silver' or 'fact'."""
        return [f"{self.root}/{table}/version={version}/bucket={bucket}" for bucket, (version, rows) in sorted(self._current().items())
                if table == "silver" or rows]

    def _read(self, table: str, folders: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def silver(self, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
        """int_loans_cleaned as of a day."""
        schema = silver.silver_schema()
        return silver.as_of_day(self._read("silver", self.files("silver"), schema), as_of).select(schema.names)

    def fact(self, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
        """fct_loans as of a day."""
        return self._read("fact", self.files("fact"), _fact_schema()).where(F.col("date_key") <= F.lit(as_of))

    def dimensions(self, as_of: dt.date = rules.DEFAULT_AS_OF) -> dict[str, DataFrame]:
        """The eight dimensions of the accepted loans of a day."""
        return gold.build_dimensions(silver.accepted_loans(self.silver(as_of)), as_of)

    def _mart_sums(self) -> DataFrame | None:
        versions = self._versions()
        if versions is None:
            return None
        return self.spark.read.parquet(f"{self.root}/mart/version={versions.agg(F.max_by('version', 'number')).first()[0]}")

    def vintage_mart(self, as_of: dt.date = rules.DEFAULT_AS_OF, load: dt.datetime | None = None) -> DataFrame:
        """mart_vintage_performance as of a day, from the stored sums; as it stood after `load` if that came with the last `apply_loads`."""
        sums = self._mart_sums()
        if load is not None:
            newest = self._versions().agg(F.max_by("version", "number")).first()[0]
            later = self.spark.read.parquet(f"{self.root}/mart_steps/version={newest}").where(F.col("loaded_at") > silver.timestamp_literal(load))
            sums = sums.unionByName(later.select("date_key", *[(-F.col(n)).cast(t).alias(n) for n, t in reports.VINTAGE_SUMS.items()]))
        if sums is None:
            sums = reports.vintage_sums(_star_rows(self.silver(as_of)), "date_key")
        return reports.vintage_mart_of_sums(sums.where(F.col("date_key") <= F.lit(as_of)))

    def refresh(self, new_rows: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF, by_load: bool = False) -> DataFrame:
        """Applies newly loaded Bronze rows; returns what they changed in each vintage (see `vintage_changes`).

        With `by_load`, the mart is also stored as it stood after each load, and the changes are those of each load (`loaded_at`).
        Rows applied before change nothing when they are applied again.
        """
        spark, version = self.spark, uuid.uuid4().hex

        def stored(df: DataFrame, table: str, by_bucket: bool = False) -> DataFrame:
            path = f"{self.root}/{table}/version={version}"
            # Large buckets are written by several tasks, small ones by one.
            writer = df.hint("rebalance", "bucket").write.partitionBy("bucket") if by_bucket else df.write
            writer.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        number = F.col("loan_id").try_cast("bigint")
        bucket = F.coalesce(F.floor(number / self.ids_per_bucket), F.lit(OTHER_IDS)).cast("bigint")
        current = self._current()
        cleaned = silver.clean_loans(new_rows, as_of).withColumn("bucket", bucket)
        new = stored(cleaned, "new_loans") if current else stored(cleaned, "silver", by_bucket=True)
        touched = {r.bucket for r in new.select("bucket").distinct().collect()} if current else set()
        folders = [f"{self.root}/silver/version={current[b][0]}/bucket={b}" for b in sorted(touched & current.keys())]
        old = self._read("silver", folders, silver.silver_schema())
        merged = stored(refresh_silver(old, new.drop("bucket"), as_of).withColumn("bucket", bucket), "silver", by_bucket=True) if current else new
        fact = gold.fct_loans(silver.accepted_on_some_day(merged), carry=("bucket",))
        stored(fact, "fact", by_bucket=True)

        if by_load:
            steps = stored(star_steps(old, new_rows, as_of), "star_steps")
            changes = stored(_quarter_changes(steps.where(F.col("date_key") <= F.lit(as_of)), "loaded_at"), "mart_changes")
            sums = [reports.vintage_sums(steps.where(F.col("side") == side), "loaded_at", "date_key", sign=side) for side in (-1, 1)]
            sums = [stored(sums[0].unionByName(sums[1]), "mart_steps").drop("loaded_at")]
        else:
            # Of the old and new rows, only those of delivered loans can differ.
            before, after = (df.join(new.select("loan_id"), "loan_id", "left_semi") for df in (old, merged))
            changes = stored(vintage_changes(before, after, as_of).coalesce(1), "mart_changes")
            sums = [reports.vintage_sums(_star_rows(before), "date_key", sign=-1), reports.vintage_sums(_star_rows(after), "date_key")]
        mart = self._mart_sums()
        stored(reports.total_sums([*sums, *([] if mart is None else [mart])], "date_key").coalesce(1), "mart")

        facts = F.count_if(silver.passes_but_date()).alias("fact_rows")
        last = 0 if not current else self._versions().agg(F.max("number")).first()[0]
        row = merged.groupBy("bucket").agg(facts).select("bucket", "fact_rows", F.lit(version).alias("version"), F.lit(last + 1).alias("number"))
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return changes


def apply_loads(tables: LoanTables, raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Applies the loads of `raw` in order of time; returns (loaded_at, changes per vintage).

    However many loads there are, they take one refresh; `LoanTables.vintage_mart` gives the mart as it stood after any of them.
    """
    return tables.refresh(raw, as_of, by_load=True).select("loaded_at", "vintage_date_key", *CHANGES)
