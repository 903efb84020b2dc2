"""Old builds go once nobody reads them, and never under a reader."""

import os

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.plans import expiry, publish
from loanlens.session import read_table


@pytest.fixture()
def keeper(spark, workdir, monkeypatch):
    """A keeper whose builds are single small tables, so that a test can make many."""
    def build(spark, bronze, root, as_of, run_id):
        folder = publish.run_folder(root, run_id)
        bronze.write.parquet(f"{folder}/gold/fct_loans")
        if bronze.isEmpty():
            raise publish.BuildAssertionError
        row = spark.createDataFrame([(folder,)], "run_dir string")
        row.withColumn("published_at", F.current_timestamp().cast("string")).write.mode("append").parquet(f"{root}/published_builds")
        return folder

    monkeypatch.setattr(publish, "publish_layers", build)
    monkeypatch.setattr(publish, "stored_tables", lambda spark, folder: {"fct_loans": spark.read.parquet(f"{folder}/gold/fct_loans")})
    return expiry.BuildKeeper(spark, workdir)


def test_builds_stay_while_they_are_read(spark, keeper, workdir):
    one = keeper.publish(spark.range(1))
    first, second = keeper.open(), keeper.open()
    two = keeper.publish(spark.range(2))
    assert keeper.expire() == [] and first.tables["fct_loans"].count() == 1
    first.close()
    assert keeper.expire() == []
    second.close()
    with keeper.open() as reader:
        assert reader.run_dir == two
        assert keeper.expire() == [one] and not os.path.exists(one) and os.path.exists(two)


def test_what_a_failed_build_left_goes_and_a_running_one_stays(spark, keeper):
    keeper.publish(spark.range(1))
    with pytest.raises(publish.BuildAssertionError):
        keeper.publish(spark.range(0))
    (failed,) = [f for f in keeper.made if f != publish.current_build(spark, keeper.root)]
    keeper.made[failed] = True
    assert keeper.expire() == []
    keeper.made[failed] = False
    assert keeper.expire() == [failed]


def test_builds_of_others_are_only_named(spark, keeper):
    old = keeper.publish(spark.range(1))
    keeper.publish(spark.range(2))
    other = expiry.BuildKeeper(spark, keeper.root)
    assert other.expired_builds() == [old] and other.expire() == [] and os.path.exists(old)


def test_reader_turns_away_from_a_build_about_to_go(spark, keeper, monkeypatch):
    one, two = keeper.publish(spark.range(1)), keeper.publish(spark.range(2))
    keeper.note("marked", "", one)
    answers = iter([one, two])
    monkeypatch.setattr(publish, "current_build", lambda *_: next(answers))
    assert keeper.open().run_dir == two


def test_three_builds(spark, sf001):
    rows = [tuple(r) for r in jobs.expire_old_builds(spark, sf001).collect()]
    assert [r[2:] for r in rows] == [(True, False), (False, False), (True, True)]
    assert 0 < rows[0][1] <= rows[1][1] < rows[2][1] == jobs.fct_loans(spark, sf001).count()
    assert read_table(spark, sf001, "loans_raw").count() > rows[2][1]
