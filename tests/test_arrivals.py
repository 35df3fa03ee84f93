"""Days that changed are noticed by reading new files only (all rows made up)."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.streaming import batches
from quarry.streaming.batches import arrivals

SCHEMA = "id INT, at TIMESTAMP_NTZ"


def write(spark, folder, part, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_only_new_and_rewritten_files_are_read(spark, tmp_path, monkeypatch):
    folder, log = f"{tmp_path}/my lines", f"{tmp_path}/log"
    day = dt.datetime(2025, 3, 1)
    read = []
    original = batches._per_day

    def watched(rows, *args):
        plan = rows.select("at")
        read.append({r.part for r in rows.select("part").distinct().collect()})
        assert plan.rdd.getNumPartitions() <= max(len(read[-1]), 1)
        return original(rows, *args)

    monkeypatch.setattr(batches, "_per_day", watched)

    def found():
        rows = spark.read.schema(f"{SCHEMA}, part INT").parquet(folder).select("id", F.col("at"), "part")
        seen = arrivals(rows, "at", log)
        times = len(read)
        assert seen == arrivals(rows, "at")
        del read[times:]
        return seen

    write(spark, folder, 1, [(1, day), (2, day + dt.timedelta(days=1)), (3, None)])
    first = found()
    assert len(first) == 2 and read == [{1}]
    assert found() == first and read == [{1}]
    write(spark, folder, 2, [(4, day + dt.timedelta(hours=5))])
    assert found()[day.date()].startswith("2-") and read == [{1}, {2}]
    write(spark, folder, 1, [(1, day), (5, day), (6, day)])
    assert found()[day.date()].startswith("4-") and read == [{1}, {2}, {1}]
