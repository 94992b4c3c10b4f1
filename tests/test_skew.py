"""Rows per task for a key holding a third of the rows, with adaptive
execution off so that only the operator's own design spreads the work."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from tablecraft.operators.integrity import orphans
from tablecraft.operators.skew import join_split_hot


@contextmanager
def _plain_planning(spark):
    keys = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _largest_task_share(df) -> float:
    # every column is read, so no step of the plan can be pruned away
    rows = (
        df.groupBy(F.spark_partition_id().alias("p"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash(*df.columns).cast("long")).alias("h"))
        .collect()
    )
    sizes = [r["n"] for r in rows]
    return max(sizes) / sum(sizes)


def _visits_like(spark, n=24000):
    # one location visited over and over (a third of the rows), the rest spread
    rows = [(i, "HOT" if i % 3 == 0 else f"L{i % 997}") for i in range(n)]
    # built with 8 input partitions directly, so no repartition can be moved around the join
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "record_id long, location_id string")


def test_join_to_dimension_spreads_a_hot_key(spark):
    visits = _visits_like(spark)
    places = spark.createDataFrame([(f"L{i}", f"P{i % 5}") for i in range(997)] + [("HOT", "P0")],
                                   "location_id string, province string")
    with _plain_planning(spark):
        plain = visits.join(places, "location_id", "left")
        ours = join_split_hot(visits, places, "location_id", "left")
        assert ours.count() == plain.count()
        assert _largest_task_share(plain) > 0.3
        assert _largest_task_share(ours) < 0.25


def test_orphan_check_with_a_hot_key(spark):
    visits = _visits_like(spark).unionByName(
        spark.createDataFrame([(10**6, "GONE")], "record_id long, location_id string")
    )
    places = spark.createDataFrame([(f"L{i}",) for i in range(997)] + [("HOT",)], "location_id string")
    with _plain_planning(spark):
        found = orphans(visits, places, "location_id")
        assert [tuple(r) for r in found.collect()] == [(10**6, "GONE")]


def test_numbering_spreads_a_hot_group(spark):
    from pyspark.sql import Window

    from tablecraft.operators.ranking import number_rows

    visits = _visits_like(spark)
    order = [F.col("record_id").asc()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # the hot group spans several range partitions; with 32 of them, pieces
    # that meet in one reducer are a few percent of the rows, not a third
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        with _plain_planning(spark):
            plain = visits.withColumn("n", F.row_number().over(Window.partitionBy("location_id").orderBy(*order)))
            ours = number_rows(visits, order, ["location_id"], out="n")
            assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.select(*ours.columns).collect()))
            assert _largest_task_share(plain) > 0.3
            assert _largest_task_share(ours) < 0.15
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_running_totals_spread_a_hot_group(spark):
    from tablecraft.operators.ranking import running_totals

    rows = [(i, "HOT" if i % 3 else f"L{i % 97}") for i in range(12000)]
    df = spark.createDataFrame(rows, "n long, place string")
    with _plain_planning(spark):
        totals = running_totals(df, "n", [F.col("n").asc()], "place", "upto")
        sums, expected = {}, set()
        for n, place in rows:
            sums[place] = sums.get(place, 0) + n
            expected.add((n, place, sums[place]))
        assert set(map(tuple, totals.collect())) == expected
        assert _largest_task_share(totals) < 0.4
