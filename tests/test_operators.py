"""Operators against plain Spark windows and hand-computed results.

The inputs are small rows built here, with one deliberately hot group (about
a third of the rows) and NULL keys.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecraft.operators.dedupe import keep_lowest
from tablecraft.operators.integrity import (
    cascade_delete,
    cascade_update,
    check_unique,
    orphans,
    width_violations,
    with_defaults,
    with_ids,
)
from tablecraft.operators.ranking import neighbours, number_rows, rank_aggregated
from tablecraft.operators.rewrite import fill_from_group, update


def _skewed(spark, n=3000):
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 41}")
        value = None if i % 23 == 0 else (i * 7919) % 101
        rows.append((i, group, value))
    return spark.createDataFrame(rows, "id long, grp string, v int")


def test_number_rows_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = number_rows(df, order, ["grp"], out="n", num_partitions=7)
    ref = df.withColumn("m", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    joined = ours.join(ref, "id")
    assert joined.count() == df.count()
    assert joined.filter(F.col("n") != F.col("m")).count() == 0


def test_row_numbers_are_bigint(spark):
    numbered = number_rows(spark.range(3), [F.col("id").desc()], out="n")
    assert numbered.schema["n"].dataType.simpleString() == "bigint"


def test_number_rows_without_groups(spark):
    df = _skewed(spark)
    ours = number_rows(df, [F.col("id").desc()], out="n", num_partitions=5)
    got = {r.id: r.n for r in ours.collect()}
    assert got == {i: 3000 - i for i in range(3000)}


def test_with_ids_independent_of_partitioning(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "k long")
    for parts in (1, 3):
        got = with_ids(df.repartition(parts), [F.col("k").asc()], "pid", 7).orderBy("k").collect()
        assert [(r.k, r.pid) for r in got] == [(10, 8), (20, 9), (30, 10)]


def test_neighbours_match_lag_lead(spark):
    df = _skewed(spark)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = neighbours(df, ["grp"], order, {"v": "pv", "id": "pid"}, {"id": "nid"})
    w = Window.partitionBy("grp").orderBy(*order)
    ref = df.select("id", F.lag("v").over(w).alias("pv2"), F.lag("id").over(w).alias("pid2"),
                    F.lead("id").over(w).alias("nid2"))
    joined = ours.join(ref, "id")
    assert joined.count() == df.count()
    bad = joined.filter(
        ~F.col("pv").eqNullSafe(F.col("pv2")) | ~F.col("pid").eqNullSafe(F.col("pid2"))
        | ~F.col("nid").eqNullSafe(F.col("nid2"))
    )
    assert bad.count() == 0


def test_rank_aggregated(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 4), ("d", None)], "k string, t long")
    gaps = {r.k: r.r for r in rank_aggregated(df, "t", "r").collect()}
    dense = {r.k: r.r for r in rank_aggregated(df, "t", "r", dense=True).collect()}
    assert gaps == {"a": 1, "b": 1, "c": 3, "d": 4}
    assert dense == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_fill_from_group(spark):
    rows = [(1, "p", None), (2, "p", "b"), (3, "p", "a"), (4, None, None), (5, "q", None)]
    df = spark.createDataFrame(rows, "id long, parcel string, addr string")
    got = {r.id: r.addr for r in fill_from_group(df, "parcel", "id", "addr").collect()}
    assert got == {1: "b", 2: "b", 3: "a", 4: None, 5: None}
    again = fill_from_group(fill_from_group(df, "parcel", "id", "addr"), "parcel", "id", "addr")
    assert {r.id: r.addr for r in again.collect()} == got


def test_keep_lowest_groups_nulls_together(spark):
    rows = [(5, "p", None), (3, "p", None), (4, "p", "x"), (9, None, None), (8, None, None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    assert sorted(r.id for r in keep_lowest(df, ["a", "b"], "id").collect()) == [3, 4, 8]


def test_update_keeps_null_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 20)], "id long, q int")
    up = update(df, {"q": F.lit(0)}, where=F.col("q") > 10)
    assert {r.id: r.q for r in up.collect()} == {1: 5, 2: None, 3: 0}


def test_integrity_operators(spark):
    log = spark.createDataFrame(
        [(1, "s1", "Backlog"), (1, "s2", "Done"), (None, "s3", None), (2, None, "Complete"), (3, "zz", "x" * 51)],
        "Project_id long, source_id string, Source_status string",
    )
    src = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "source_id string")
    keys = {(r.Project_id, r.copies) for r in check_unique(log, ["Project_id"]).collect()}
    assert keys == {(1, 2), (None, 1)}
    assert [r.source_id for r in orphans(log, src, "source_id").collect()] == ["zz"]
    widths = width_violations(log, ["Project_id"], {"Source_status": 50, "source_id": 20}).collect()
    assert [(r.Project_id, r.column_name, r.value_length) for r in widths] == [(3, "Source_status", 51)]
    kept = cascade_delete(log, "source_id", ["s1", "zz"]).collect()
    assert sorted((r.source_id or "") for r in kept) == ["", "s2", "s3"]
    renamed = cascade_update(log, "source_id", [("s1", "S1"), ("s3", "S3")]).collect()
    assert sorted((r.source_id or "") for r in renamed) == ["", "S1", "S3", "s2", "zz"]


def test_with_defaults_keeps_explicit_null(spark):
    from tablecraft.sources.schemas import PROJECT_PROGRESS_SCHEMA

    df = spark.createDataFrame([("s1", None), ("s2", "Done")], "source_id string, Source_status string")
    out = with_defaults(df.select("source_id"), PROJECT_PROGRESS_SCHEMA, {"Source_status": "Backlog"})
    assert [r.Source_status for r in out.collect()] == ["Backlog", "Backlog"]
    out = with_defaults(df, PROJECT_PROGRESS_SCHEMA, {"Source_status": "Backlog"})
    assert [r.Source_status for r in out.collect()] == [None, "Done"]
    assert out.columns == PROJECT_PROGRESS_SCHEMA.fieldNames()


def test_salted_joins_match_plain_joins(spark):
    from tablecraft.operators.skew import salted_join

    big = _skewed(spark)
    small = spark.createDataFrame([("hot", 1), ("g3", 2), ("g3", 3), ("absent", 4)], "k string, w int")
    plain = big.join(small, big["grp"] == small["k"], "inner").select(*big.columns, "k", "w")
    salted = salted_join(big, small, [("grp", "k")], "inner", buckets=8)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    semi = salted_join(big, small, [("grp", "k")], "left_semi", buckets=8)
    assert sorted(map(tuple, semi.collect())) == sorted(
        map(tuple, big.join(small, big["grp"] == small["k"], "left_semi").collect())
    )
    # the hot group is spread over every salt
    salts = salted_join(big, small, [("grp", "k")], "inner", buckets=8)
    assert salts.count() == plain.count()


def test_join_split_hot_matches_plain(spark):
    from tablecraft.operators.skew import join_split_hot

    big = _skewed(spark)
    dim = spark.createDataFrame([("hot", 1), ("g3", 2), ("absent", 4)], "grp string, w int")
    for how in ("left", "inner"):
        ours = join_split_hot(big, dim, "grp", how, max_hot=10)
        plain = big.join(dim, "grp", how)
        assert sorted(map(tuple, ours.select(*plain.columns).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str
        )


def test_update_from_keeps_row_count(spark):
    from tablecraft.operators.rewrite import update_from

    target = spark.createDataFrame([(1, "p", None), (2, "p", "x"), (3, "q", None), (4, None, None)],
                                   "id long, k string, v string")
    # two source rows for p: the lowest id wins and nothing is multiplied
    src = spark.createDataFrame([("p", "new-late", 9), ("p", "new-early", 2), ("z", "unused", 1)],
                                "k string, w string, sid long")
    out = update_from(target, src, "k", {"v": "w"}, "sid")
    assert out.columns == target.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "p", "new-early"), (2, "p", "new-early"), (3, "q", None), (4, None, None)], key=str
    )


def test_exact_percentiles_of_a_large_group(spark):
    from tablecraft.operators.percentiles import exact_percentiles

    values = {"large": [float(i * 7919 % 5003) for i in range(6000)], "one": [4.0], "two": [1.0, 2.0], None: [3.0, 3.0, 9.0]}
    rows = [(g, v) for g, found in values.items() for v in found] + [("large", None), ("none", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"low": 0.25, "p90": 0.9, "top": 1.0})

    def at(sorted_values, share):
        place = share * (len(sorted_values) - 1)
        low = int(place)
        high = min(low + 1, len(sorted_values) - 1)
        return sorted_values[low] + (sorted_values[high] - sorted_values[low]) * (place - low)

    assert {r.g: (r.low, r.p90, r.top) for r in found.collect()} == {
        g: tuple(at(sorted(v), share) for share in (0.25, 0.9, 1.0)) for g, v in values.items()}


def test_broken_rules_name_all_that_are_broken(spark):
    from tablecraft.operators.integrity import broken_rules

    df = spark.createDataFrame([(1, "x"), (None, "long"), (9, None)], "n int, t string")
    rules = {"n missing": F.col("n").isNull(), "n over 5": F.col("n") > 5, "t too long": F.length("t") > 2}
    assert [r[0] for r in df.select(broken_rules(rules)).collect()] == [[], ["n missing", "t too long"], ["n over 5"]]
