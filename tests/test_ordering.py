"""Dense numbering and running maxima agree with a brute-force single-window version."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from synopflow.operators import chunks, ordering


def test_dense_index_is_exact_on_many_partitions_with_ties(spark):
    # A third of the rows share one key, as a hot key would.
    df = spark.range(0, 3000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 97).alias("k"), F.col("id").alias("v")
    )
    indexed = ordering.dense_index(df, ["k"], unique=False, num_runs=6)
    rows = indexed.collect()
    assert sorted(r.row_index for r in rows) == list(range(3000))
    by_index = sorted(rows, key=lambda r: r.row_index)
    assert [r.k for r in by_index] == sorted(r.k for r in rows)


def test_dense_index_of_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert ordering.dense_index(df, ["k"], unique=True).count() == 0


def test_running_max_before_matches_window(spark):
    df = spark.range(0, 500, numPartitions=5).select(
        (F.col("id") * 7919 % 500).alias("t"), (F.col("id") * 104729 % 1000).cast("long").alias("v")
    )
    got = ordering.running_max_before(df, ["t"], "v", unique=True, name="m", num_runs=4)
    brute = df.withColumn("m", F.max("v").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(map(tuple, got.select("t", "v", "m").collect())) == sorted(map(tuple, brute.collect()))


def test_chunk_count_of_no_rows(spark):
    row = chunks.chunk_count(spark.range(0)).collect()[0]
    assert (row.n_rows, row.rows_per_chunk, row.n_chunks) == (0, 1000, 0)


def test_chunk_manifest_bounds(spark):
    indexed = spark.range(0, 25).withColumnRenamed("id", "row_index")
    got = sorted(tuple(r) for r in chunks.chunk_manifest(indexed, rows_per_chunk=10).collect())
    assert got == [(0, 0, 9, 10), (1, 10, 19, 10), (2, 20, 24, 5)]


def test_dense_index_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(keys=st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=60), parts=st.integers(1, 5),
           runs=st.integers(1, 4))
    def check(keys, parts, runs):
        df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
        rows = ordering.dense_index(df, [F.col("k").asc_nulls_last()], unique=False, num_runs=runs).collect()
        assert sorted(r.row_index for r in rows) == list(range(len(keys)))
        ordered = [r.k for r in sorted(rows, key=lambda r: r.row_index)]
        assert ordered == sorted(keys, key=lambda k: (k is None, k if k is not None else 0))

    check()
