"""Salted joins return exactly the rows of a plain equi-join."""

from pyspark.sql import functions as F

from cyclebook.operators.joins import hot_keys, salted_join
from tests.conftest import bag


def _sides(spark):
    big_rows = ([("hot", i % 3, f"t{i}") for i in range(300)]      # one key with most rows
                + [("warm", 1, f"w{i}") for i in range(40)]
                + [("cold", 2, "c"), (None, 1, "n"), ("gone", 9, "g")])
    small_rows = [("hot", 0, "H0"), ("hot", 1, "H1"), ("hot", 1, "H1b"), ("warm", 1, "W"),
                  ("cold", 2, "C"), (None, 1, "N"), ("lonely", 5, "L")]
    big = spark.createDataFrame(big_rows, "k string, c int, v string")
    small = spark.createDataFrame(small_rows, "k string, c int, s string")
    return big, small


def test_hot_keys_get_salts_by_size(spark):
    big, _ = _sides(spark)
    got = {(r["k"], r["c"]): r["_salts"] for r in hot_keys(big, ["k", "c"], 10).collect()}
    assert got == {("hot", 0): 10, ("hot", 1): 10, ("hot", 2): 10, ("warm", 1): 4}


def test_a_key_with_a_small_share_is_split_by_its_size(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") < 30, "small").otherwise(F.col("id").cast("string")).alias("k"))
    assert [tuple(r) for r in hot_keys(rows, ["k"], 10).collect()] == [("small", 3)]


def test_salted_inner_and_left_joins_equal_plain_joins(spark):
    big, small = _sides(spark)
    for how in ("inner", "left"):
        want = big.join(small, ["k", "c"], how).select("k", "c", "v", "s")
        got = salted_join(big, small, ["k", "c"], how, rows_per_salt=7)
        assert bag(got.select("k", "c", "v", "s").collect()) == bag(want.collect()), how


def test_salted_right_join_keeps_every_small_row_once(spark):
    big, small = _sides(spark)
    want = big.join(small, ["k", "c"], "right").select("k", "c", "v", "s")
    for rows in (1, 7, 1000):
        got = salted_join(big, small, ["k", "c"], "right", rows_per_salt=rows)
        assert bag(got.select("k", "c", "v", "s").collect()) == bag(want.collect()), rows


def test_salts_spread_a_heavy_key(spark):
    big, small = _sides(spark)
    joined = salted_join(big, small, ["k", "c"], "inner", rows_per_salt=7)
    assert joined.filter(F.col("k") == "hot").count() == 100 * 1 + 100 * 2


def test_statement_router_same_rows_with_salting_forced(spark, small):
    from cyclebook.operators import routing
    from cyclebook.plans import queries as q

    run = q.open_run(spark, small)
    plain = routing.route_statements_from_pairs(run.pairs, run.printable)
    salted = routing.route_statements_from_pairs(run.pairs, run.printable, rows_per_salt=25)
    assert bag(salted.collect()) == bag(plain.collect())
