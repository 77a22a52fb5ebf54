from pyspark.sql import functions as F

from salescope.llm import components, groups


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_is_one_component(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {node: 1 for node in range(1, 41)}


def test_tables_that_grow_are_not_broadcast(spark):
    links = spark.range(2, 40).select(F.col("id").alias("a"), (F.col("id") % 2).alias("b"))
    rows = spark.range(40).select("id", (F.col("id") % 3).alias("key"))
    for step in (components._larger_to_smallest(links), components._to_smallest(links), groups.block_pairs(rows, "key", "id")):
        assert "Broadcast" not in plan(step)
