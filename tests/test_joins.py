import pytest
from pyspark.sql import functions as F

from tallyloom.operators.joins import Lookup, join_lookup
from tests.helpers import assert_same_rows, session_setting


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third are exact duplicates with key 0, and another third have a null key."""
    return spark.range(0, 9_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (2, "cold"), (None, "never")],
        "key long, name string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, names, nothing_broadcast, how):
    assert_same_rows(
        join_lookup(rows, names, ["key"], how), rows.join(names, ["key"], how)
    )


def test_salting_distributes_hot_keys_null_keys_and_duplicates(
    rows, names, nothing_broadcast
):
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_lookup(rows, names, ["key"], "left")
        max_group_size = (
            joined_df.groupBy("key", "name", F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_group_size < 1_500


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    assert Lookup.of(spark.range(100_000)).small
    assert not Lookup.of(
        spark.range(20).selectExpr("array(repeat('x', 1000000)) AS nested")
    ).small
