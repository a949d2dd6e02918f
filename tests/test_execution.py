"""Job execution: the command-line interface, cluster requirements, and expected physical plans."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom import cli, workspace
from tallyloom.functions.dates import Period
from tallyloom.operators import prices
from tallyloom.operators.baskets import basket_counts, build_baskets, order_items
from tallyloom.plans import baskets
from tallyloom.sources.feeds import order_lines, read_sales
from tallyloom.sources.tables import read_table
from tests.helpers import assert_same_rows, make_data_dir, session_setting


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_price_statistics_scan_each_table_once_and_shuffle_twice(
    spark, sample_dir, plan_of
):
    sales_df = read_sales(
        spark, sample_dir, period=Period(date(2024, 1, 1), date(2024, 1, 31))
    )
    keys = ["feed", "channel", "mat_no"]
    # Checkpointing the histogram truncates the lineage, so concatenate both plans to get the full one.
    plan = plan_of(prices.build_price_histogram(sales_df, keys)) + plan_of(
        prices.compute_price_statistics(sales_df, keys)
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 4 and all(
        "GreaterThanOrEqual" in filters for filters in pushed_filters
    )
    assert count_shuffles(plan) == 2
    assert "loaded_at" not in plan and "Python" not in plan


def test_basket_counts_plan_has_no_sort(spark, sample_dir, plan_of):
    items_df = order_items(
        *(
            read_table(spark, sample_dir, name)
            for name in ("order_data", "product_master")
        )
    )
    assert "Sort" not in plan_of(basket_counts(build_baskets(items_df)))


def test_descriptions_are_joined_after_last_line_shuffle(spark, sample_dir, plan_of):
    items_df = order_items(
        *(
            read_table(spark, sample_dir, name)
            for name in ("order_data", "product_master")
        )
    )
    nodes_top_down = re.findall(
        r"\b(Exchange|BroadcastHashJoin Inner)\b.*\([0-9]+\)\n",
        plan_of(build_baskets(items_df)),
    )
    assert nodes_top_down == ["BroadcastHashJoin Inner", "Exchange", "Exchange"]


@pytest.mark.parametrize(("repeats", "order_shuffles"), [(2, 1), (5_000, 2)])
def test_enriched_lines_are_shuffled_twice_only_for_skewed_order(
    spark, tmp_path, plan_of, nothing_broadcast, repeats, order_shuffles
):
    lines = [(str(i), "A", 1) for i in range(2_000)] + [
        ("repeated", "A", -0.5)
    ] * repeats
    lines += [(None, "A", 1)] * 5_000 + [
        ("no code", None, 1),
        ("no quantity", "A", None),
    ]
    records = [dict(zip(("order_no", "mat_no", "quantity"), line)) for line in lines]
    data_dir = make_data_dir(
        tmp_path,
        order_data=records,
        product_master=[{"sku_id": "A", "description": "a"}] * 2,
    )
    items_df = order_items(
        *(
            read_table(spark, data_dir, name)
            for name in ("order_data", "product_master")
        )
    )
    assert (
        plan_of(build_baskets(items_df)).count("hashpartitioning(order_no")
        == order_shuffles
    )
    expected = [(str(i), 4) for i in range(2_000)] + [
        ("repeated", -2 * repeats),
        ("no quantity", 0),
    ]
    assert_same_rows(items_df.select("order_no", "quantity"), expected)


def test_monthly_rankings_apply_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        baskets.top_baskets_by_month(spark, sample_dir)
    )


def test_catalogue_is_broadcast_side_of_join(spark, sample_dir, plan_of):
    assert "BroadcastHashJoin Inner BuildRight" in plan_of(
        baskets.order_baskets(spark, sample_dir)
    )


def test_catalogue_over_threshold_is_not_broadcast(
    spark, sample_dir, plan_of, nothing_broadcast
):
    assert "Broadcast" not in plan_of(baskets.order_baskets(spark, sample_dir))


def test_single_row_group_file_is_repartitioned_across_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = tmp_path / "one row group.parquet"
    pq.write_table(pa.table({"id": range(100_000)}), path)
    with session_setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        str(path.stat().st_size // (2 * cores)),
    ):
        df = spark.read.parquet(str(path))
        assert df.rdd.getNumPartitions() > cores
        assert (
            workspace.ensure_min_parallelism(df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == cores
        )


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert workspace.resolve_output_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)


def test_cli_options_are_derived_from_job_parameters():
    argv = "price_structure_report --data-dir in --start 2024-01-01 --feeds Online Mattress".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.start, options.feeds, options.divisions) == (
        date(2024, 1, 1),
        ["Online", "Mattress"],
        (),
    )
    assert all(name in cli.build_parser().format_help() for name in cli.get_jobs())


def test_cli_writes_job_result(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "in", production_ledger=[(1, "a", "M1"), (2, None, "M2")]
    )
    cli.main(
        ["orders_per_material", "--data-dir", data_dir, "--output-dir", str(tmp_path)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "orders_per_material")),
        [("M1", 1), ("M2", 0)],
    )
