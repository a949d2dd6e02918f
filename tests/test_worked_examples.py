"""Hand-computed results for ties, nulls and boundaries that a job and its reference SQL could both get wrong."""

import math
from datetime import date, timedelta

import pytest

from tallyloom.plans import baskets, cancellations, price_analysis
from tests.helpers import assert_same_rows, make_data_dir

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
SKU_DESCRIPTIONS = [{"sku_id": sku, "description": sku.lower()} for sku in "AB"]


def make_order_line(price=1, quantity=1, at="2024-01-05", **overrides):
    defaults = {
        "line_id": 1,
        "web_name": "web",
        "mat_no": "A",
        "amount": 1,
        "online": 1,
        "loaded_at": "2025-01-01",
    }
    return {
        **defaults,
        "price": price,
        "quantity": quantity,
        "order_cdate": at,
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, make_data_dir(tmp_path, **tables), *args
    )


def test_rolling_month_clamps_to_month_end_and_includes_whole_days(run):
    timestamps = {
        1: "2024-02-28 23:59:59",
        10: "2024-02-29",
        20: "2024-03-31 23:59:59",
        99: "2024-04-01",
    }
    result = run(
        price_analysis.rolling_month_prices,
        order_data=[make_order_line(price, at=at) for price, at in timestamps.items()],
    )
    assert_same_rows(
        result.filter("as_of = '2024-03-31'").drop("as_of"),
        [("web", "A", 2, 10, 20, 15, 15, 10)],
    )


def test_mode_price_history_spans_empty_weeks_and_breaks_ties_by_lowest_price(run):
    sales = [
        (10, 1, "2024-01-07"),
        (10, 2, "2024-01-15"),
        (12, 2, "2024-01-21"),
        (12, None, "2024-01-22"),
    ]
    result = run(
        price_analysis.mode_price_history,
        order_data=[make_order_line(*sale) for sale in sales],
    )
    week_3 = date(2024, 1, 15)
    week_4 = date(2024, 1, 22)
    assert_same_rows(
        result,
        [
            ("web", "A", JANUARY, week_3, 2, 10, None),
            ("web", "A", week_4, week_4, 1, 12, 10),
        ],
    )


def test_price_matrix_combines_web_shops_and_leaves_missing_feeds_null(run):
    orders = [
        make_order_line(9, 2),
        make_order_line(9, 2, web_name="Mattress"),
        make_order_line(5, 3),
    ]
    store_orders = [
        ("A", 4, "2024-01-01", None),
        ("A", 0, "2024-01-01", 9),
        ("B", 7, "2024-01-01", 1),
    ]
    result = run(
        price_analysis.channel_price_matrix, order_data=orders, stf_order=store_orders
    )
    assert_same_rows(
        result, [("A", 9, None, None, None, 4, 5), ("B", None, None, None, None, 7, 0)]
    )


def test_discount_depth_uses_lower_of_tied_reference_prices(run):
    orders = [
        make_order_line(10, 3),
        make_order_line(12, 3),
        make_order_line(8, 2),
        make_order_line(1, -5),
        make_order_line(0, 9),
        make_order_line(5, 1, "2024-02-01"),
    ]
    result = run(price_analysis.discount_depth, order_data=orders)
    assert_same_rows(
        result, [("web", JANUARY, 3, 1, 4, 0.05), ("web", FEBRUARY, 1, 0, 0, 0)]
    )


def test_elasticity_requires_eight_weeks_and_two_distinct_prices(run):
    prices = {
        "fitted": [1, 2] * 4,
        "seven weeks": [1, 2] * 3 + [1],
        "one price": [2] * 9,
    }
    sales = [
        (sku, price, JANUARY + timedelta(weeks=week), 100 / price**2)
        for sku, weekly_prices in prices.items()
        for week, price in enumerate(weekly_prices)
    ]
    assert_same_rows(
        run(price_analysis.price_elasticity, md_sell_out=sales),
        [("fitted", 8, -2, math.log(100))],
    )


def test_price_volume_bridge_weights_prior_prices_by_quantity_and_has_null_index_without_common_sku(
    run,
):
    prior = [
        ("A", 8, "2023-01-01", 3),
        ("A", 16, "2023-01-31", 1),
        ("lost", 7, "2023-01-09", 1),
    ]
    current = [
        ("A", 15, "2024-01-31", 2),
        ("A", 99, "2024-01-31", -1),
        ("new", 3, "2024-01-01", 2),
    ]
    sales = [*prior, *current, ("A", 5, "2023-02-01", 1), ("A", 5, "2022-01-01", 1)]
    result = run(price_analysis.price_volume_bridge, md_sell_out=sales).drop(
        "feed", "channel"
    )
    assert_same_rows(
        result, [(JANUARY, 47, 36, 7, 6, 1.5, 0.5), (FEBRUARY, 5, 0, 5, 0, None, None)]
    )


def test_order_date_uses_earliest_line_including_unknown_skus(run):
    lines = [
        ("1", "B", "2024-02-02"),
        ("1", "?", "2024-01-31"),
        ("2", "A", "2024-01-01"),
        ("3", "A", None),
    ]
    orders = [
        make_order_line(order_no=order, mat_no=sku, at=at)
        for order, sku, at in [*lines, ("4", "?", "2024-01-01")]
    ]
    result = run(
        baskets.top_baskets_by_month,
        1,
        order_data=orders,
        product_master=SKU_DESCRIPTIONS,
    )
    assert_same_rows(result, [(JANUARY, 1, "a (A)_ [1]", 1, 0.5)])


def test_basket_total_includes_unknown_skus_and_must_be_positive(run):
    lines = [
        ("1", "A", 10),
        ("2", "A", 25),
        ("2", "?", 5),
        ("3", "A", 0),
        ("4", "B", 9),
        ("5", "B", None),
    ]
    orders = [
        make_order_line(order_no=order, mat_no=sku, amount=amount)
        for order, sku, amount in lines
    ]
    result = run(
        baskets.basket_price_structure,
        order_data=orders,
        product_master=SKU_DESCRIPTIONS,
    )
    assert_same_rows(result, [("a (A)_ [1]", 2, 10, 30, 20, 20, 10)])


def test_only_immediately_following_entry_counts_as_reentry(run):
    quantities_by_order = {"a": [5, -5, 5, -5, 5], "b": [5, 5, -5, -5, 5], "c": [-5, 5]}
    entries = [
        (order, "M", quantity)
        for order, quantities in quantities_by_order.items()
        for quantity in quantities
    ]
    result = run(
        cancellations.correction_chains,
        production_ledger=[(n, *entry) for n, entry in enumerate(entries)],
    )
    assert_same_rows(result, [(0, 4, 2, True), (5, 7, 1, False), (6, 9, 1, True)])


def test_orphan_reversals_are_classified_by_first_matching_cause(run):
    entries = [
        (None, -1),
        ("a", 5),
        ("a", -5),
        ("a", -5),
        (" A", -5),
        ("a", -4),
        ("b", -2),
        ("b", 2),
        ("b", -3),
    ]
    ledger = [
        (entry_id, order, "M", quantity)
        for entry_id, (order, quantity) in enumerate(entries)
    ]
    result = run(cancellations.orphan_reversals, production_ledger=ledger)
    causes = {
        0: "no_order",
        3: "doubled",
        4: "misspelt_order",
        5: "partial",
        6: "entry_follows",
        8: "no_entry",
    }
    assert_same_rows(result.select(result.columns[0], "cause"), causes.items())


LEDGER = [
    (1, "p", None, 5, "2024-01-01"),
    (2, "p", "A", 5, "2024-01-01 23:59:59"),
    (3, "p", "A", 7, "2024-01-01"),
    (4, "p", "A", -5, "2024-02-01"),
    (5, "p", None, -7, None),
    (6, "p", "A", -9, "2024-01-01"),
    (7, None, "A", 1, "2024-01-01"),
]


def test_matching_includes_entries_with_null_material_or_date(run):
    assert_same_rows(
        run(cancellations.net_daily_production, production_ledger=LEDGER),
        [("A", JANUARY, 13, 7, 6)],
    )


def test_production_vs_sales_fills_unmatched_months_with_zero(run):
    sales = [
        ("A", 1, "2024-02-29", 8.5),
        ("A", 1, "2024-02-01", -1),
        ("B", 1, "2024-01-01", None),
    ]
    result = run(
        cancellations.production_vs_sales, production_ledger=LEDGER, md_sell_out=sales
    )
    assert_same_rows(
        result,
        [
            ("A", JANUARY, 6, 0, 6),
            ("A", FEBRUARY, 0, 7.5, -1.5),
            ("B", JANUARY, 0, 0, 0),
        ],
    )
