"""Model tests: held-out accuracy on the sample tables, and checks for data leakage."""

import itertools
import math
import random
from collections import Counter
from datetime import date

import pytest

from tallyloom.models.companions import recommend_co_purchases
from tallyloom.plans import baskets, cancellations, places, price_analysis
from tallyloom.plans.cancellations_sql import MATCH_CANCELLATIONS
from tallyloom.sources.tables import read_table
from tests.documents import make_place_page_row
from tests.helpers import (
    assert_same_rows,
    make_data_dir,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
)


def measure(data_dir, sql, **results):
    (row,) = collect_rows(run_duckdb_query(data_dir, sql, **results))
    return row


def test_reversal_risk_ranks_cancelled_entries_higher(spark, sample_dir):
    sql = f"""
    SELECT (SELECT avg((sign(bad.risk - good.risk) + 1) / 2) FROM scores bad, scores good
            WHERE bad.was_reversed AND NOT good.was_reversed),
           bool_and(coalesce(risk BETWEEN 0 AND 1 AND was_reversed = (plus_produce_id IS NOT NULL)
                             AND quantity > 0, false))
    FROM scores FULL JOIN (FROM production_ledger WHERE quantity > 0 AND posted_at >= '2024-07-01') USING (id)
    LEFT JOIN ({MATCH_CANCELLATIONS}) ON plus_produce_id = id
    """
    auc, all_rows_valid = measure(
        sample_dir, sql, scores=cancellations.reversal_risk(spark, sample_dir)
    )
    assert auc > 0.8 and all_rows_valid


def test_future_cancellation_does_not_leak_into_risk_scores(spark, tmp_path):
    rng = random.Random(9)
    entries = [
        (
            n,
            rng.choice(["a", "b", None]),
            rng.choice(["M1", None]),
            rng.choice([1, 1, 2, -2]),
            "2024-01-01",
        )
        for n in range(60)
    ]
    entries += [(n, "new", "M1", 2, "2024-07-01") for n in (100, 101)]
    before_df, after_df = (
        cancellations.reversal_risk(
            spark, make_data_dir(tmp_path / name, production_ledger=entries + extra)
        )
        for name, extra in (
            ("before", []),
            ("after", [(102, "new", "M1", -2, "2024-07-02")]),
        )
    )
    assert_same_rows(
        after_df, [(row.id, row.risk, row.id == 100) for row in before_df.collect()]
    )


def test_recommendations_outperform_best_seller_baseline(spark, sample_dir):
    sql = """
    WITH held AS (
        SELECT DISTINCT order_no, mat_no, min(order_cdate) OVER (PARTITION BY order_no) < '2024-10-01' AS training
        FROM order_data WHERE quantity > 0 AND order_no IS NOT NULL AND mat_no IS NOT NULL
    ), skus AS (SELECT mat_no, count(*) AS orders FROM held WHERE training GROUP BY ALL), naive AS (
        SELECT skus.mat_no, best.mat_no AS companion FROM skus, (FROM skus ORDER BY orders DESC, mat_no LIMIT 6) best
        WHERE skus.mat_no <> best.mat_no
        QUALIFY row_number() OVER (PARTITION BY skus.mat_no ORDER BY best.orders DESC, best.mat_no) <= 5
    ), together AS (
        SELECT a.mat_no, b.mat_no AS companion FROM held a JOIN held b USING (order_no) WHERE NOT a.training
    )
    SELECT (SELECT count(*) FROM together NATURAL JOIN offers) / (SELECT count(*) FROM together NATURAL JOIN naive),
           (SELECT count(DISTINCT (mat_no, companion)) FROM offers WHERE mat_no <> companion)
               / (SELECT count(*) FROM skus)
    """
    lift, recommendations_per_sku = measure(
        sample_dir, sql, offers=baskets.basket_recommendations(spark, sample_dir)
    )
    assert lift > 1.5 and recommendations_per_sku == 5


def test_recommendations_use_only_training_orders(spark, tmp_path):
    lines = [
        ("1", "A", "2024-09-30"),
        ("1", "B", "2024-10-05"),
        ("2", "C", "2024-01-01"),
        ("3", "C", "2024-01-01"),
    ]
    excluded_orders = {"4": "2024-10-01", "5": "2024-10-01", "6": None}
    lines += [
        (order, sku, day) for order, day in excluded_orders.items() for sku in "AX"
    ]
    rows = [
        {"order_no": order, "mat_no": sku, "order_cdate": day, "quantity": 1}
        for order, sku, day in lines
    ]
    data_dir = make_data_dir(tmp_path, order_data=rows)
    expected = [
        ("A", 1, "C"),
        ("A", 2, "B"),
        ("B", 1, "C"),
        ("B", 2, "A"),
        ("C", 1, "A"),
        ("C", 2, "B"),
    ]
    assert_same_rows(baskets.basket_recommendations(spark, data_dir), expected)


def test_recommendations_use_every_line_of_overlapping_wholesale_orders(
    spark, tmp_path
):
    rows = [
        {
            "order_no": str(first_sku),
            "mat_no": f"{sku:05d}",
            "order_cdate": "2024-01-01",
            "quantity": 1,
        }
        for first_sku in (0, 1_000)
        for sku in range(first_sku, first_sku + 12_000)
    ]
    recommendations = collect_rows(
        baskets.basket_recommendations(spark, make_data_dir(tmp_path, order_data=rows))
    )
    assert len(recommendations) == 5 * 13_000
    # SKUs present in both orders all tie, so the lowest codes rank first regardless of distance from the source SKU.
    top_skus = [f"{sku:05d}" for sku in range(1_000, 1_006)]
    assert all(
        recommended == [other for other in top_skus if other != sku][rank - 1]
        for sku, rank, recommended in recommendations
    )


def make_training_lines(orders):
    return [
        {
            "order_no": str(order_no),
            "mat_no": sku,
            "order_cdate": "2024-01-01",
            "quantity": 1,
        }
        for order_no, skus in enumerate(orders)
        for sku in skus
    ]


def brute_force_offers(orders):
    order_counts = Counter(sku for skus in orders for sku in skus)
    pair_counts = Counter(
        pair for skus in orders for pair in itertools.permutations(skus, 2)
    )
    best_sellers = sorted(order_counts, key=lambda sku: (-order_counts[sku], sku))
    recommendations = []
    for sku in order_counts:
        # A single co-occurrence scores the same as none. Ties are broken by best-seller rank.
        scores = Counter(
            {
                other: max(pair_counts[sku, other], 1)
                for other in best_sellers
                if other != sku
            }
        )
        recommendations += [
            (sku, rank, other)
            for rank, (other, _) in enumerate(scores.most_common(5), 1)
        ]
    return recommendations


def make_mixed_size_orders(num_skus, large_sizes):
    rng = random.Random(8)
    skus = [f"M{sku}" for sku in range(num_skus)]
    orders = [rng.sample(skus, size) for size in large_sizes]
    orders += [
        rng.sample([*skus[:50], "X", "Y"], rng.randint(1, 4)) for _ in range(150)
    ]
    return orders + orders[:1] + orders[-10:]


@pytest.mark.parametrize(
    "catalogue, large_sizes", [(80, [18, 40, 60, 70]), (700, [501, 500, 560, 650, 30])]
)
def test_recommendations_match_brute_force_on_large_orders(
    spark, tmp_path, catalogue, large_sizes
):
    orders = make_mixed_size_orders(catalogue, large_sizes)
    data_dir = make_data_dir(tmp_path, order_data=make_training_lines(orders))
    assert_same_rows(
        baskets.basket_recommendations(spark, data_dir), brute_force_offers(orders)
    )


def test_recommendations_match_brute_force_with_many_classes_and_no_broadcast(
    spark, tmp_path, nothing_broadcast
):
    orders = make_mixed_size_orders(80, [18, 40, 60, 70])
    lines_df = read_table(
        spark,
        make_data_dir(tmp_path, order_data=make_training_lines(orders)),
        "order_data",
    )
    assert_same_rows(
        recommend_co_purchases(lines_df, date(2024, 10, 1), 5, large_set=3),
        brute_force_offers(orders),
    )


def test_postcode_prediction_meets_accuracy_threshold(spark, sample_dir):
    sql = "SELECT avg((known_postcode = predicted_postcode)::INT), count(*) - count(predicted_postcode) FROM predicted"
    accuracy, null_count = measure(
        sample_dir, sql, predicted=places.postcode_from_position(spark, sample_dir)
    )
    assert accuracy > 0.9 and null_count == 0


def test_postcode_prediction_excludes_own_label(spark, tmp_path):
    pages = [
        make_place_page_row(1, "known", "Rd ๑๐๓๓๐"),
        make_place_page_row(2, "across the globe", "Rd", at="-13.5,-79.5"),
    ]
    predictions_df = places.postcode_from_position(
        spark, make_data_dir(tmp_path, place_pages=pages)
    )
    assert_same_rows(
        predictions_df, [("known", "10330", None), ("across the globe", None, "10330")]
    )


def test_territories_converge_and_assign_nearest_centroid(spark, sample_dir):
    rows = places.place_territories(spark, sample_dir).collect()
    centroids = {row.territory: row[4:] for row in rows}
    assert sorted(centroids) == list(range(20))
    assert all(
        math.dist(row[1:3], row[4:])
        == min(math.dist(row[1:3], point) for point in centroids.values())
        for row in rows
    )
    for territory, centroid in centroids.items():
        members = [row[1:3] for row in rows if row.territory == territory]
        assert (
            math.dist(centroid, [sum(axis) / len(members) for axis in zip(*members)])
            < 1e-3
        )


def test_territory_count_is_capped_by_distinct_positions(spark, tmp_path):
    pages = [
        make_place_page_row(1, "a", at="1,2"),
        make_place_page_row(2, "b", at="1,2"),
        make_place_page_row(3, "c", at="3,4"),
    ]
    territories_df = places.place_territories(
        spark, make_data_dir(tmp_path, place_pages=pages)
    )
    assert_same_rows(
        territories_df,
        [("a", 1, 2, 0, 1, 2), ("b", 1, 2, 0, 1, 2), ("c", 3, 4, 1, 3, 4)],
    )


def test_flags_lookups_that_resolved_to_wrong_place(spark, sample_dir, tmp_path):
    # Replace every tenth keyword with another page's to create synthetic mismatches.
    pages = [
        page
        for page in read_table_rows(sample_dir, "place_pages")
        if page["key_word"] and page["url"]
    ]
    rng = random.Random(10)
    mismatched_keywords = set()
    for page in pages[::10]:
        place = page["url"].split("/")[4]
        other = rng.choice(
            [other for other in pages[1::10] if other["url"].split("/")[4] != place]
        )
        page["key_word"] = other["key_word"] + "!"
        mismatched_keywords.add(page["key_word"])
    scored_rows = places.key_word_match_quality(
        spark, make_data_dir(tmp_path, place_pages=pages)
    ).collect()
    suspect_flags = [
        row.suspect for row in scored_rows if row.key_word in mismatched_keywords
    ]
    assert sum(suspect_flags) >= 0.9 * len(suspect_flags) > 0
    assert not any(
        row.suspect for row in scored_rows if row.key_word not in mismatched_keywords
    )


def test_flags_town_or_chain_fallback_but_not_common_extra_words(spark, tmp_path):
    lookups = [
        ("Lotus Bedding Outlet Chiang Mai 12", "Chiang Mai", True),
        ("Lotus Bedding Outlet Hat Yai", "Hat Yai", True),
        ("Central Plaza Rama 9", "Central", True),
        ("Central Plaza Rama 9", "Central Plaza Rama 2", True),
        ("central plaza rama ๙ entrance 2", "Central Plaza Rama 9", False),
        ("Zen main entrance", "Zen", False),
        ("สาขา Big C 4", "Big C 4", False),
        ("Siam Paragon", "Siam Paragon Shopping Centre", False),
        ("The Gate", "The Gate", False),
    ]
    pages = [
        (
            page_id,
            key_word,
            f"https://maps.example/place/{name.replace(' ', '+')}/@1,2,3z",
            "",
            None,
            "2024-01-01",
        )
        for page_id, (key_word, name, _) in enumerate(lookups)
    ]
    scored_df = places.key_word_match_quality(
        spark, make_data_dir(tmp_path, place_pages=pages)
    )
    assert_same_rows(scored_df.select("key_word", "place_name", "suspect"), lookups)


def test_assigns_expected_segment_to_each_pricing_pattern(spark, tmp_path):
    def make_sales(sku, price_fn):
        return [
            (sku, price_fn(month, day), date(2024, month, day), 1)
            for month in range(1, 7)
            for day in range(1, 6)
        ]

    shared_sales = [
        *make_sales(
            "steady", lambda month, day: 10_000 if (month, day) == (1, 1) else 100
        ),
        *make_sales("promotion_driven", lambda month, day: 70 if day == 1 else 100),
        *make_sales("repriced", lambda month, day: 100 if month < 4 else 130),
        ("sparse", 5, "2024-01-01", 1),
    ]
    data_dir = make_data_dir(
        tmp_path,
        md_sell_out=shared_sales
        + make_sales("channel_dependent", lambda month, day: 100),
        stf_order=shared_sales
        + make_sales("channel_dependent", lambda month, day: 140),
    )
    segments = (
        price_analysis.sku_price_segments(spark, data_dir)
        .select("mat_no", "segment")
        .collect()
    )
    assert len(segments) == 5 and all(sku == segment for sku, segment in segments)
