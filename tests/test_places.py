import random

import pytest

from tallyloom.plans import places
from tests.documents import make_place_page_row, write_files
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_data_dir,
    get_reference_sql,
)


def test_place_details_parses_fields_and_reports_errors(spark, tmp_path):
    # The addresses and phone numbers are synthetic.
    minimal_html = '<div data-item-id="address" aria-label="no"><button data-item-id="address"><a data-item-id="authority">'
    pages = [
        make_place_page_row(1, "full", "1 A &amp; B Rd ๑๐๓๓๐", phone="00 000 0000"),
        make_place_page_row(2, None, "10330 Town", at="-100.5,213"),
        (3, "bare", "@1,2", minimal_html),
        make_place_page_row(4, "result list", address=None, phone="00"),
        make_place_page_row(5, "not a number", at="NaN,NaN"),
        make_place_page_row(6, "at in the name", at="Home/@13.5,100.5"),
        (7, "nothing"),
    ]
    link = "https://link.example/1"
    null_fields = [None] * 7
    assert_same_rows(
        places.place_details(spark, make_data_dir(tmp_path, place_pages=pages)),
        [
            (
                1,
                "full",
                None,
                13.5,
                100.5,
                "1 A & B Rd ๑๐๓๓๐",
                "๑๐๓๓๐",
                "000000000",
                None,
                link,
            ),
            (2, None, None, -100.5, 213, "10330 Town", "", None, None, link),
            (3, "bare", None, 1, 2, "", "", None, "", None),
            (4, "result list", "no address", *null_fields),
            (5, "not a number", "no coordinates", *null_fields),
            (6, "at in the name", "no coordinates", *null_fields),
            (7, "nothing", "no coordinates", *null_fields),
        ],
    )


def test_extracts_url_from_browser_saved_page(spark, tmp_path):
    _, _, url, html, *_ = make_place_page_row(1, "")
    page = f"<!-- saved from url=(0044){url} -->{html}".encode()
    # The last file is deliberately corrupted.
    write_files(
        tmp_path / "in" / "Sample Mall",
        {"map.htm": page, "empty.html": b"", "broken.html": page + b"\xff"},
    )
    details_df = places.place_details(
        spark, "", str(tmp_path), page_dir=str(tmp_path / "in")
    )
    expected = [("Sample Mall", 13.5, "10330"), ("Sample Mall", None, None)]
    assert_same_rows(details_df.select("key_word", "latitude", "postcode"), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "page_files"))
    assert_same_rows(
        quarantined_df, [("Sample Mall/broken.html", "utf-8", "not valid utf-8")]
    )


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory):
    """Create a synthetic crawl with one hot keyword, tied fetch times, failed lookups and out-of-range coordinates."""
    rng = random.Random(7)
    pages = [
        make_place_page_row(
            page_id,
            rng.choice(
                [
                    "hot",
                    None,
                    "",
                    f"shop {rng.randrange(40)}",
                    f"shop {rng.randrange(40)}",
                ]
            ),
            rng.choice(
                [None, "", "", "1 Main Rd 10330", f"{rng.randrange(30)} Side Rd ๑๐๓๓๐"]
            ),
            rng.choice([None, "", "00 1", "00 1"]),
            f"{rng.choice([13, 13, 13, 100]) + rng.randrange(9) / 1500},100",
            f"202{rng.randrange(3, 5)}-01-0{rng.randrange(1, 4)}",
        )
        for page_id in rng.sample(range(9_000), 300)
    ]
    return make_data_dir(tmp_path_factory.mktemp("crawl"), place_pages=pages)


@pytest.mark.parametrize(
    "job",
    [
        places.place_directory_upsert,
        places.place_retry_list,
        places.postcode_summary,
        places.place_duplicate_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_on_edge_case_crawl(spark, crawl_dir, job):
    assert_matches_sql(job(spark, crawl_dir), crawl_dir, get_reference_sql(job))


def test_change_history_matches_sql_on_edge_case_crawl(spark, crawl_dir, any_windows):
    assert_matches_sql(
        places.place_change_history(spark, crawl_dir),
        crawl_dir,
        get_reference_sql(places.place_change_history),
    )
