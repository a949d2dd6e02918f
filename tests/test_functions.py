from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.functions import dates, numbers, text
from tallyloom.functions.dates import Period

TEXT_CASES = {
    text.strip_space: {" \ta b\xa0\n": "a b", "\u3000": "", None: None},
    text.ascii_digits: {"๑๐๓๓๐": "10330", "١٢x3": "12x3", "𝟗": "9"},
    text.clean_branch: {" Branch_Code:  001": "001", "Sub Total": "SubTotal"},
    text.header_unit: {
        "Sales (Qty.)": "Qty",
        "Sales (THB) (net)": "THB",
        "Sales value": None,
        "Sales (": None,
    },
    text.clean_address: {
        "ที่อยู่: 1 Sample Rd 10330\xa0 ": "1 Sample Rd 10330",
        "": "",
    },
    text.clean_phone: {"โทรศัพท์: 00 000 0000\t": "000000000", None: None},
    text.postcode: {
        "Rd 10330": "10330",
        "Rd ๑๐๓๓๐": "๑๐๓๓๐",
        "10330 Town": "",
        "Rd 1033": "",
        "Rd\t10330": "",
        "": "",
    },
    text.words: {"Quilt 3.5FT, สีฟ้า": ["quilt", "3", "5ft", "สีฟ้า"], "--": []},
    numbers.finite_number: {
        "13.5": 13.5,
        "-.5": -0.5,
        "1e2": 100.0,
        "NaN": None,
        "1e999": None,
        "17d": None,
        "": None,
    },
    dates.thai_month: {"ม.ค.": 1, "มี.ค.": 3, "ธ.ค.": 12, "Jan": None, None: None},
    dates.minute_of_day: {
        " 06:41 ": 401,
        "23:59": 1439,
        "24:00": None,
        "6:41": None,
        "06.41": None,
        "06:41\n": None,
    },
    dates.report_date: {
        "Period: Jan-01-2024 - Jan-31-2024": date(2024, 1, 31),
        "Sales Period: Feb-23-2024 - Mar-1-2024 ": date(2024, 3, 1),
        "Period: Feb-23-2023 - Feb-29-2023": None,
        "Period: Jan-05-2024": None,
        "Period - January-5-2024": None,
        "Period figures are provisional": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_values(spark, function):
    cases = TEXT_CASES[function]
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


def test_round_price_matches_numpy(spark):
    rounded = (
        spark.range(100_000)
        .select(numbers.round_price(F.col("id") / 1000))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.array_equal(rounded, np.round(np.arange(100_000) / 1000, 2))


def test_item_label_truncates_quantity_toward_zero(spark):
    quantities_df = spark.sql("SELECT explode(array(2.9, -0.5, -1.9)) AS quantity")
    labels = quantities_df.select(
        text.format_item_label(F.lit("Sheet"), F.lit("M1"), F.col("quantity"))
    ).collect()
    assert [label for (label,) in labels] == [
        "Sheet (M1)_ [2]",
        "Sheet (M1)_ [0]",
        "Sheet (M1)_ [-1]",
    ]


@pytest.mark.parametrize(
    ("as_of", "tag"),
    [
        (date(2024, 3, 31), "20240229_20240331"),
        (date(2023, 3, 30), "20230228_20230330"),
        (date(2024, 1, 15), "20231215_20240115"),
    ],
)
def test_month_up_to_returns_trailing_month(as_of, tag):
    assert Period.month_up_to(as_of).tag == tag


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2024, 2, 1), date(2024, 1, 1))
