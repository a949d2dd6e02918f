"""Generate a full set of small synthetic tables with many nulls, duplicates, padded keys and malformed documents."""

import random

from tests.documents import (
    make_calendar_page,
    make_cell_rows,
    make_place_page_row,
    report,
    make_sunrise_row,
    make_sunset_row,
    make_workbook,
)

SKUS = [None, "", "A", "a", "A ", "B", "C", "D", "𝒜", "ｚ", "é", "x'y", "Z,1"]
MONEY_AMOUNTS = [None, 0, -1, 1, 1, 2.5, 10, 0.0001, 0.005]
QUANTITIES = [None, 0, 1, 1, 2, -1, -2, 0.001, -0.5]
TIMES = ["06:00", "18:00", " 07:01", "", "-", "24:00", "&nbsp;"]
COORDINATES = [
    "90,0",
    "-90,180",
    "0,-180",
    "0,180",
    "0,0",
    "-0.0,-0.0",
    "0.0001,0",
    "0.003,0.003",
    "1,1",
    "91,0",
    "x",
]
NOISE_CELLS = [
    "Period: - Jan-7-2024",
    "Article",
    "Sales (Qty.)",
    "Sales (THB)",
    "Total",
    "Branch_Code: 1",
    1,
    1.5,
]
PERIOD_HEADERS = [
    "Period: x - Jan-7-2024",
    "Period - Feb-04-2024",
    "Period-Dec-31-9999",
]

# The last file is deliberately not UTF-8.
EDGE_CASE_PAGE_FILES = {
    "empty.html": b"",
    "place/a b/1.htm": "\ufeffไทย".encode("utf-16le"),
    "calendar/x.html": b"\xff",
}


class EdgeCaseTableGenerator(random.Random):
    def day(self):
        month_starts = [f"2024-{self.randint(1, 12):02d}-01"] * 5
        return self.choice(
            [
                None,
                *month_starts,
                f"202{self.choice('34')}-{self.randint(1, 12):02d}-{self.randint(10, 28)}",
            ]
        )

    def moment(self, default=None):
        day = self.day()
        return day + self.choice([" 00:00:00", " 23:59:59.999999"]) if day else default

    def order_data(self):
        order_lines = [
            {
                "line_id": line_id,
                "order_no": self.choice(
                    [
                        None,
                        "",
                        "o",
                        "o ",
                        str(self.randrange(80)),
                        str(self.randrange(80)),
                    ]
                ),
                "web_name": self.choice([None, "", "web", "Offline", "Mattress"]),
                "mat_no": self.choice(SKUS[:8] if line_id % 9 else SKUS),
                "price": self.choice(MONEY_AMOUNTS),
                "order_cdate": self.moment(),
                "quantity": self.choice(QUANTITIES),
                "amount": self.choice(MONEY_AMOUNTS),
                "online": self.choice([None, 0, 0, 1, 1, 2]),
                "loaded_at": self.moment("2024-01-01"),
            }
            for line_id in (-(2**63), *range(700), 2**63 - 1)
        ]
        return order_lines + order_lines[:90]

    def feed(self, make_date):
        return [
            (
                self.choice(SKUS),
                self.choice(MONEY_AMOUNTS),
                make_date(),
                self.choice(QUANTITIES),
            )
            for _ in range(200)
        ]

    def product_master(self):
        column_choices = (
            SKUS,
            [None, "Bedding", "", "X"],
            [None, "", "n"],
            [None] * 9 + SKUS,
            [None, "", "d", "d,e"],
            "129",
        )
        return [tuple(map(self.choice, column_choices)) for _ in range(25)]

    def production_ledger(self):
        column_choices = (
            [None, "", "p", "P", "p "],
            SKUS,
            [None, 0, 1, 1, -1, 3, -3, 2**40],
        )
        entry_ids = [-(2**63), 2**63 - 1, *self.sample(range(-999, 999), 300)]
        return [
            (entry_id, *map(self.choice, column_choices), self.moment())
            for entry_id in entry_ids
        ]

    def report(self):
        data_rows = [
            [
                self.choice([*range(7), "8"]),
                "d",
                *self.choices([None, 0, 2.5, -1, "-"], k=6),
            ]
            for _ in range(3)
        ]
        rows = report(*data_rows, banner=self.choice(PERIOD_HEADERS))
        for row in self.sample(rows, self.randrange(3)):
            row[self.randrange(len(row))] = self.choice(NOISE_CELLS)
        return rows

    def report_cells(self):
        for i in range(60):
            yield from make_cell_rows(
                f"archive/{2023 + i % 2}_{i // 4}", str(i % 4), self.report()
            )

    def workbooks(self):
        def make_sheet(*header):
            return [
                header,
                *(
                    self.choices([None, "A", "A ", "-", 1, 1, -1, 2, 2.5], k=4)
                    for _ in range(12)
                ),
            ]

        for i in range(10):
            rows_by_kind = {
                "orders": make_sheet("ORDER_NO", "ORDER_CDATE", "MATERIAL", "QUANTITY"),
                "production": make_sheet("ID", "PRODORDER", "MATERIAL", "QUANTITY")
                + [[9, "A", "A", -1]],
                "reports": self.report(),
            }
            for kind, rows in rows_by_kind.items():
                content = make_workbook({"data": rows})[
                    : self.choice([None, None, None, 0, 99])
                ]
                yield f"{kind}/{i}", self.moment("2024-01-01"), content

    def calendar_pages(self):
        for page_id in range(60):
            rows = [
                make_sunrise_row(day, *self.choices(TIMES, k=self.randint(1, 3)))
                + self.choice(["", make_sunset_row(*self.choices(TIMES, k=2))])
                for day in self.sample([0, 1, 1, 2, 29, 30, 31, 32], 3)
            ]
            html = self.choice([None, "", *[make_calendar_page("".join(rows))] * 6])
            yield page_id, self.choice(["", "s", "s ", "𝒜"]), None, html, self.choice(
                ["2023-01-01", "2024-01-01"]
            )

    def sun_days(self):
        for station in ("", "s", "s "):
            for day in self.sample(range(1, 29), 9):
                yield station, f"2024-01-{day:02d}", self.choice(
                    [None, *TIMES]
                ), self.choice(TIMES)

    def place_pages(self):
        for page_id in range(300):
            keyword = self.choice(
                [None, "", " ", str(self.randrange(50)), str(self.randrange(50))]
            )
            address = self.choice(
                [None, "", "a 12345", "b ๑๒๓๔๕", "c 54321", str(page_id)]
            )
            phone = self.choice([None, "", "1"])
            coordinates = self.choice(COORDINATES)
            yield make_place_page_row(
                page_id, keyword, address, phone, coordinates, self.moment("2024-01-01")
            )

    def all(self):
        return {
            "order_data": self.order_data(),
            "md_sell_out": self.feed(self.day),
            "mtts_order": self.feed(self.moment),
            "stf_order": self.feed(self.day),
            "product_master": self.product_master(),
            "divisions": [(None,), ("",), ("Bedding",)],
            "production_ledger": self.production_ledger(),
            "report_cells": self.report_cells(),
            "calendar_pages": self.calendar_pages(),
            "sun_days": self.sun_days(),
            "place_pages": self.place_pages(),
            "workbooks": self.workbooks(),
            "pages": [
                (1, None, None),
                (2, "", ""),
                (3, "u", "<html lang=th><a href='x&amp;y'"),
                (4, "u", "<!--"),
            ],
        }
