from html.parser import HTMLParser

from tallyloom.plans.web_pages import html_attributes, html_table_cells
from tests.helpers import assert_same_rows, make_data_dir, read_table_rows

VERY_LONG_PAGE = (
    "<p "
    + 'x="y" ' * 50_000
    + ">"
    + "<br>text" * 50_000
    + "<a "
    + "x=y " * 50_000
    + "href=/t1>"
)
# Synthetic malformed or misleading HTML, followed by the expected first_link, t_link, ad_label and page_lang.
ATTRIBUTE_CASES = [
    (None, None, None, None, None),
    ("1 < 2 <abbr href='/t0'> <a", None, None, None, None),
    (
        "<HTML LANG=th><A name=x><a HREF = '/t?a=1&amp;b=2&copy=3'>",
        "",
        "/t?a=1&b=2&copy=3",
        None,
        "th",
    ),
    (
        "<!-- <a href=/t1> --><script><a href=/t2></SCRIPT ><style><a href=/t3></style><a href=/T4>",
        "/T4",
        *[None] * 3,
    ),
    (
        '<img alt="<a href=/t1>"><a title="a > b href=/t2" data-href="/t3" href=" /t4 ">',
        " /t4 ",
        None,
        None,
        None,
    ),
    (
        '<a href="/x" href="/t1"><a href="&#47;&#x74;2&hellip;">',
        "/x",
        "/t2…",
        None,
        None,
    ),
    (
        '<div class="ad wide" aria-label=a><div class=Ad aria-label=b>',
        None,
        None,
        None,
        None,
    ),
    ('<div aria-label="it\'s &quot;b&quot;"class=ad>', None, None, 'it\'s "b"', None),
    (
        "<p title=it's><div class='ad' aria-label><a/href=/t1/><!-- <html lang=en>",
        "/t1/",
        "/t1/",
        "",
        None,
    ),
    ('<!--><p title="<!--"><a\nhref="/t\n1">', "/t\n1", "/t\n1", None, None),
    (VERY_LONG_PAGE, "/t1", "/t1", None, None),
]


class StartTagParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tags = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, {name: value or "" for name, value in reversed(attrs)}))

    def first(self, tag_name, attribute, predicate=lambda attrs: True):
        return next(
            (
                attrs.get(attribute, "")
                for tag, attrs in self.tags
                if tag == tag_name and predicate(attrs)
            ),
            None,
        )


class CalendarBodyParser(HTMLParser):
    """Collect the row index and text of each cell in a page's first calendar table body."""

    def __init__(self, html):
        super().__init__()
        self.cells = []
        self.row = -1
        self.state = "before"
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if self.state == "before" and (tag, attrs) == (
            "tbody",
            [("class", "text-center align-middle")],
        ):
            self.state = "body"
        elif self.state in ("body", "cell") and tag == "tr":
            self.row, self.state = self.row + 1, "body"
        elif self.state in ("body", "cell") and tag == "td":
            self.cells.append([self.row, ""])
            self.state = "cell"

    def handle_endtag(self, tag):
        if self.state in ("body", "cell"):
            self.state = {"td": "body", "tr": "body", "tbody": "after"}.get(
                tag, self.state
            )

    def handle_data(self, data):
        if self.state == "cell":
            self.cells[-1][1] += data


def test_extracts_attributes_from_malformed_html(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        pages=[(page_id, "", case[0]) for page_id, case in enumerate(ATTRIBUTE_CASES)],
    )
    assert_same_rows(
        html_attributes(spark, data_dir),
        [(page_id, *case[1:]) for page_id, case in enumerate(ATTRIBUTE_CASES)],
    )


def test_attributes_match_stdlib_parser(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        parser = StartTagParser(page["html"])
        t_link = parser.first(
            "a", "href", lambda attrs: attrs.get("href", "").startswith("/t")
        )
        ad_label = parser.first(
            "div", "aria-label", lambda attrs: attrs.get("class") == "ad"
        )
        expected.append(
            (
                page["page_id"],
                parser.first("a", "href"),
                t_link,
                ad_label,
                parser.first("html", "lang"),
            )
        )
    assert_same_rows(html_attributes(spark, sample_dir), expected)


def test_extracts_table_cells_from_malformed_html(spark, tmp_path):
    # Synthetic HTML: tags inside a script and a comment, then unclosed cells and rows, rowspans and a nested table.
    html = """
    <script>'<tr class="head"><td>no'</script><!-- <tbody class="body"><tr><td>no -->
    <table><TR class=head><td> day&nbsp;<td><b>one</b>
    <tbody class='body'>
    <td rowspan=3>a &amp; b<td class=" first second" rowspan="0"> <i>c</i><!-- no -->d </td> stray
    <tr class="own"><td rowspan="2" colspan="2"><span class="inner">1 < 2</span><td rowspan="x">
    </tr><tr><td>f<table><tr><td>g</td></tr></table>h<tr><tr><td></td>
    <tbody class="body"><tr><td>no</table>"""
    pages = [
        (1, "s", "", html),
        (2, "s", "", None),
        (3, "s", "", "<tr class=head><td>cut off<td"),
    ]
    assert_same_rows(
        html_table_cells(
            spark, make_data_dir(tmp_path, calendar_pages=pages), "head", "body"
        ),
        [
            (1, -1, 0, None, 1, "day"),
            (1, -1, 1, None, 1, "one"),
            (1, 0, 0, "first", 3, "a & b"),
            (1, 0, 1, "first", 1, " cd "),
            (1, 1, 1, "inner", 2, "1 < 2"),
            (1, 1, 2, "inner", 1, "\n    "),
            (1, 2, 2, None, 1, "fgh"),
            (1, 4, 0, None, 1, ""),
            (3, -1, 0, None, 1, "cut off"),
        ],
    )


def test_table_cells_match_stdlib_parser(spark, sample_dir):
    pages = read_table_rows(sample_dir, "calendar_pages")
    expected = [
        (page["page_id"], *cell)
        for page in pages
        for cell in CalendarBodyParser(page["html"]).cells
    ]
    cells_df = html_table_cells(spark, sample_dir).filter("row_idx >= 0")
    assert_same_rows(cells_df.select("page_id", "row_idx", "cell_text"), expected)
