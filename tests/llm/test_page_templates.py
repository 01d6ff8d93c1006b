"""Texts that pages of a host share but that belong to the pages.  All pages are made up for the tests."""

from __future__ import annotations

from trifold.llm.page_text import page_text


def texts(spark, pages):
    rows = [(i, f"https://host.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copied_pages_keep_their_text(spark):
    copied = "<article><h1>Ferry times</h1><p>The boat leaves at nine.</p></article>"
    other = "<article><h1>Harbour news</h1><p>A new pier opens.</p></article>"
    assert texts(spark, [copied] * 9 + [other]) == ["Ferry times\nThe boat leaves at nine."] * 9 + ["Harbour news\nA new pier opens."]


def test_shared_headings_stay_above_text_of_the_page(spark):
    page = "<article><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} carrots</p><h2>Method</h2><p>Boil {0} minutes.</p><p>Sign up for our letter.</p></article>"
    assert texts(spark, [page.format(i) for i in range(8)]) == [f"Soup {i}\nIngredients\n{i} carrots\nMethod\nBoil {i} minutes." for i in range(8)]


def test_deeply_nested_pages_are_read_whole(spark):
    deep = "<article><p>first</p>" + "<div>" * 5000 + "inner" + "</div>" * 5000 + "<p>last</p></article><footer>imprint</footer>"
    assert texts(spark, [deep, None, ""]) == ["first\ninner\nlast", "", ""]
