"""Planted changes of a made-up page layout."""

import datetime as dt

from lotwatch import schemas
from lotwatch.operators import page_layout

DAY = [dt.datetime(2023, 5, d, 8) for d in (1, 2, 3)]


def _page(price_class, price, title, color=""):
    return (f'<h1 class="ad-title">{title}</h1><p>{price} </p><div class="box"><b><span class="{price_class}">{price}</span></b></div>'
            f'<li id="body-color"><span>x</span><span><span>{color}</span></span></li>')


def test_no_pages(spark):
    assert page_layout.page_layout_changes(spark.createDataFrame([], schemas.STORED_PAGES)).count() == 0
