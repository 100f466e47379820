"""Rendering records to pages and extracting them returns the records.

The pages below are made up for the test; they follow the site's markup and add
the awkward cases real pages have: a comment inside a field, entities, an
unclosed paragraph, a missing field, relative and absolute links, a repeated
card, a page without cards and a last page.
"""

import datetime as dt
import html as html_lib

import pytest

from lotwatch import schemas
from lotwatch.plans import refresh

CRAWL = dt.datetime(2023, 5, 31, 8, 0, 0, 123456)
BASE = "https://cars.example"


def record(i, **over):
    r = {"ad_id": f"8000000000{i}", "url": f"{BASE}/annonce-8000000000{i}-peugeot.html",
         "model": "PEUGEOT 3008 II", "trim": "1.2 PURETECH 130 S&S ALLURE", "price": f"2{i} 990 €",
         "seller": "PRO" if i % 2 else "Particulier", "registered_on": f"{i}/6/2021", "year": "2021",
         "km": f"1{i} 250", "transmission": "Automatique", "engine": "Essence", "hp": "(DIN) 130 ch",
         "color": "blanc nacré", "efficiency": "5,8 L/100 km ", "co2": "131 g/km", "site_rec": "Bonne affaire",
         "region": f"0{i}", "published_since": f" il y a {i} jours", "scraped_at": CRAWL + dt.timedelta(minutes=i),
         "started_scrape_at": CRAWL}
    r.update(over)
    return r


def esc(text):
    return html_lib.escape(text, quote=False).replace(" ", "&#8239;")


def detail_page(r, comment_in_power=False):
    power = esc(r["hp"]) if not comment_in_power else "(DIN) <!-- din -->130 ch"
    badge = (f'<div class="deal-badge"><div class="x"><div class="badge-label">{esc(r["site_rec"])}</div></div></div>'
             if r["site_rec"] is not None else "")
    co2_value, co2_unit = r["co2"].split(" ", 1)
    return (
        f'<html><body><main><h1 class="ad-title">{esc(r["model"])}</h1>'
        f'<div class="ad-subtitle">{esc(r["trim"])}</div>'
        f'<div class="ad-published">Publiée<br>{esc(r["published_since"])}</div>'
        f'<span class="ad-price">{esc(r["price"])}</span>{badge}'
        f'<div class="ad-facts"><div>Année<br>{r["year"]}</div><div>Km<br>{esc(r["km"])}</div>'
        f'<div>Boîte<br>{r["transmission"]}</div><div>Énergie<br>{r["engine"]}</div></div>'
        f'<ul><li id="first-registration"><span>Mise</span><span><span>{r["registered_on"]}</span></span></li>'
        f'<li id="power"><span>P</span><span><span>{power}</span><span class="hint">?</span></span></li>'
        f'<li id="body-color"><span>C</span><span><span>{esc(r["color"])}</span></span></li>'
        f'<li id="consumption"><span>C</span><span>{esc(r["efficiency"])}<em>mixte</em></span></li>'
        f'<li id="co2"><span>CO2</span><span><span>{co2_value}</span><span> {co2_unit}</span></span></li></ul>'
        f'<span class="seller-kind"><span class="seller-tag"><div>{r["seller"]}</div></span></span>'
        f'<p>Contactez le vendeur<p class="legal">Annonce</main></body></html>')


def results_page(cards, active, pages_total):
    links = "".join(
        f'<a class="card" href="{href}"><img src="/i.jpg">' +
        (f'<div class="card-city">{region}</div>' if region is not None else "") + "</a>"
        for href, region in cards)
    pager = "".join(f'<a class="{"pg on" if n == active else "pg"}" href="/list?page={n}">{n}</a>'
                    for n in range(1, pages_total + 1))
    return f'<html><body><section>{links or "<p>Aucune annonce</p>"}</section><nav class="pager">{pager}</nav></body></html>'


RECORDS = [record(1), record(2, site_rec=None), record(3), record(4)]


@pytest.fixture(scope="module")
def stored(spark):
    r1, r2, r3, r4 = RECORDS
    rel = lambda r: r["url"][len(BASE):]
    rows = [
        (1, f"{BASE}/list?page=1", results_page([(rel(r1), "01"), (r2["url"], None), (rel(r1), "99")], 1, 3), "results"),
        (2, f"{BASE}/list?page=2", results_page([(rel(r3), "03"), (rel(r4), "04"), (rel(r2), "02")], 2, 3), "results"),
        (3, f"{BASE}/list?page=3", results_page([], 3, 3), "results"),
        (10, r1["url"], detail_page(r1), "detail"),
        (11, r2["url"], detail_page(r2, comment_in_power=True), "detail"),
        (12, r3["url"], detail_page(r3), "detail"),
        (13, r4["url"], detail_page(r4), "detail"),
        (14, f"{BASE}/annonce-sans-numero.html", detail_page(r4), "detail"),
        (15, f"{BASE}/annonce-80000000099.html", detail_page(r4), "detail"),
    ]
    data = [(pid, url, h, kind, RECORDS[0]["scraped_at"] if kind == "results" else
             next((r["scraped_at"] for r in RECORDS if r["url"] == url), CRAWL), CRAWL)
            for pid, url, h, kind in rows]
    return spark.createDataFrame(data, schemas.STORED_PAGES)


def test_round_trip(spark, stored, tmp_path):
    """Pages rendered from records give the records back through the log."""
    from lotwatch.config import Settings

    out = refresh.crawl_pages_to_log(stored, str(tmp_path / "log"), Settings(min_rows=0))
    got = sorted(tuple(r) for r in out.collect())
    # Listing 2's first card (page 1) has no department, so its record has none.
    expected = [dict(r, region=None) if r is RECORDS[1] else r for r in RECORDS]
    want = sorted(tuple(r[c] for c in schemas.RAW_COLUMNS) for r in expected)
    assert got == want
    # A short crawl is rejected whole, and nothing is appended.
    none = refresh.crawl_pages_to_log(stored, str(tmp_path / "log2"), Settings(min_rows=4))
    assert none.count() == 0
