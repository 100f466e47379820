"""Price alerts over files that arrive in parts, with restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lotwatch.config import Settings
from lotwatch.plans import jobs
from lotwatch.streaming import alerts

AS_OF = Settings(as_of=dt.date(2023, 6, 2))


def test_alerts_are_neither_lost_nor_repeated(spark, sf0001, tmp_path):
    ctx, inbox, root = jobs.Context(spark, sf0001, AS_OF), str(tmp_path / "inbox"), str(tmp_path / "alerts")
    sales = alerts.comparable_sales(ctx.wide).checkpoint()
    part = F.pmod(F.xxhash64("started_scrape_at"), F.lit(3))
    alert = lambda: alerts.price_alerts(spark, inbox, root, sales, ctx.lookups, 0.95, AS_OF, max_files_per_trigger=1)
    found = []
    for k in range(3):
        ctx.raw.where(part == k).coalesce(1).write.mode("append").parquet(inbox)
        found.append({tuple(r) for r in alert().collect()})
    assert found[0] <= found[1] <= found[2] and {tuple(r) for r in alert().collect()} == found[2]
    ids = [r[0] for r in found[2]]
    # By the plain definition, over all sightings at once.
    want = {}
    mean = {tuple(r[:3]): r[3] for r in sales.collect()}
    years, bands = ({r.year: r.recency for r in ctx.lookups.year_bands.collect()}, ctx.lookups.km_bands.collect())
    for r in ctx.staged.select("ad_id", "scraped_at", "model", "price", "year", "km").collect():
        band = next((b.km_bracket for b in bands if r.km is not None and b.km_lower_range < r.km <= b.km_upper_range), AS_OF.top_km_bracket)
        sold = mean.get((r.model, years.get(r.year, AS_OF.oldest_recency), band))
        if sold is not None and r.price is not None and r.price < 0.95 * sold:
            want.setdefault(r.ad_id, set()).add((r.ad_id, r.scraped_at, r.price, sold))
    assert len(ids) == len(set(ids)) and set(ids) == set(want) and ids
    assert all(r in want[r[0]] for r in found[2])
    assert os.listdir(os.path.join(root, "checkpoint", "state"))
