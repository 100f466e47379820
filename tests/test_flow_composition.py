"""The single-pass daily flow equals its step-by-step form: published and sold
counts, merged, then filled with the calendar."""

from lotwatch.operators import calendar, timeseries
from lotwatch.plans.jobs import Context
from tests.compare import normalise


def test_single_pass_flow_equals_composed_steps(spark, sf001):
    ctx = Context(spark, sf001)
    merged = timeseries.merge_flows(timeseries.count_published(ctx.wide), timeseries.count_sold(ctx.wide))
    days = calendar.reporting_days(spark, ctx.settings)
    composed = timeseries.fill_calendar(days, merged)
    single = timeseries.daily_flow(spark, ctx.wide, ctx.settings, sort=False)
    assert normalise([tuple(r) for r in composed.collect()]) == normalise([tuple(r) for r in single.collect()])


def test_flow_is_sorted_with_nulls_last(spark, sf001):
    rows = [tuple(r) for r in timeseries.daily_flow(spark, Context(spark, sf001).wide).collect()]
    keys = [tuple((v is None, v) for v in r[:9]) for r in rows]
    assert keys == sorted(keys)
