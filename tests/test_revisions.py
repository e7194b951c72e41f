"""Laws of the revision merge."""

from __future__ import annotations

from panelrank.plans.revisions import apply_latest, latest_per_figure, revised_history
from panelrank.sources import extracts
from tests.oracle import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_applying_the_feed_twice_changes_nothing(spark, odd):
    history, feed = extracts.read_history(spark, odd), extracts.read_revisions(spark, odd)
    once = revised_history(history, feed)
    twice = revised_history(once, feed)
    assert_same_rows(once.columns, _rows(once), twice.columns, _rows(twice))


def test_redelivered_records_change_nothing(spark, odd):
    history, feed = extracts.read_history(spark, odd), extracts.read_revisions(spark, odd)
    doubled = feed.unionByName(feed)
    a, b = latest_per_figure(feed), latest_per_figure(doubled)
    assert_same_rows(a.columns, _rows(a), b.columns, _rows(b))


def test_every_line_kept_and_unmatched_figures_set_aside(spark, odd):
    history, feed = extracts.read_history(spark, odd), extracts.read_revisions(spark, odd)
    revised, rejected = apply_latest(history, latest_per_figure(feed))
    assert revised.count() == history.count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {
        "no matching history line",
        "unknown indicator",
    }
    assert rejected.count() > 0
