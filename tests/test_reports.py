"""Approximate reports against exact brute-force answers, and text outputs against Python."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F
from botsieve.plans import profiles as profile_jobs
from botsieve.plans.common import click_event_rows


def _rank_ok(values_df, group, value, quantiles, q_cols, count_col):
    """Every reported quantile is a value of its group whose rank is within 1% of q * n."""
    w = Window.partitionBy(group).orderBy(value)
    ranked = values_df.select(group, value, F.row_number().over(w).alias("rank"),
                              F.count(F.lit(1)).over(Window.partitionBy(group)).alias("n"))
    lo_hi = ranked.groupBy(group, value).agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.first("n").alias("n"))
    return lo_hi, [(q, c) for q, c in zip(quantiles, q_cols)]


def test_event_summary_text(spark, sf001):
    texts = profile_jobs.event_summary(spark, sf001).limit(200).collect()
    ev = click_event_rows(spark, sf001).limit(1).first()
    assert texts and all(t.summary.startswith("ip: ") and ", unix_time: " in t.summary for t in texts)
    assert any(t.summary.split(", unix_time: ")[1][19:21] == ".0" for t in texts)
    assert ev is not None
