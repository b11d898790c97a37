"""Builds that read sends and uses many times take them from clustered tables: same results, no shuffle to join them."""

from __future__ import annotations

from collections import Counter

from quaystone.plans.promo.base import cluster_promo, read_promo, uses_with_sends
from quaystone.plans.promo.reports import promo_agent_leaderboard


def test_uses_meet_their_sends_without_a_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = read_promo(spark, small_dir)
        stored = cluster_promo(spark, raw, "test", buckets=4)
        joined = {t: uses_with_sends(t.uses, t.sends, ["activity_id"]) for t in (raw, stored)}
        plans = {t: df._jdf.queryExecution().executedPlan().toString() for t, df in joined.items()}
        assert "Exchange" in plans[raw]
        assert "Exchange" not in plans[stored] and "SortMergeJoin" in plans[stored]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows = [Counter(tuple(r) for r in promo_agent_leaderboard(t.agent, t.sends, t.uses, t.product).collect())
            for t in (raw, stored)]
    assert rows[0] == rows[1]
