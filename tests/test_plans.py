"""Physical plans: the properties that keep the jobs scalable."""

from __future__ import annotations

import re

from horizoncast import queries as Q
from horizoncast.plans.series import aq_series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_lines(text: str) -> list[str]:
    return [ln for ln in text.splitlines() if re.search(r"\bWindow \[", ln)]


def test_stitch_combines_before_the_shuffle(spark, data_dir):
    text = plan(aq_series(spark, f"{data_dir}/sf0.001"))
    assert "partial_max_by" in text
    assert re.search(r"Exchange hashpartitioning\(station_id#\d+L, observed_at", text)


def test_weather_effects_broadcast_no_hourly_series(spark, data_dir):
    for job in (Q.rain_effect, Q.ventilation_response):
        for line in plan(job(spark, f"{data_dir}/sf0.001")).splitlines():
            assert "BroadcastHashJoin" not in line or "observed_at" not in line, line
