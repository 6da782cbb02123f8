"""Stand-in bars from the events table against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_frame, spark_frame
from tickerlens.plans import events as EV
from tickerlens.plans.events_sql import EVENT_BARS_SQL


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_event_bars(spark, folder, odd_dir, sf_small):
    data_dir = odd_dir if folder == "odd" else sf_small
    assert_same_rows(spark_frame(EV.event_bars(spark, data_dir)), duck_frame(data_dir, EVENT_BARS_SQL))
