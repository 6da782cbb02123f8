"""Quote analyses against their reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_frame, spark_frame
from tickerlens.plans import quotes as QP
from tickerlens.plans.quotes_sql import REFERENCE_SQL

# Sorting by every column is unstable for rows holding structs, so compare
# their key columns plus a flattened copy of the struct instead.
STRUCT_QUERIES = {"quote_dedup"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, name, folder, sf_small, odd_dir):
    data_dir = odd_dir if folder == "odd" else sf_small
    df = getattr(QP, name)(spark, data_dir)
    sql = REFERENCE_SQL[name]
    if name in STRUCT_QUERIES:
        fields = ["open", "high", "low", "close", "volume"]
        df = df.select("snapshot_id", "position", "symbol", "timestamp", "received_at",
                       *[df.price_data[f].alias(f) for f in fields],
                       df.price_data.isNull().alias("pd_null"))
        sql = (f"SELECT snapshot_id, position, symbol, \"timestamp\", received_at, "
               + ", ".join(f"price_data.{f} AS {f}" for f in fields)
               + f", price_data IS NULL AS pd_null FROM ({sql}) q")
    assert_same_rows(spark_frame(df), duck_frame(data_dir, sql))
