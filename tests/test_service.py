"""Service levels against SQL statements and a plain Python version."""

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_rows
from leadtime.plans import service
from leadtime.sources.schemas import SOURCE_SCHEMAS


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(service.seller_handover_report, service.SELLER_HANDOVER_REPORT_SQL),
                                      (service.fulfilment_stage_times, service.FULFILMENT_STAGE_TIMES_SQL)])
def test_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), places=5)


def test_stage_times_of_constant_stages(spark, tmp_path):
    """Equal stage times, and one constant stage among two orders, have no correlation."""
    def order(name, month, approved, carrier, delivered):
        times = [f"2018-{month}-01 {h:02d}:00:00" for h in (0, approved, carrier, delivered)]
        return (name, "c", "delivered", *times, f"2018-{month}-20 00:00:00")
    orders = [order(f"a{i}", "01", 1, 2, 3) for i in range(3)] + [order("b", "02", 1, 2, 3), order("c", "02", 1, 3, 5),
                                                                  order("d", "03", 1, 2, 3)]
    spark.createDataFrame(orders, SOURCE_SCHEMAS["shop_orders"]).write.parquet(f"{tmp_path}/shop_orders.parquet")
    got = {(r.purchase_month.month, r.stage): r.corr_with_total
           for r in service.fulfilment_stage_times(spark, str(tmp_path)).collect()}
    assert all(got[month, stage] is None for month in (1, 3) for stage in ("approval", "handover", "transport", "total"))
    assert got[2, "approval"] is None
    assert got[2, "handover"] == pytest.approx(1) and got[2, "total"] == pytest.approx(1)
