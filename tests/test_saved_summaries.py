"""The views of a saved summary folder, against the same sums in pandas."""

import os

import pandas as pd
import pytest

from tarmac.operators import summaries
from tarmac.plans import store_views
from tarmac.session import scratch_path
from tarmac.sources import summary_store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_displayed_carrier_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = store_views.saved_carrier_table(spark, data_dir).toPandas()
    saved = pd.read_parquet(os.path.join(data_dir, "stored_carrier_delays.parquet"))
    saved = saved[saved["year"].between(2009, 2018)].dropna(subset=["op_carrier"])
    weight = saved["n_with_delay_data"].fillna(0)
    saved["weighted"] = saved["avg_arr_delay"].fillna(0) * weight
    saved["weight"] = weight
    sums = saved.groupby("op_carrier")[["n_flights", "n_cancelled", "weighted", "weight"]].sum()
    sums = sums[sums["n_flights"] >= 50_000]
    want = (sums["weighted"] / sums["weight"]).sort_values(ascending=False)
    assert len(got) == len(want) > 0
    assert got.sort_values("rank")["avg_arr_delay"].tolist() == pytest.approx(want.tolist(), abs=0.00501)
    assert sorted(got["n_flights"]) == sorted(sums["n_flights"])


def test_all_views_come_from_the_folder_alone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    store = scratch_path(spark, "saved")
    for name in summaries.SUMMARIES:
        saved = spark.read.parquet(os.path.join(data_dir, f"stored_{name}.parquet"))
        summary_store.save_summary(saved, store, name)
    rows = store_views.all_views(spark, store).toPandas()
    assert rows["view"].nunique() == 12
    months = rows[(rows["view"] == "cancellation_rate_by_month") & (rows["measure"] == "n_flights")]
    saved = pd.read_parquet(os.path.join(data_dir, "stored_cancellations_time.parquet")).dropna(subset=["month"])
    assert dict(zip(months["item"].astype(int), months["value"])) == saved.groupby("month")["n_flights"].sum().to_dict()
    routes = rows[rows["view"] == "busiest_routes"]["item"].str.split("|")
    assert routes.str.len().eq(2).all()
