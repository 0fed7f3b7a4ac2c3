import re

from tests.support import assert_same_rows, run_reference_query, capture_write_plans
from touchline.plans.quality.drift import warehouse_drift_audit


def test_drift_audit_does_not_broadcast_feed_or_warehouse_rows(
    spark, odd_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    assert_same_rows(
        warehouse_drift_audit(spark, odd_dir),
        run_reference_query(odd_dir, "warehouse_drift_audit"),
    )
    assert set(re.findall(r"(\w+Join) \[(?:match|team)_id", "".join(plans))) == {
        "SortMergeJoin"
    }
