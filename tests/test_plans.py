"""Physical-plan properties that matter at scale: pushdown, pruning, no all-pairs joins, single scans."""

from __future__ import annotations

import pytest

from skyforge.plans import catalog, images, logs


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_clean_rule_reaches_the_parquet_scan(spark, medium):
    plan = plan_text(catalog.table_summary(spark, medium))
    assert "IsNotNull(obj_id)" in plan and "IsNotNull(type)" in plan
    assert "Not(EqualTo(obj_id,-999))" in plan and "Not(EqualTo(redshift,-999.0))" in plan
    scan_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("notes", "obs_time", "plate", "fiber_id", "field_id"):
        assert unused not in scan_schema


@pytest.mark.parametrize("job", [catalog.catalog_latest_observation, catalog.dedup_catalog_rows,
                                 catalog.missing_profile_by_field, catalog.class_balance_by_field,
                                 
                                 logs.holdout_vs_full_metrics, logs.sweep_completeness,
                                 images.load_image_requests, images.hot_image_requests])
def test_no_all_pairs_joins(spark, medium, job):
    plan = plan_text(job(spark, medium))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grouped_aggregates_combine_before_the_shuffle(spark, medium):
    raw = spark.read.parquet(f"{medium}/sky_objects.parquet")
    assert "partial_count" in plan_text(catalog.dedup_catalog_rows(spark, medium))
    assert "partial_max_by" in plan_text(catalog.latest_observations(raw))
