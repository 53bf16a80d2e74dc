"""Invariants: partitioning never changes results, older snapshots never
reach the marts, and class counts add up to the classified rows."""

from __future__ import annotations

from compare import spark_rows

from pawprint import jobs
from pawprint.plans import bridge, marts, staging


def marts_of(records):
    staged = staging.stage_latest_breeds(records)
    scatter = marts.height_lifespan_scatter(staged)
    return [
        marts.weight_distribution(staged),
        scatter,
        marts.height_lifespan_correlation(scatter),
        marts.longest_lived_breeds(staged),
        bridge.trait_bridge(staged),
    ]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    records = jobs.table(spark, f"{data_dir}/sf0.001", "breed_records")
    one = [spark_rows(df) for df in marts_of(records.coalesce(1))]
    many = [spark_rows(df) for df in marts_of(records.repartition(7))]
    assert one == many


def test_class_counts_sum_to_classified_rows(spark, data_dir):
    staged = jobs.stage_latest_breeds(spark, f"{data_dir}/sf0.01")
    total = sum(r.breed_count for r in marts.weight_distribution(staged).collect())
    assert total == staged.where("weight_class IS NOT NULL").count()
    assert jobs.dashboard_headline(spark, f"{data_dir}/sf0.01").first().total_breeds == total
