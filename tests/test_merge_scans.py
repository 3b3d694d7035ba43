"""Tests that the star merge report reads only the previous fact table and the written rows."""

from tallyhouse.plans import merge_sql
from tallyhouse.plans.merge import merge_star_increment
from tallyhouse.plans.models import Models
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.writes import get_scan_sources


def test_star_report_matches_stored_fact_without_recomputing_merge(
    spark, awkward_dir, warehouse_dir
):
    report_df = merge_star_increment(spark, awkward_dir, warehouse_dir)
    assert_matches_sql(report_df, merge_sql.MERGED_STAR, awkward_dir)
    fact_df = report_df.drop("employee_version", "employee_from", "action")
    assert_same_rows(
        fact_df, Models.open(spark, warehouse_dir).read("fact_sales", *fact_df.columns)
    )

    scans = [scan for scan in get_scan_sources(report_df) if "/fact_sales/" in scan]
    assert [
        sum(kind in scan for scan in scans) for kind in ("-full-", "-changed-")
    ] == [2, 1]
