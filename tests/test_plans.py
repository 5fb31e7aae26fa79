"""Plan shape: built-in expressions only, filters at the scan, no cartesian products."""

from shelfspark import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_has_no_python_and_pushes_filter(spark, small_dir):
    df = jobs.sales_by_region(spark, small_dir)
    p = plan(df)
    assert "Python" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "GreaterThan(sales,0.0000)" in p


def test_checks_and_loads_have_no_python_or_cartesian(spark, small_dir):
    for job in (jobs.constraint_report, jobs.check_foreign_key, jobs.product_sales_summary,
                jobs.feed_rejects, jobs.order_candidates, jobs.bernoulli_sample):
        p = plan(job(spark, small_dir))
        assert "Python" not in p, job.__name__
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__


def test_the_view_shuffles_no_derived_measures_to_sort(spark, small_dir):
    above, below = plan(jobs.sales_analytics(spark, small_dir)).split("rangepartitioning", 1)
    assert "AS profit_status" in above and "AS profit_status" not in below
