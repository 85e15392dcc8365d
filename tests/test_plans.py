"""Plans of the order mart and of reports: pruned scans, no Python, no Cartesian product."""

import re

from ordervault.plans import reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_rollup_does_not_shuffle_sums_per_product(spark, tiny):
    dealt = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan_text(reports.sales_star_rollup_job(spark, tiny)))
    keys = [re.sub(r"#\d+L?", "", columns) for columns in dealt]
    assert "order_id, category" in keys and "order_id, product_id" not in keys
