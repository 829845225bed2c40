"""Compare sketch-based approximations with exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from arrbook import Warehouse
from arrbook.plans import engagement
from arrbook.plans.definitions import build_query_sql
from tests.support import rows_of, run_sql


def _assert_rolling_counts(estimates, observations, periods):
    """Assert that each estimated rolling distinct count is within tolerance of the exact count.

    ``observations`` are (period number, group, member) tuples. Each row of ``estimates`` ends with one count per
    window length in ``periods``.
    """
    members = defaultdict(set)
    for period, group, member in observations:
        members[period, group].add(member)
    assert {row[:2] for row in estimates} == set(members) and len(estimates) == len(
        members
    )
    for period, group, *counts in estimates:
        for count, window_size in zip(counts, periods, strict=True):
            exact = len(
                set().union(
                    *(
                        members.get((period - lag, group), ())
                        for lag in range(window_size)
                    )
                )
            )
            assert abs(count - exact) <= max(0.05 * exact, 2)


def _with_month_numbers(rows):
    return [(int(month[:4]) * 12 + int(month[5:]), *rest) for month, *rest in rows]


def _with_day_numbers(rows):
    return [(day.toordinal(), *rest) for day, *rest in rows]


def test_approx_rolling_accounts_are_within_five_percent(spark, any_dir, tmp_path):
    estimates = rows_of(
        engagement.approx_rolling_active_accounts(spark, any_dir, tmp_path)
    )
    active_months_sql = build_query_sql("renewal_accounts")
    active_rows = run_sql(
        any_dir, f"SELECT metric_month, region, account_id FROM ({active_months_sql})"
    )
    _assert_rolling_counts(
        _with_month_numbers(estimates),
        _with_month_numbers(active_rows),
        periods=(1, 12),
    )
    assert Warehouse(spark, tmp_path).table("active_account_sketches").count() == len(
        estimates
    )


def test_approx_active_users_are_within_five_percent(spark, any_dir):
    estimates = rows_of(engagement.approx_active_users(spark, any_dir))
    usage_rows = run_sql(
        any_dir,
        f"""SELECT usage_date, segment, user_id FROM ({build_query_sql("distinct_events")})
        JOIN raw_accounts USING (account_id) WHERE user_id IS NOT NULL""",
    )
    _assert_rolling_counts(
        _with_day_numbers(estimates), _with_day_numbers(usage_rows), periods=(1, 7, 28)
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    exact_rows = run_sql(
        any_dir,
        f"""SELECT metric_month, segment, measure, list(amount ORDER BY amount)
        FROM ({build_query_sql("renewal_accounts")})
        UNPIVOT (amount FOR measure IN (arr_usd, utilization_pct, feature_adoption_pct, csat_score))
        GROUP BY ALL""",
    )
    groups = {row[:3]: row[3] for row in exact_rows}
    estimates = rows_of(engagement.approx_health_percentiles(spark, any_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:3]]
        tolerance = 0.01 * len(values) + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
