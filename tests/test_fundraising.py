from datetime import datetime
from decimal import Decimal

import pytest

from canvass.plans.fundraising import jobs, sql
from tests.support.compare import (
    assert_matches_sql,
    job_name,
    run_sql,
    to_sorted_tuples,
)
from tests.support.folders import write_tables

CHARGE = {"type": "sale", "status": "completed", "success": 1, "amount": "10.00"}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.donor_summary_table, sql.DONOR_SUMMARY_TABLE),
        (jobs.dollars_per_email, sql.DOLLARS_PER_EMAIL),
        (jobs.payment_ledger, sql.PAYMENT_LEDGER),
        (jobs.order_payment_mismatches, sql.ORDER_PAYMENT_MISMATCHES),
        (jobs.payment_failures_monthly, sql.PAYMENT_FAILURES_MONTHLY),
        (jobs.weekly_fundraising, sql.WEEKLY_FUNDRAISING),
        (jobs.first_time_donors_monthly, sql.FIRST_TIME_DONORS_MONTHLY),
        (jobs.donor_cohort_retention, sql.DONOR_COHORT_RETENTION),
        (jobs.recurring_revenue_monthly, sql.RECURRING_REVENUE_MONTHLY),
        (jobs.recurring_missed_payments, sql.RECURRING_MISSED_PAYMENTS),
        (jobs.donor_rfm_scores, sql.DONOR_RFM_SCORES),
        (jobs.lapsed_donors, sql.LAPSED_DONORS),
        (jobs.donations_by_place, sql.DONATIONS_BY_PLACE),
        (jobs.top_donors_by_state, sql.TOP_DONORS_BY_STATE),
        (jobs.donor_map_cells, sql.DONOR_MAP_CELLS),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def write_paid_orders(directory, orders, **tables):
    """Write one paid order of 10.00 per `(user_id, created_at)`, plus any extra tables."""
    return write_tables(
        directory,
        core_user=[{"id": 1}],
        core_order=[
            {
                "id": order_id,
                "user_id": user_id,
                "created_at": created_at,
                "status": "completed",
            }
            for order_id, (user_id, created_at) in enumerate(orders)
        ],
        core_transaction=[
            {**CHARGE, "id": n, "order_id": n} for n in range(len(orders))
        ],
        **tables,
    )


def test_donor_summary_fans_out_payments_by_actions_and_recent_opens(spark, tmp_path):
    profile = {
        "id": 1,
        "order_id": 0,
        "status": "active",
        "account": "cards",
        "amount": "0.75",
    }
    input_dir = write_paid_orders(
        tmp_path,
        [(1, "2020-06-03")],
        core_mailing=[{"id": 7, "expected_send_count": 43_999}],
        core_action=[{"id": n, "user_id": 1, "mailing_id": 7} for n in (1, 2)],
        core_open=[
            {"id": n, "mailing_id": 7, "created_at": "2021-01-01"} for n in (1, 2, 2)
        ],
        core_orderrecurring=[profile],
    )
    [row] = jobs.donor_summary_table(
        spark, input_dir, recurring_account="cards"
    ).collect()
    assert (row.fundraiser_sum, row.number_of_donators, row.average_donation) == (
        60,
        6,
        10,
    )
    assert (row.recurring_donor, row.recurring_donor_amount) == (1, Decimal("5.00"))
    assert (row.mail_deployment_type, row.open_rate) == ("test deployment", 2 / 43_999)


def test_donor_summary_filters_by_week_start_and_overwrites_table(
    spark, tmp_path, warehouse
):
    input_dir = write_paid_orders(tmp_path, [(1, "2020-01-05"), (1, "2021-01-03")])
    initial_df = jobs.donor_summary_table(spark, input_dir, schema=warehouse.schema)
    assert to_sorted_tuples(initial_df.select("fundraiser_week")) == [
        (datetime(2020, 12, 28),)
    ]

    prior_year = {"start": datetime(2019, 1, 1), "end": datetime(2019, 12, 31)}
    jobs.donor_summary_table(spark, input_dir, schema=warehouse.schema, **prior_year)
    stored_df = warehouse.read("donor_summary")
    assert to_sorted_tuples(stored_df.select("fundraiser_week")) == [
        (datetime(2019, 12, 30),)
    ]


def test_weekly_growth_truncates_toward_zero_and_is_null_after_no_donors(
    spark, tmp_path
):
    donors = {
        "2020-03-02": [1, 2, 3],
        "2020-03-09": [1],
        "2020-03-23": [None],
        "2020-03-30": [4],
    }
    input_dir = write_paid_orders(
        tmp_path, [(user, week) for week, users in donors.items() for user in users]
    )
    weeks = (
        jobs.weekly_fundraising(spark, input_dir).orderBy("fundraiser_week").collect()
    )
    assert [week.donor_growth for week in weeks] == [None, -66, -100, None]


def test_gift_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    monthly_sql = "SELECT month_start, list(amount) FROM payments WHERE paid_at NOT NULL GROUP BY 1"
    amounts_by_month = dict(
        to_sorted_tuples(run_sql(data_dir, f"WITH {sql.PAYMENTS_CTE} {monthly_sql}"))
    )
    estimates = jobs.approx_gift_quantiles(spark, data_dir).collect()
    assert sorted(row.month_start for row in estimates) == sorted(amounts_by_month)
    for row in estimates:
        amounts = amounts_by_month[row.month_start]
        assert row.payments == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)
