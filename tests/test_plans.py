"""Check the physical plan properties that keep the jobs efficient at scale."""

import re

import pytest

from canvass.plans.audiences import jobs as audiences
from canvass.plans.contacts import jobs as contacts
from canvass.plans.dmarc import jobs as dmarc
from canvass.plans.fundraising import jobs as fundraising
from canvass.plans.mailings import jobs as mailings
from tests.support.compare import job_name
from tests.support.plans import get_query_plan

pytestmark = pytest.mark.usefixtures("strained")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            audiences.inactive_subscribers,
            "GreaterThanOrEqual(created_at,2020-04-15T00:00)",
        ),
        (audiences.recent_mailing_actors, "GreaterThan(updated_at,2020-10-15T12:00)"),
        (contacts.valid_user_count, "GreaterThanOrEqual(created_at,2005-01-01T00:00)"),
        (
            contacts.valid_user_count_partial,
            "GreaterThanOrEqual(updated_at,2021-01-01T00:00)",
        ),
        (fundraising.weekly_fundraising, "LessThan(created_at,2021-01-07T00:00)"),
        (fundraising.top_donors_by_state, "LessThan(created_at,2021-01-01T00:00)"),
    ],
    ids=job_name,
)
def test_date_filters_are_pushed_down(spark, sample_dir, job, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", get_query_plan(job(spark, sample_dir)))
    )


@pytest.mark.parametrize(
    "job",
    [
        audiences.inactive_subscribers,
        audiences.recent_mailing_actors,
        audiences.subscriber_last_activity,
    ],
    ids=job_name,
)
def test_multi_table_segment_uses_single_shuffle(spark, sample_dir, job):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_query_plan(job(spark, sample_dir)), re.M
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        dmarc.dmarc_daily_compliance,
        dmarc.dmarc_coverage_gaps,
        dmarc.xml_element_profile,
    ],
    ids=job_name,
)
def test_each_report_is_parsed_once(spark, sample_dir, job):
    assert get_query_plan(job(spark, sample_dir)).count("read_xml(") == 1


@pytest.mark.parametrize(
    "job",
    [
        mailings.mailing_performance,
        mailings.team_results,
        mailings.subject_test_winners,
    ],
    ids=job_name,
)
def test_open_counts_avoid_expand_operator(spark, sample_dir, job):
    assert "Expand" not in get_query_plan(job(spark, sample_dir))
