"""Each model must beat its naive baseline on held-out outcomes without post-cutoff data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from canvass.plans.models import jobs, sql
from canvass.sources.tables import SCHEMAS
from tests.support.compare import (
    assert_matches_sql,
    job_name,
    run_sql,
    to_sorted_tuples,
)
from tests.support.folders import read_rows, write_tables
from tests.support.reports import make_record, make_report

USER_PAGES_SQL = """
SELECT DISTINCT user_id, page_id, created_at < '2020-07-01' FROM core_action
WHERE status = 'complete' AND source <> 'import' AND mailing_id IS NULL
  AND user_id NOT NULL AND page_id NOT NULL AND created_at NOT NULL
"""


def area_under_curve(scores, labels):
    ranks = scores.rank()[labels == 1]
    num_positives = (labels == 1).sum()
    return (ranks.mean() - (num_positives + 1) / 2) / (labels == 0).sum()


def load_page_interactions(data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, page, before_cutoff in to_sorted_tuples(
        run_sql(data_dir, USER_PAGES_SQL)
    ):
        (history if before_cutoff else holdout)[user].add(page)
    return history, holdout


def collect_recommendations(spark, data_dir):
    recs = defaultdict(list)
    for user, rank, page in sorted(
        to_sorted_tuples(jobs.learn_page_recommendations(spark, data_dir))
    ):
        recs[user].append(page)
        assert rank == len(recs[user])
    return recs


@pytest.mark.parametrize(
    ("job", "facts", "in_range"),
    [
        (jobs.learn_inactivity_risk, sql.READER_OUTCOMES, "risk BETWEEN 0 AND 1"),
        (jobs.learn_donation_propensity, sql.APPEAL_OUTCOMES, "score BETWEEN 0 AND 1"),
        (
            jobs.learn_next_gift_amount,
            sql.LAST_AND_NEXT_GIFTS,
            "abs(ln(predicted_gift)) < 99",
        ),
        (
            jobs.learn_supporter_segments,
            sql.ENGAGEMENT_COUNTS,
            "segment BETWEEN 0 AND 4",
        ),
        (
            jobs.learn_subject_open_rate,
            sql.LATER_OPEN_RATES,
            "abs(ln(predicted_rate)) < 99",
        ),
    ],
    ids=job_name,
)
def test_observed_columns_match_sql_and_predictions_are_valid(
    spark, data_dir, job, facts, in_range
):
    result = job(spark, data_dir)
    assert_matches_sql(result.drop(result.columns[-1]), data_dir, facts)
    assert result.where(f"({in_range}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (jobs.learn_inactivity_risk, datetime(2020, 4, 15)),
        (jobs.learn_donation_propensity, datetime(2020, 11, 1)),
        (jobs.learn_next_gift_amount, datetime(2020, 8, 1)),
        (jobs.learn_page_recommendations, datetime(2020, 7, 1)),
    ],
    ids=job_name,
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, cutoff
):
    pre_cutoff = {
        table: [
            r
            for r in read_rows(sample_dir, table)
            if (r["created_at"] or cutoff) < cutoff
        ]
        for table in SCHEMAS
        if table.startswith("core_")
    }
    results = [
        job(spark, path) for path in (sample_dir, write_tables(tmp_path, **pre_cutoff))
    ]
    full, truncated = (
        sorted(to_sorted_tuples(r.select("user_id", r.columns[-1]))) for r in results
    )
    np.testing.assert_allclose(full, truncated, rtol=1e-7)


def test_inactivity_risk_beats_open_count_baseline(spark, sample_dir):
    pdf = jobs.learn_inactivity_risk(spark, sample_dir).toPandas()
    baseline = area_under_curve(-pdf.prior_opens, pdf.went_quiet)
    assert area_under_curve(pdf.risk, pdf.went_quiet) > baseline + 0.1


def test_propensity_beats_order_count_baseline(spark, sample_dir):
    pdf = jobs.learn_donation_propensity(spark, sample_dir).toPandas()
    baseline = area_under_curve(pdf.prior_orders, pdf.donated)
    assert area_under_curve(pdf.score, pdf.donated) > baseline + 0.05


def test_predicted_gift_beats_last_gift_baseline(spark, large_dir):
    pdf = jobs.learn_next_gift_amount(spark, large_dir).dropna().toPandas()
    log_pdf = np.log(pdf.astype(float))
    baseline = (log_pdf.last_gift - log_pdf.next_gift).abs().mean()
    assert (log_pdf.predicted_gift - log_pdf.next_gift).abs().mean() < 0.92 * baseline


def test_subject_words_predict_open_rate(spark, sample_dir):
    log_pdf = np.log(jobs.learn_subject_open_rate(spark, sample_dir).toPandas())
    assert log_pdf.open_rate.corr(log_pdf.predicted_rate) > 0.7


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_are_compact_converged_and_ordered_by_engagement(
    spark, request, folder
):
    pdf = jobs.learn_supporter_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    points = np.log1p(pdf[["opens", "actions", "orders"]].to_numpy())
    segments = pdf.segment
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() <= 0.2 * (
        (points - points.mean(0)) ** 2
    ).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@pytest.mark.parametrize("points", [1, 2, 5])
def test_identical_users_share_a_segment_with_few_distinct_points(
    spark, tmp_path, points
):
    users = [{"id": user} for user in range(2 * points)]
    opener_ids = [user for user in range(2 * points) for _ in range(user % points)]
    opens = [
        {"id": open_id, "user_id": user} for open_id, user in enumerate(opener_ids)
    ]
    input_dir = write_tables(tmp_path, core_user=users, core_open=opens)
    segments_df = jobs.learn_supporter_segments(spark, input_dir).select(
        "opens", "segment"
    )
    assert (
        segments_df.count() == 2 * points
        and segments_df.dropna().distinct().count() == points
    )


def test_each_user_gets_five_unseen_pages_or_all_remaining(spark, data_dir):
    history, _ = load_page_interactions(data_dir)
    catalogue = set().union(*history.values())
    recs = collect_recommendations(spark, data_dir)
    assert set(recs) <= set(history)
    for user, seen in history.items():
        assert set(recs[user]) <= catalogue - seen
        assert len(set(recs[user])) == len(recs[user]) == min(5, len(catalogue - seen))


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history, holdout = load_page_interactions(large_dir)
    users_per_page = Counter(page for pages in history.values() for page in pages)
    popular = sorted(users_per_page, key=lambda page: (-users_per_page[page], page))
    baseline = {
        user: [p for p in popular if p not in seen][:5]
        for user, seen in history.items()
    }

    def count_hits(recs):
        return sum(not holdout[user].isdisjoint(pages) for user, pages in recs.items())

    assert count_hits(collect_recommendations(spark, large_dir)) > 1.8 * count_hits(
        baseline
    )


def test_oldest_page_in_history_affects_recommendations(spark, tmp_path, monkeypatch):
    """All histories end with pages 1-3, so only earlier pages (10/11 or 20/21) distinguish them."""
    monkeypatch.setattr("canvass.plans.models.pages.PAGES_PER_BLOCK", 3)
    history_prefixes = [[10], [20], *[[10, 11], [20, 21]] * 30]
    base_action = {"status": "complete", "source": "website"}
    actions = [
        {
            **base_action,
            "user_id": 2**40 + user,
            "page_id": page,
            "created_at": f"2020-01-0{day}",
        }
        for user, pages in enumerate(history_prefixes)
        for day, page in enumerate([*pages, 1, 2, 3], start=1)
    ]
    recs = collect_recommendations(spark, write_tables(tmp_path, core_action=actions))
    assert (recs[2**40][0], recs[2**40 + 1][0]) == (11, 21)


def test_sender_classification_tolerates_noisy_records(spark, tmp_path):
    profiles = {
        "authorised": {"dkim": "pass", "spf": "pass"},
        "forwarder": {"dkim": "pass"},
        "misconfigured": {"checks": [("spf", "service.example", "pass")]},
        "forger": {"dkim": None, "count": "n/a"},
    }
    labels = {f"192.0.2.{i}": list(profiles)[i % 4] for i in range(40)}
    typical = [make_record(ip, **profiles[kind]) for ip, kind in labels.items()]
    noisy = [make_record(ip) for ip in [*labels, None]]
    bodies = [
        make_report(*records, number=day)
        for day, records in enumerate([noisy] + [typical] * 9)
    ]
    files = [{"path": str(day), "body": body} for day, body in enumerate(bodies)]

    rows = jobs.learn_suspicious_senders(
        spark, write_tables(tmp_path, dmarc_files=files)
    ).collect()
    assert {row.source_ip: row.kind for row in rows} == labels
    assert all((row.forger_probability > 0.5) == (row.kind == "forger") for row in rows)
    least_anomalous = sorted(rows, key=lambda row: row.anomaly_score)[:10]
    assert {row.kind for row in least_anomalous} == {"authorised"}


def test_every_sender_gets_a_finite_score(spark, data_dir):
    pdf = jobs.learn_suspicious_senders(spark, data_dir).toPandas()
    assert pdf.source_ip.is_unique and not pdf.isna().any(axis=None)
    assert (
        pdf.confidence.between(0.25, 1).all() and np.isfinite(pdf.anomaly_score).all()
    )
