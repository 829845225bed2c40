"""Check models against holdout outcomes or brute-force references on large, edge-case and empty datasets."""

import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arrbook import Book
from arrbook.models import churn, forecast, payments, ticket_topics
from arrbook.operators import facts
from arrbook.plans import predictions, renewals
from arrbook.plans.definitions import build_query_sql
from tests.support import (
    assert_same_rows,
    metric_rows,
    get_physical_plan,
    rows_of,
    run_sql,
    create_source_df,
    write_source_tables,
)


def _query_definition(source_dir, columns, name, condition="true"):
    return run_sql(
        source_dir, f"SELECT {columns} FROM ({build_query_sql(name)}) WHERE {condition}"
    )


def _to_pandas(df):
    return df.toArrow().to_pandas()


def test_churn_prediction_scores_all_recent_examples_and_meets_auc_threshold(
    spark, any_dir, large_dir
):
    result = predictions.churn_prediction(spark, any_dir)
    expected = _query_definition(
        any_dir, "metric_month, account_id, churned", "churn_examples", "age <= 8"
    )
    assert_same_rows(rows_of(result, "metric_month", "account_id", "churned"), expected)
    scored = _to_pandas(result)
    assert scored["churn_probability"].between(0, 1).all()
    if any_dir == large_dir:
        labeled = scored.dropna()
        positive_ranks = labeled["churn_probability"].rank()[labeled["churned"] == 1]
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(labeled) - len(positive_ranks)
        )
        assert auc >= 0.68
        assert (
            1 / 1.5
            <= labeled["churn_probability"].mean() / labeled["churned"].mean()
            <= 1.5
        )


def test_churn_features_do_not_leak_future_data(spark, awkward_dir):
    book = Book(spark, awkward_dir)
    is_early = F.col("metric_month") <= "2024-09"

    def collect_features(metrics_df):
        examples_df = churn.churn_examples(
            facts.account_months(book.accounts, metrics_df), book.latest_month
        )
        return rows_of(examples_df.where(is_early).drop("churned"))

    assert collect_features(book.metrics) == collect_features(
        book.metrics.where(is_early)
    )


def test_penalized_likelihood_gradient_is_zero_at_signal_weights(spark, any_dir):
    conditions = {
        "intercept": "true",
        "low_adoption": "feature_adoption_pct < 0.4",
        "low_satisfaction": "csat_score < 72",
        "low_use": "utilization_pct < 0.45",
        "many_tickets": "support_tickets >= 8",
        "renewal_soon": "renewal_due_in_days <= 90",
        "seat_loss": "active_seats < prior_active_seats",
    }
    columns = ", ".join(
        ["churned", *(f"({condition}) IS TRUE" for condition in conditions.values())]
    )
    examples = np.array(
        _query_definition(any_dir, columns, "churn_examples", "age >= 3"), dtype=float
    ).reshape(-1, 8)
    churned, flags = examples[:, 0], examples[:, 1:]

    signal_names, flagged_counts, odds_ratios = zip(
        *rows_of(predictions.churn_signal_weights(spark, any_dir))
    )
    assert list(signal_names) == list(conditions) and list(flagged_counts) == list(
        flags.sum(axis=0)
    )
    weights = np.log(odds_ratios)
    gradient = flags.T @ (churned - 1 / (1 + np.exp(-flags @ weights))) - weights
    assert np.abs(gradient).max() < 1e-6


def test_clusters_are_compact_and_report_distance_to_centroid(spark, any_dir):
    feature_columns = "utilization_pct, if(feature_adoption_pct BETWEEN 0 AND 1, feature_adoption_pct, NULL)"
    accounts = _query_definition(
        any_dir,
        f"account_id, {feature_columns}, csat_score, support_tickets",
        "at_risk_accounts",
    )
    features = (
        pd.DataFrame(accounts, columns=["account_id", *"abcd"])
        .set_index("account_id")
        .astype(float)
    )
    points = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0).sort_index()
    )

    result = (
        _to_pandas(predictions.account_health_clusters(spark, any_dir))
        .set_index("account_id")
        .sort_index()
    )
    assert (
        list(result.index) == list(points.index)
        and result["cluster_no"].between(0, 4).all()
    )
    clusters = points.groupby(result["cluster_no"])
    assigned_distances = np.linalg.norm(points - clusters.transform("mean"), axis=1)
    assert np.allclose(result["centre_distance"], assigned_distances)
    if len(points) >= 100:
        nearest_distances = np.linalg.norm(
            points.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
        ).min(axis=1)
        assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.98
        assert (assigned_distances**2).sum() <= (points.to_numpy() ** 2).sum() / 2


def test_forecast_reports_actuals_and_beats_naive_baseline(spark, any_dir, large_dir):
    arr = defaultdict(float)
    columns = "region, segment, 3 - date_diff('month', month_start, latest_start), coalesce(arr_usd, 0)"
    for *key, amount in _query_definition(any_dir, columns, "account_months"):
        arr[tuple(key)] += float(amount)
    groups = [(region, segment) for region, segment, horizon in arr if horizon == 0]
    expected = [
        (*group, n, arr[(*group, n)] if n <= 3 else None)
        for group in groups
        for n in range(1, 7)
    ]

    rows = rows_of(predictions.arr_forecast(spark, any_dir).drop("forecast_month"))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < float("inf") for row in rows)
    if any_dir == large_dir:
        holdout_rows = [row for row in rows if row[3] is not None]
        baseline_error = sum(
            abs(actual - arr[(*group, 0)]) for *group, _, actual, _ in holdout_rows
        )
        assert (
            sum(abs(actual - predicted) for *_, actual, predicted in holdout_rows)
            < baseline_error
        )


def test_forecast_extrapolates_trend_and_ignores_holdout_months(spark):
    accounts_df = create_source_df(spark, "raw_accounts", [{"account_id": "A"}])
    metrics_df = create_source_df(
        spark, "raw_monthly_metrics", metric_rows("A", 600, 500, 400, 9000, 9000, 9000)
    )
    result = forecast.forecast_arr(facts.account_months(accounts_df, metrics_df))
    expected = [
        (f"2024-0{month}", arr)
        for month, arr in enumerate([300, 200, 100, 0, 0, 0], start=4)
    ]
    assert_same_rows(rows_of(result, "forecast_month", "forecast_arr_usd"), expected)


def test_payment_delay_prediction_covers_recent_invoices_and_beats_median_baseline(
    spark, any_dir, large_dir
):
    days_before_cutoff = (
        "(SELECT max(invoice_date) - 180 FROM raw_invoices) - invoice_date"
    )
    result = predictions.payment_delay_prediction(spark, any_dir)
    recent_invoices = _query_definition(
        any_dir,
        "invoice_id, days_to_pay",
        "distinct_invoices",
        f"{days_before_cutoff} <= 0",
    )
    assert_same_rows(rows_of(result, "invoice_id", "days_to_pay"), recent_invoices)
    predicted = _to_pandas(result)
    assert np.isfinite(predicted["predicted_days"]).all()
    if any_dir == large_dir:
        training_filter = f"{days_before_cutoff} > greatest(days_to_pay, 0)"
        ((median,),) = _query_definition(
            any_dir, "median(days_to_pay)", "distinct_invoices", training_filter
        )
        actual = predicted["days_to_pay"]
        assert (actual - predicted["predicted_days"]).abs().mean() <= 0.85 * (
            actual - median
        ).abs().mean()


def test_payment_delay_training_excludes_payments_after_cutoff(spark):
    history = [
        ("settled", "2024-01-01", 10),
        ("late", "2024-06-01", 90),
        ("recent", "2024-12-31", 50),
    ]
    records = [
        {
            "invoice_id": invoice_id,
            "account_id": "A",
            "invoice_date": invoice_date,
            "days_to_pay": days_to_pay,
        }
        for invoice_id, invoice_date, days_to_pay in history
    ]
    accounts_df = create_source_df(spark, "raw_accounts", [])
    invoices_df = create_source_df(spark, "raw_invoices", records)
    assert_same_rows(
        rows_of(payments.predict_payment_delays(accounts_df, invoices_df)),
        [("recent", 50, 10)],
    )


def test_theme_classification_uses_only_body_and_meets_accuracy_threshold(
    spark, any_dir, large_dir
):
    columns = "ticket_id, theme, lower(body), theme IS NOT NULL AND metric_month < max(metric_month) OVER ()"
    tickets = _query_definition(any_dir, columns, "distinct_tickets")
    bodies = {ticket_id: body for ticket_id, _, body, _ in tickets}

    rows = rows_of(predictions.ticket_theme_classification(spark, any_dir))
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in tickets if not row[3]]
    )
    assert {row[2] for row in rows} <= {
        theme for _, theme, _, is_training in tickets if is_training
    }
    assert len({(bodies[row[0]], row[2]) for row in rows}) == len(
        {bodies[row[0]] for row in rows}
    )
    if any_dir == large_dir:
        assert (
            np.mean(
                [
                    theme == predicted
                    for _, theme, predicted in rows
                    if theme is not None
                ]
            )
            >= 0.75
        )


@pytest.mark.parametrize("earlier_theme", [None, "billing", ""])
def test_theme_classification_handles_zero_or_one_training_label(
    spark, tmp_path, earlier_theme
):
    tickets = [
        {"ticket_id": 1, "opened_at": "2025-10-31", "theme": earlier_theme},
        {"ticket_id": 2, "opened_at": "2025-11-01", "theme": "never seen before"},
    ]
    result = predictions.ticket_theme_classification(
        spark, write_source_tables(tmp_path, raw_support_tickets=tickets)
    )
    assert rows_of(result)[-1] == (2, "never seen before", earlier_theme)


def test_topic_discovery_returns_only_the_complete_injected_topic(spark):
    # Synthetic ticket text: a greeting shared by all accounts, a phrase that names a theme, a request from
    # healthy accounts, a complaint repeated by a single account, and the expected topic.
    topic = "data residency rules for our offices in region 5"
    high_risk_body = f"Kind regards. The {topic}\nBilling portal"
    themes = ["billing", "access", "speed"]
    tickets = [
        (f"R{n}", themes[n % 3], high_risk_body.upper() if n else high_risk_body)
        for n in range(12)
    ]
    tickets += [(f"S{n}", themes[n % 3], "Kind regards. Dark mode") for n in range(16)]
    tickets += [("R0", None, "Lonely complaint")] * 4
    records = [
        {"ticket_id": ticket_id, "account_id": account_id, "theme": theme, "body": body}
        for ticket_id, (account_id, theme, body) in enumerate(tickets)
    ]
    scores = [
        (f"{prefix}{n}", score)
        for prefix, score in (("R", 50.0), ("S", 5.0))
        for n in range(16)
    ]

    topics_df = ticket_topics.discover_topics(
        spark.createDataFrame(scores, "account_id string, risk_score double"),
        create_source_df(spark, "raw_support_tickets", records * 2),
    )
    actual = rows_of(
        topics_df, "topic", "high_risk_accounts", "all_tickets", "theme_share", "lift"
    )
    assert_same_rows(actual, [(topic, 12, 12, 1 / 3, 2)])


def test_topic_discovery_excludes_prefixes_similar_phrases_and_theme_specific_phrases(
    spark, tmp_path
):
    # Synthetic text. Only high-risk accounts report error 500 and ask to end their contract.
    prefixes = ["we keep seeing", "just got", "what about"]
    themes = ["billing", "access", "speed"]
    account_ids = [f"{risk_group}{i}" for risk_group in "RS" for i in range(24)]
    tickets = []
    messages = []
    for i, account_id in enumerate(account_ids):
        error_code, sales_request = (
            (500, "ending the contract")
            if account_id[0] == "R"
            else (404, "more seats")
        )
        tickets.append(
            {
                "ticket_id": i,
                "account_id": account_id,
                "theme": themes[i % 3],
                "body": "Hello",
            }
        )
        tickets.append(
            {
                "ticket_id": 100 + i,
                "account_id": account_id,
                "theme": "sales",
                "body": sales_request,
            }
        )
        messages.append(
            {
                "message_id": i,
                "ticket_id": i,
                "body": f"{prefixes[i % 3]} error {error_code}!",
            }
        )
    source_dir = write_source_tables(
        tmp_path,
        raw_accounts=[{"account_id": account_id} for account_id in account_ids],
        raw_monthly_metrics=[
            metric_rows(
                account_id, 1, support_tickets=20 if account_id[0] == "R" else 0
            )[0]
            for account_id in account_ids
        ],
        raw_support_tickets=tickets,
        raw_ticket_messages=messages,
    )
    actual = rows_of(
        predictions.ticket_topic_discovery(spark, source_dir),
        "topic",
        "high_risk_accounts",
        "lift",
    )
    assert actual == [("error 500", 24, 2)]


@pytest.mark.parametrize("growth", [1, 2])
def test_partition_count_scales_with_text_volume(spark, monkeypatch, growth):
    # Each synthetic text has 10 characters and 3 seed phrases.
    monkeypatch.setattr(ticket_topics, "_CHARACTERS_PER_TASK", 20)
    monkeypatch.setattr(ticket_topics, "_USES_PER_TASK", 3)
    num_pairs = growth * max(16, spark.sparkContext.defaultParallelism)
    samples = [(50.0, "Slow login"), (5.0, "Dark theme")] * num_pairs
    scores = [(f"A{number}", score) for number, (score, _) in enumerate(samples)]
    tickets = [
        {"ticket_id": n, "account_id": f"A{n}", "body": body}
        for n, (_, body) in enumerate(samples)
    ]

    with patch.object(
        ticket_topics, "materialize", wraps=ticket_topics.materialize
    ) as materialize_spy:
        topics_df = ticket_topics.discover_topics(
            spark.createDataFrame(scores, "account_id string, risk_score double"),
            create_source_df(spark, "raw_support_tickets", tickets),
        )
    assert rows_of(topics_df, "topic", "accounts", "all_tickets", "lift") == [
        ("slow login", num_pairs, num_pairs, 2)
    ]
    plans = "".join(
        get_physical_plan(call.args[0]) for call in materialize_spy.call_args_list
    )
    repartitions = re.findall(
        r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert sorted(repartitions) == [
        (key, str(num_pairs)) for key in ("account_id", "ticket_id", "ticket_id")
    ]


def test_topics_correlate_with_risk_and_appear_in_example_tickets(
    spark, any_dir, large_dir
):
    texts_sql = "SELECT ticket_id, body FROM raw_support_tickets UNION SELECT ticket_id, body FROM raw_ticket_messages"
    bodies = dict(
        run_sql(
            any_dir,
            f"SELECT ticket_id, lower(string_agg(body, ' ')) FROM ({texts_sql}) GROUP BY 1",
        )
    )
    topics = predictions.ticket_topic_discovery(spark, any_dir).collect()
    assert all(
        word in bodies[row.example_ticket_id]
        for row in topics
        for word in row.topic.split()
    )
    assert all(row.lift > 1 and (row.theme_share or 0) <= 0.5 for row in topics)
    assert topics or any_dir != large_dir


def _build_markov_chain(source_dir):
    """Return the current accounts and a function that advances a segment's state distribution by one month."""
    transitions = defaultdict(dict)
    for segment, state, next_state, _, probability in run_sql(
        source_dir, build_query_sql("renewal_state_transitions")
    ):
        transitions[segment, state][next_state] = probability

    def step(segment, weights):
        next_weights = defaultdict(float)
        for state, weight in weights.items():
            for next_state, probability in transitions.get(
                (segment, state), {state: 1}
            ).items():
                next_weights[next_state] += weight * probability
        return {
            state: weight for state, weight in next_weights.items() if state != "lost"
        }

    columns = "account_id, segment, state, arr_usd::DOUBLE"
    return (
        _query_definition(
            source_dir, columns, "renewal_states", "month_start = latest_start"
        ),
        step,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "young_dir"])
def chain_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def young_dir(tmp_path):
    """Write a dataset where one segment has no observed transitions and another has no remaining accounts."""
    accounts = [{"account_id": "new"}, {"account_id": "gone", "segment": "legacy"}]
    metrics = [metric_rows("new", 1, None)[1], *metric_rows("gone", 100)]
    return write_source_tables(
        tmp_path, raw_accounts=accounts, raw_monthly_metrics=metrics
    )


def test_projection_matches_per_account_reference(spark, chain_dir):
    accounts, step = _build_markov_chain(chain_dir)
    expected = defaultdict(lambda: np.zeros(3))
    for _, segment, state, arr in accounts:
        weights = {state: 1.0}
        for horizon in range(1, 13):
            weights = step(segment, weights)
            survival_prob = sum(weights.values())
            flagged_prob = sum(
                weight
                for state_name, weight in weights.items()
                if state_name.endswith("/1")
            )
            expected[segment, horizon] += (
                survival_prob,
                flagged_prob,
                survival_prob * (arr or 0),
            )
    projection = rows_of(renewals.renewal_book_projection(spark, chain_dir))
    assert_same_rows(projection, [(*key, *totals) for key, totals in expected.items()])


def test_lifetime_value_matches_discounted_monthly_sum(spark, chain_dir):
    accounts, step = _build_markov_chain(chain_dir)
    discounted_months = defaultdict(float)
    for segment, state in {row[1:3] for row in accounts}:
        weights = {state: 1.0}
        for horizon in range(2500):
            discounted_months[segment, state] += 0.99**horizon * sum(weights.values())
            weights = step(segment, weights)
    expected = [
        (
            account_id,
            segment,
            state,
            arr,
            discounted_months[segment, state],
            arr and discounted_months[segment, state] * arr / 12,
        )
        for account_id, segment, state, arr in accounts
    ]
    assert_same_rows(
        rows_of(renewals.account_lifetime_value(spark, chain_dir)), expected
    )
