"""Small test datasets with hand-computed expected results. Each covers a boundary condition of its query and a null."""

from datetime import date, datetime

JAN, FEB, MAR, APR, MAY, JUN = (f"2024-{month:02}" for month in range(1, 7))
_ELEVEN_MONTH_GAP = [...] * 11
_HEALTHY_MEASURES = {"seats_purchased": 100, "active_seats": 55}
_EU_ADS = {"region": "EU", "acquisition_channel": "ads"}
_FEATURES = [
    {"feature_code": code, "product_area": "all", "is_key": code != "c"}
    for code in "abc"
]


def accounts(names, **values):
    """Build one account row per ID in ``names``, all with the same column values."""
    return [{"account_id": account_id, **values} for account_id in names]


def make_metric_history(account_id, *arr_by_month, **measures):
    """Build an account's monthly metric rows, starting in January 2024.

    An ARR of ``...`` skips the month and zero marks it inactive. A measure passed as a list has one value per month.
    """
    return [
        {
            "account_id": account_id,
            "metric_month": f"{2024 + index // 12}-{index % 12 + 1:02}",
            "arr_usd": arr,
            "active_flag": int(arr != 0),
            **{
                name: value[index] if isinstance(value, list) else value
                for name, value in measures.items()
            },
        }
        for index, arr in enumerate(arr_by_month)
        if arr is not ...
    ]


def _make_rows_with_ids(id_column, columns, rows, format_id=int):
    return [
        {
            id_column: format_id(row_number),
            "account_id": "A",
            **dict(zip(columns.split(), row)),
        }
        for row_number, row in enumerate(rows, 1)
    ]


def invoices(*rows):
    """Build invoice rows. ``account_id`` defaults to A."""
    return _make_rows_with_ids(
        "invoice_id",
        "invoice_date amount_usd days_to_pay discount_pct account_id",
        rows,
        "I{}".format,
    )


def ticket_rows(*rows):
    """Build support ticket rows. ``account_id`` defaults to A."""
    return _make_rows_with_ids(
        "ticket_id", "opened_at theme closed_at csat_score account_id", rows
    )


def event_rows(*rows):
    """Build usage event rows. ``account_id`` defaults to A."""
    return _make_rows_with_ids(
        "event_id", "event_at feature_code user_id account_id", rows
    )


def crm_edit_rows(*rows):
    """Build CRM account change rows. ``account_id`` defaults to A."""
    changes = _make_rows_with_ids(
        "change_id", "changed_at region segment owner_id account_id", rows
    )
    return [{**change, "received_at": change["changed_at"]} for change in changes]


def metric_change_rows(rows, received_at="2026-01-01", first_id=1, is_deleted=False):
    """Convert metric rows to change records by adding CDC metadata."""
    metadata = {
        "changed_at": received_at,
        "received_at": received_at,
        "is_deleted": is_deleted,
    }
    return [
        {**row, **metadata, "change_id": change_id}
        for change_id, row in enumerate(rows, first_id)
    ]


def _marketing_spend_rows(*rows):
    columns = (
        "spend_month region channel spend_usd leads_generated sql_generated".split()
    )
    return [dict(zip(columns, row)) for row in rows]


def _build_case(expected, metrics=(), **tables):
    """Return the source tables and expected rows for a test case.

    ``raw_accounts`` defaults to one row per account in ``metrics``, with null attributes.
    """
    default_accounts = accounts(dict.fromkeys(row["account_id"] for row in metrics))
    return {
        "raw_accounts": default_accounts,
        "raw_monthly_metrics": list(metrics),
        **tables,
    }, expected


_MARCH_SCORING_METRICS = make_metric_history(
    "A", ..., ..., 1, support_tickets=0
) + make_metric_history("B", ..., ..., 1)
_TABLES_WITH_YEAR_GAP = {
    "metrics": make_metric_history(
        "A", 40, 50, *_ELEVEN_MONTH_GAP, 75, renewal_due_in_days=90
    )
    + make_metric_history("B", 9, *_ELEVEN_MONTH_GAP, 10, 0)
    + make_metric_history("C", 5)
    + make_metric_history("D", ..., ..., *_ELEVEN_MONTH_GAP, 7),
    "raw_accounts": accounts("A", region="EU", segment="S")
    + accounts("B")
    + accounts("C", region="gone")
    + accounts("D", region="EU", segment="new")
    + accounts("E", region="never"),
}

CASES = {
    "cohort_sizes": _build_case(
        [(JAN, 2)],
        make_metric_history("A", 1, 1)
        + make_metric_history("B", 0)
        + make_metric_history("D", 1),
        raw_accounts=accounts("A", signup_date="2024-01-01")
        + accounts("BC", signup_date="2024-01-31")
        + accounts("D"),
    ),
    "marketing_rollup": _build_case(
        [(JAN, "EU", "ads", 20, 4, 2), (JAN, None, "ads", None, None, None)],
        raw_marketing_spend=_marketing_spend_rows(
            (JAN, "EU", "ads", 10, 2, 1),
            (JAN, "EU", "ads", 10, 2, 1),
            (JAN, None, "ads"),
        ),
    ),
    "seat_price_split": _build_case(
        [(FEB, None, 2, 70, 50, 30, -10)],
        make_metric_history("A", 100, 180, seats_purchased=[10, 15])
        + make_metric_history("B", 100, 90, seats_purchased=[None, 5])
        + make_metric_history("C", 100, 100, seats_purchased=[1, 2])
        + make_metric_history("D", 100, 0, seats_purchased=1),
    ),
    "winback_rates": _build_case(
        [(FEB, None, 2, 150, 1, 40, 0.5, 2)],
        make_metric_history("A", 100, 0, 0, 40) + make_metric_history("B", 50, 0, None),
    ),
    "cash_collection_curve": _build_case(
        [
            (JAN, 0, 1, 10, 0.1),
            (JAN, 1, 1, 20, 0.3),
            (JAN, 2, 1, 30, 0.6),
            (JAN, None, 1, 40, None),
        ],
        raw_invoices=invoices(
            *(
                ("2024-01-31", *row)
                for row in [(10, 0), (20, 30), (30, 31), (40, None), (-5, 1)]
            )
        ),
    ),
    "category_spellings": _build_case(
        [("region", "Eu", 0, 1, "EU"), ("region", "eu ", 1, 0, "EU")],
        raw_accounts=accounts("AB", region="EU")
        + accounts("C", region="eu ")
        + accounts("D"),
        raw_marketing_spend=_marketing_spend_rows((JAN, "Eu")),
    ),
    "revenue_retention": _build_case(
        [
            (JAN, None, None, None),
            (FEB, 300, 0.8333, 0.9),
            (APR, 340, 0, 0),
            (MAY, 0, None, None),
        ],
        make_metric_history("A", 100, 120, ..., 0)
        + make_metric_history("B", 200, 150, ..., 0)
        + make_metric_history("C", None, 70, ..., 0, 10),
    ),
    "subscription_spells": _build_case(
        [
            ("A", 1, JAN, FEB, 2, 10, None, "inactive"),
            ("A", 2, APR, APR, 1, 20, 20, "missing"),
            ("A", 3, JUN, JUN, 1, 30, 30, "ongoing"),
        ],
        make_metric_history("A", 10, None, 0, 20, ..., 30),
    ),
    "churn_survival_curve": _build_case(
        [(None, 1, 4, 1, 0.75), (None, 3, 2, 1, 0.375)],
        make_metric_history("A", 1, 1, 1, 1)
        + make_metric_history("B", 1, 0)
        + make_metric_history("C", ..., ..., 1, 1)
        + make_metric_history("D", 1, ..., 1)
        + make_metric_history("E", 0),
    ),
    "payment_terms_report": _build_case(
        [(JAN, None, 3, 1, 450, 0.175, -2, 10)],
        raw_accounts=accounts("A"),
        raw_invoices=invoices(
            *(
                ("2024-01-31", *row)
                for row in [
                    (100, -2, 0.1),
                    (300, 10, 0.2),
                    (50,),
                    (0, 99),
                    (9, 99, 0, "unknown"),
                ]
            )
        ),
    ),
    "channel_payback": _build_case(
        [(JAN, "EU", "ads", 100, 1, 70, 2), (FEB, "EU", "ads", 5, 0, 0, None)],
        raw_accounts=accounts("A", signup_date="2024-01-31", **_EU_ADS),
        raw_marketing_spend=_marketing_spend_rows(
            (JAN, "EU", "ads", 100), (FEB, "EU", "ads", 5), (JAN, None, "ads", 1)
        ),
        raw_invoices=invoices(
            ("2023-12-31", 500),
            ("2024-01-01", 60),
            ("2024-02-01", None),
            ("2024-03-01", 40),
            ("2024-04-01", -30),
        ),
    ),
    "scorecard_as_of": _build_case(
        [
            (JAN, "EU", "S", 1, 0, 0),
            (FEB, "US", "S", 1, 100, 100),
            (MAR, None, None, 1, 100, 0),
        ],
        make_metric_history("A", None, 100, 100, renewal_due_in_days=[0, 90, 91]),
        raw_accounts=accounts("A", region="EU", segment="S"),
        raw_account_changes=crm_edit_rows(
            ("2024-02-29T23:59:59.999999", "US", "S"),
            ("2024-03-01", "X"),
            ("2024-03-01",),
        ),
    ),
    "scorecard_cube": _build_case(
        [
            (
                JAN,
                level + region_bit,
                region,
                segment,
                channel,
                active,
                arr,
                arr,
                0,
                0,
                0,
                arr,
            )
            for level, segment, channel in [
                (0, "S", "ads"),
                (1, "S", None),
                (2, None, "ads"),
                (3, None, None),
            ]
            for region_bit, region, active, arr in [
                (0, "EU", 1, 100),
                (0, None, 1, 0),
                (4, None, 2, 100),
            ]
        ],
        make_metric_history("A", 100, renewal_due_in_days=90)
        + make_metric_history("B", None),
        raw_accounts=accounts("A", segment="S", **_EU_ADS)
        + accounts("B", segment="S", acquisition_channel="ads"),
    ),
    "risk_score_backtest": _build_case(
        [(None, 10, 2, 1, 0.5, 100), (None, None, 2, 0, 0, 0)],
        make_metric_history(
            "A", 90, 100, 100, 100, 0, support_tickets=0, renewal_due_in_days=90
        )
        + make_metric_history("B", 50)
        + make_metric_history("C", 50, support_tickets=2**63 - 1),
    ),
    "annual_revenue_retention": _build_case(
        [("2025-01", None, 3, 2, 400, 0.375, 0.5)],
        make_metric_history("A", 100, *_ELEVEN_MONTH_GAP, 150)
        + make_metric_history("B", 100, *_ELEVEN_MONTH_GAP, None)
        + make_metric_history("C", 200, *_ELEVEN_MONTH_GAP, 50)
        + make_metric_history("D", 0, 70),
    ),
    "growth_mix": _build_case(
        [
            (JAN, None, None, 150, 0, 0, 150, 1, False),
            (FEB, None, None, 15, 5, 10, 10, 0.75, True),
            (MAR, None, None, 0, 0, 0, 0, None, False),
        ],
        make_metric_history("A", 100, 90, 90)
        + make_metric_history("B", None, 15)
        + make_metric_history("C", 50, 55),
    ),
    "metric_month_gaps": _build_case(
        [("A", JAN, APR, 2, 10), ("B", MAR, None, 1, 5)],
        make_metric_history("A", 10, ..., ..., 20)
        + make_metric_history("B", 5, 5, 5)
        + make_metric_history("C", 0)
        + make_metric_history("D", None),
    ),
    "billing_reconciliation": _build_case(
        [
            ("A", FEB, "off_contract", 1200, 1, 104.01),
            ("A", MAR, "unbilled", 1200, 0, 0),
            ("A", APR, "no_subscription", None, 1, 5),
        ],
        make_metric_history("A", 1200, 1200, 1200, None),
        raw_invoices=invoices(
            ("2024-01-31", 104),
            ("2024-02-01", 104.01),
            ("2024-03-01", None),
            ("2024-04-01", 5),
        ),
    ),
    "renewal_outcomes": _build_case(
        [(JAN, None, 0, 2, 200, 1, 120, 0.6)],
        make_metric_history("A", 100, 120, renewal_due_in_days=30)
        + make_metric_history("B", 100, None, renewal_due_in_days=0)
        + make_metric_history("C", 100, 100, renewal_due_in_days=31)
        + make_metric_history("D", 100, 100),
    ),
    "usage_decline_alerts": _build_case(
        [(APR, "A", 9, 6, 3, 4, None)],
        make_metric_history("A", 1, 2, 3, 4, 5, active_seats=[9, 8, 7, 6, 6])
        + make_metric_history("B", 1, 1, 1, 1, active_seats=[9, None, 7, 6]),
    ),
    "cohort_retention_drop": _build_case(
        [(JAN, 10, 2, 1, 1), (FEB, 1, None, None, None)],
        [
            row
            for account_id in "ABCDEFGHZ"
            for row in make_metric_history(account_id, 1, 1, 1)
        ]
        + make_metric_history("I", 1, 1, 0)
        + make_metric_history("J", 1),
        raw_accounts=accounts("ABCDEFGHIJ", signup_date="2024-01-01")
        + accounts("Z", signup_date="2024-02-01"),
    ),
    "cohort_revenue_retention": _build_case(
        [
            (FEB, None, -1, 100, 10, 0.1),
            (FEB, None, 0, 100, 150, 1.5),
            (FEB, None, 1, 100, 0, 0),
        ],
        make_metric_history("A", 10, 150, None) + make_metric_history("B", 1, 1),
        raw_accounts=accounts("AC", signup_date="2024-02-29", initial_arr_usd=100)
        + accounts("B", signup_date="2024-02-01", initial_arr_usd=0),
    ),
    "account_lifetime_summary": _build_case(
        [
            ("A", None, 4, JAN, APR, 80, FEB, None, 3, 30, 20),
            ("B", None, 0, None, None, None, None, None, 0, 0, 0),
        ],
        make_metric_history("A", 50, 80, 80, None),
        raw_accounts=accounts("AB"),
        raw_invoices=invoices(("2024-01-01", 10, 0), (None, 20), ("2024-01-01", None)),
    ),
    "marketing_funnel": _build_case(
        [
            ("2024-Q1", None, 90, 10, 4, 1, 1, 0.4, 0.25, 90),
            ("2024-Q2", None, 0, 0, 0, 1, 0, None, None, None),
        ],
        make_metric_history("A", ..., ..., ..., ..., 1, **_HEALTHY_MEASURES),
        raw_accounts=accounts("A", signup_date="2024-03-31")
        + accounts("B", signup_date="2024-04-01")
        + accounts("C"),
        raw_marketing_spend=_marketing_spend_rows((MAR, "EU", None, 90, 10, 4)),
    ),
    "rolling_channel_activation": _build_case(
        [
            (JAN, "ads", 1, 1, 1, 1),
            (MAR, "ads", 2, 1, 0.5, 1),
            (APR, "ads", 2, 0, 0, 1),
            (APR, None, 1, 0, 0, 1),
        ],
        make_metric_history("A", 1, **_HEALTHY_MEASURES),
        raw_accounts=accounts("A", signup_date="2024-01-01", **_EU_ADS)
        + accounts("B", signup_date="2024-03-31", **_EU_ADS)
        + accounts("C", signup_date="2024-04-01", **_EU_ADS)
        + accounts("D", signup_date="2024-04-01"),
    ),
    "renewal_state_transitions": _build_case(
        [
            (None, "31-60 days/0", "0-30 days/1", 1, 0.5),
            (None, "31-60 days/0", "lost", 1, 0.5),
            (None, "181+ days/0", "181+ days/0", 1, 1),
        ],
        make_metric_history(
            "A", 1, 1, renewal_due_in_days=[31, 30], support_tickets=[7, 8]
        )
        + make_metric_history("B", 1, 0, renewal_due_in_days=60)
        + make_metric_history("C", 1, 1),
    ),
    "account_billing_ledger": _build_case(
        [
            ("I1", "A", date(2023, 1, 1), 10, 1, 10, 10),
            ("I2", "A", date(2023, 12, 31), None, 2, 10, 10),
            ("I3", "A", date(2024, 1, 1), -3, 3, 7, -3),
        ],
        raw_invoices=invoices(
            ("2023-01-01", 10), ("2023-12-31", None), ("2024-01-01", -3), (None, 99)
        ),
    ),
    "receivables_aging": _build_case(
        [
            (JAN, None, "0-30 days", 1, 10),
            (FEB, None, "31-60 days", 1, 10),
            (FEB, None, "0-30 days", 1, 5),
        ],
        raw_invoices=invoices(
            ("2024-01-01", 10, None), ("2024-01-01", 20, 30), ("2024-02-29", 5, 1)
        ),
    ),
    "invoice_monthly": _build_case(
        [
            ("A", JAN, 7, 0.1, 1.5),
            ("A", FEB, None, None, None),
            ("A", None, 1, None, None),
        ],
        raw_invoices=invoices(
            ("2024-01-01", 10, 1, 0.1),
            ("2024-01-31", -3, 2),
            ("2024-02-01",),
            (None, 1),
        ),
    ),
    "arr_concentration": _build_case(
        [(JAN, 11, 100, 0.98, 0.82, 1)],
        make_metric_history("A", 80)
        + make_metric_history("Z", None)
        + [
            row
            for account_id in "BCDEFGHIJK"
            for row in make_metric_history(account_id, 2)
        ],
    ),
    "account_history": _build_case(
        [
            (
                "A",
                1,
                None,
                "EU",
                None,
                None,
                datetime(2024, 1, 1),
                datetime(2024, 1, 3),
            ),
            ("A", 2, None, None, None, None, datetime(2024, 1, 3), None),
        ],
        raw_account_changes=crm_edit_rows(
            ("2024-01-01", "EU"),
            ("2024-01-02", "EU"),
            ("2024-01-03", "US"),
            ("2024-01-03",),
        ),
    ),
    "bridge_restatement": _build_case(
        [
            *[
                (JAN, f"{component}_arr_usd", None, 80, 80)
                for component in ("new", "ending")
            ],
            *[
                (JAN, f"{component}_arr_usd", None, 0, 0)
                for component in ("expansion", "contraction", "churn")
            ],
            *[
                (FEB, f"{component}_arr_usd", 0, 0, 0)
                for component in ("contraction", "churn")
            ],
            (FEB, "new_arr_usd", 100, 0, -100),
            (FEB, "expansion_arr_usd", 0, 20, 20),
            (FEB, "ending_arr_usd", 100, 100, 0),
        ],
        make_metric_history("A", ..., 100),
        raw_metric_changes=metric_change_rows(make_metric_history("A", 80)),
    ),
    "family_revenue_bridge": _build_case(
        [(JAN, 100, 0, 0, 0, 100, 1), (FEB, 0, 0, 0, 0, 100, 1)],
        make_metric_history("A", 100, 0)
        + make_metric_history("B", ..., 100)
        + make_metric_history("C", None),
        raw_account_links=accounts("B", parent_account_id="A") + accounts("C"),
    ),
    "renewal_exposure_by_owner": _build_case(
        [(None, 7, 1, 100, 1, 100), (None, None, 1, 0, 0, 0)],
        make_metric_history("A", 100, renewal_due_in_days=90, support_tickets=8)
        + make_metric_history("B", None, renewal_due_in_days=-1)
        + make_metric_history("C", 100),
        raw_account_changes=crm_edit_rows(
            ("2024-01-31T23:59:59", None, "moved", 7), ("2024-02-01", None, None, 8)
        ),
    ),
    "risk_ticket_themes": _build_case(
        [("A", 0, 3, 2, "a", 1), ("B", None, 0, 0, None, 0)],
        _MARCH_SCORING_METRICS,
        raw_support_tickets=ticket_rows(
            ("2023-12-31T23:59", "b"),
            ("2024-01-01", "b"),
            ("2024-03-31T23:59", "a", "2024-04-01"),
            ("2024-02-01",),
        ),
    ),
    "risk_feature_gaps": _build_case(
        [("A", 0, 3, 1, "b"), ("B", None, 0, 2, "a,b")],
        _MARCH_SCORING_METRICS,
        raw_usage_events=event_rows(
            ("2023-12-31T23:59", "b"),
            ("2024-01-01", "a"),
            ("2024-03-01", "B"),
            ("2024-03-01",),
        ),
        product_features=_FEATURES,
    ),
    "risk_score_history": _build_case(
        [
            (JAN, "A", 0, 6.3, 0, 0, 0, 6.3, None),
            (FEB, "A", 0.45, 14.4, 1.2, 18, 14, 48.1, 41.8),
            (MAR, "A", 0, None, 0, 0, 0, None, None),
        ],
        make_metric_history(
            *("A", 1, 1, 1),
            seats_purchased=100,
            active_seats=[45, 44, None],
            support_tickets=[7, 8, None],
            csat_score=[72, 71, None],
            renewal_due_in_days=[91, 90, None],
        ),
    ),
    "channel_long_term_health": _build_case(
        [(None, None, 4, 2, 1, 100, 130, 0.25)],
        make_metric_history("A", 120, csat_score=72)
        + make_metric_history("B", 10, csat_score=71.99)
        + make_metric_history("E", 1),
        raw_accounts=accounts("AC", signup_date="2023-01-31", initial_arr_usd=50)
        + accounts("BD", signup_date="2023-01-01")
        + accounts("E", signup_date="2023-02-01"),
    ),
    "spend_response_fit": _build_case(
        [("EU", "ads", 3, 1, -1, 1), ("EU", "fair", 1, None, None, None)],
        raw_accounts=accounts("A", signup_date="2024-02-01", **_EU_ADS)
        + accounts("BC", signup_date="2024-03-01", **_EU_ADS),
        raw_marketing_spend=_marketing_spend_rows(
            *(
                (month, "EU", "ads", spend_usd)
                for month, spend_usd in [
                    (JAN, 1000),
                    (FEB, 2000),
                    (MAR, 3000),
                    (APR, None),
                ]
            ),
            (JAN, "EU", "fair", 5),
        ),
    ),
    "weak_cohort_drivers": _build_case(
        [(JAN, 2, 0.5, True, 0.5, 100, 0.1, 0.6)],
        make_metric_history(
            "A",
            1,
            *[...] * 10,
            1,
            1,
            feature_adoption_pct=[0.5] * 11 + [0.7, 0.1],
            **_HEALTHY_MEASURES,
        )
        + make_metric_history("B", 0, feature_adoption_pct=0),
        raw_accounts=accounts("A", signup_date="2024-01-31", initial_arr_usd=100)
        + accounts("B", signup_date="2024-01-01"),
        raw_invoices=invoices(("2024-12-31", 1, 0, 0.1), ("2025-01-01", 1, 0, 0.9)),
    ),
    "monthly_usage_extract": _build_case(
        [(JAN, "A", 3, 1, 1, 0.5), (FEB, "A", 1, 0, 0, 0)],
        raw_usage_events=event_rows(
            ("2024-01-01", "a", 1),
            ("2024-01-02", "c", 1),
            ("2024-01-31T23:59", "B"),
            ("2024-02-01",),
        ),
        product_features=_FEATURES,
    ),
    "monthly_support_extract": _build_case(
        [(JAN, "A", 3, 1, 70.01, 1.5), (FEB, "A", 1, 1, None, None)],
        raw_support_tickets=ticket_rows(
            ("2024-01-01", None, "2024-01-01T01:00", 70),
            ("2024-01-01", None, "2024-01-01T02:00", 70.01),
            ("2024-01-31T23:59",),
            ("2024-02-01",),
        ),
    ),
    "kpi_summary": _build_case(
        [("2025-02", 2, 2, 2, 82, 75, 7, 10)], **_TABLES_WITH_YEAR_GAP
    ),
    "segment_exposure": _build_case(
        [
            (1, "2025-02", "S", 75, 75, None, 1.5),
            (2, "2025-02", None, 0, 0, None, 0),
            (3, "2025-02", "new", 7, 0, None, None),
        ],
        **_TABLES_WITH_YEAR_GAP,
    ),
    "region_watchlist": _build_case(
        [
            (1, "2025-02", "EU", 2, 82, None, None, None, None, 75, 1.64),
            (2, "2025-02", None, 0, 0, None, None, None, None, 0, 0),
        ],
        **_TABLES_WITH_YEAR_GAP,
    ),
    "reported_usage_audit": _build_case(
        [
            (JAN, "A", "active_seats", 1, 1, 0, "agrees"),
            (JAN, "B", "active_seats", None, 0, None, "not_reported"),
            (JAN, "C", "active_seats", None, 0, None, "no_metrics_row"),
            (FEB, "A", "support_tickets", 1, 2, -1, "under_reported"),
            (FEB, "B", "support_tickets", 3, 0, 3, "over_reported"),
        ],
        make_metric_history("A", 1, 1, 1, active_seats=1, support_tickets=1)
        + make_metric_history("B", 0, 0, support_tickets=3),
        raw_accounts=[],
        raw_usage_events=event_rows(
            ("2024-01-01", "a", 5),
            ("2024-01-31T23:59", "b", 5),
            ("2024-01-01", "a", None, "C"),
        ),
        raw_support_tickets=ticket_rows(
            ("2024-02-01",),
            ("2024-02-29T23:59",),
            ("2024-03-01", None, None, None, None),
        ),
    ),
    "feed_warehouse_build": _build_case(
        [
            (JAN, None, "S", "181+ days", 1, 100, 0.9, 0.9, 90, 9, 1),
            (FEB, None, "S", "181+ days", 1, 100, 0.1, 0.5, 90, 9, 1),
            (MAR, None, "S", "181+ days", 1, 100, 0.9, 0.9, 72, 1, 0),
            (FEB, "US", None, "181+ days", 1, 7, 0, 0, 50, None, 1),
            (MAR, "US", None, "181+ days", 1, 7, 1, None, None, 0, 0),
        ],
        make_metric_history(
            *("A", 100, 100, 100, 100),
            **{"seats_purchased": 10, "active_seats": 9, "feature_adoption_pct": 0.9},
            **{"support_tickets": 9, "csat_score": 90},
        ),
        raw_accounts=accounts("A", region="EU"),
        raw_account_changes=crm_edit_rows(
            ("2025-01-01", None, "S"), ("2025-01-01", "US", None, None, "N")
        ),
        raw_metric_changes=metric_change_rows(
            make_metric_history(
                "N", ..., 7, 7, seats_purchased=2, active_seats=2, csat_score=50
            )
        )
        + metric_change_rows(
            make_metric_history("A", ..., ..., ..., 1), first_id=9, is_deleted=True
        ),
        raw_usage_events=event_rows(
            ("2024-02-01", "a", 1), ("2024-02-01", "a", 1, "stranger")
        ),
        raw_support_tickets=ticket_rows(("2024-03-31T23:59", None, None, 72)),
        product_features=_FEATURES,
    ),
    "warehouse_release": _build_case(
        [
            (*counts, 0, "candidate")
            for counts in [
                ("cohort_retention", 0, 0, 0, 2),
                ("revenue_bridge", 0, 0, 1, 1),
                ("region_scorecard", 2, 2, 0, 0),
                ("segment_performance", 0, 0, 1, 1),
                ("channel_efficiency", 0, 0, 0, 0),
                ("renewal_windows", 2, 2, 0, 0),
                ("at_risk_accounts", 0, 0, 1, 0),
            ]
        ],
        make_metric_history("A", 100, 100),
        raw_accounts=accounts("A", signup_date="2024-01-01"),
        raw_account_changes=crm_edit_rows(("2025-01-01", "EU")),
        raw_metric_changes=metric_change_rows(make_metric_history("A", ..., 100.01)),
    ),
    "stored_warehouse_review": _build_case(
        [
            ("check", "retention_bounds", "cohort_retention", 2, FEB, 0, None),
            ("check", "negative_movements", "revenue_bridge", 2, FEB, 0, None),
            ("check", "segment_coverage", "segment_performance", 4, FEB, 1, None),
            ("check", "intervention_counts", "renewal_windows", 3, FEB, 0, None),
            ("question", "best_cohorts", "cohort_retention", 2, FEB, 1, "2023-08"),
            ("question", "region_exposure", "region_scorecard", 2, FEB, 1, ""),
            ("question", "efficient_channels", "channel_efficiency", 0, None, 0, None),
            ("question", "accounts_to_review", "at_risk_accounts", 1, FEB, 1, "A"),
            ("question", "segment_exposure", "segment_performance", 4, FEB, 2, "S"),
            (
                "question",
                "renewal_interventions",
                "renewal_windows",
                3,
                FEB,
                1,
                "|S|61-90 days",
            ),
        ],
        make_metric_history("A", 100, 100, renewal_due_in_days=90)
        + make_metric_history("B", 5, 0),
        raw_accounts=accounts("A", segment="S", signup_date="2023-08-31")
        + accounts("B"),
    ),
}
