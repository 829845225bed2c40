"""Schema definitions for all source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()
_MONEY = DecimalType(18, 2)
_SHARE = DecimalType(9, 4)
_RATING = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_METRIC_COLUMNS = {
    "metric_month": _TEXT,
    "account_id": _TEXT,
    "arr_usd": _MONEY,
    "active_flag": _INT,
    "seats_purchased": _LONG,
    "active_seats": _LONG,
    "feature_adoption_pct": _SHARE,
    "support_tickets": _LONG,
    "csat_score": _RATING,
    "renewal_due_in_days": _INT,
}
_CHANGE_COLUMNS = {"change_id": _LONG, "changed_at": _INSTANT, "received_at": _INSTANT}

SCHEMAS = {
    "raw_accounts": _build_schema(
        account_id=_TEXT,
        account_name=_TEXT,
        region=_TEXT,
        segment=_TEXT,
        acquisition_channel=_TEXT,
        signup_date=_DATE,
        initial_arr_usd=_MONEY,
    ),
    "raw_monthly_metrics": _build_schema(**_METRIC_COLUMNS),
    "raw_invoices": _build_schema(
        invoice_id=_TEXT,
        account_id=_TEXT,
        invoice_date=_DATE,
        amount_usd=_MONEY,
        discount_pct=_SHARE,
        days_to_pay=_INT,
    ),
    "raw_marketing_spend": _build_schema(
        spend_month=_TEXT,
        region=_TEXT,
        channel=_TEXT,
        spend_usd=_MONEY,
        leads_generated=_LONG,
        sql_generated=_LONG,
    ),
    "raw_extract_lines": _build_schema(
        line_id=_LONG,
        source_table=_TEXT,
        file_name=_TEXT,
        line_no=_LONG,
        line_text=_TEXT,
    ),
    "raw_metric_changes": _build_schema(
        **_CHANGE_COLUMNS, is_deleted=_FLAG, **_METRIC_COLUMNS
    ),
    "raw_account_changes": _build_schema(
        **_CHANGE_COLUMNS,
        account_id=_TEXT,
        account_name=_TEXT,
        region=_TEXT,
        segment=_TEXT,
        owner_id=_LONG
    ),
    "raw_account_links": _build_schema(account_id=_TEXT, parent_account_id=_TEXT),
    "raw_support_tickets": _build_schema(
        ticket_id=_LONG,
        account_id=_TEXT,
        opened_at=_INSTANT,
        closed_at=_INSTANT,
        theme=_TEXT,
        csat_score=_RATING,
        body=_TEXT,
    ),
    "raw_ticket_messages": _build_schema(
        message_id=_LONG,
        ticket_id=_LONG,
        sent_at=_INSTANT,
        received_at=_INSTANT,
        body=_TEXT,
    ),
    "raw_usage_events": _build_schema(
        event_id=_LONG,
        account_id=_TEXT,
        user_id=_LONG,
        feature_code=_TEXT,
        event_at=_INSTANT,
        received_at=_INSTANT,
    ),
    "product_features": _build_schema(
        feature_code=_TEXT, product_area=_TEXT, is_key=_FLAG
    ),
}

# Non-nullable columns of the four core extracts that the marts are built from.
REQUIRED_COLUMNS = {
    "raw_accounts": ("account_id",),
    "raw_monthly_metrics": ("metric_month", "account_id"),
    "raw_invoices": ("invoice_id",),
    "raw_marketing_spend": ("spend_month",),
}
CORE_SOURCES = tuple(REQUIRED_COLUMNS)

# Marketing spend has no primary key: identical rows are separate bookings, not duplicates.
PRIMARY_KEYS = {
    name: columns
    for name, columns in REQUIRED_COLUMNS.items()
    if name != "raw_marketing_spend"
}
