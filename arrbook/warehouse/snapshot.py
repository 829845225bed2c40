"""Build and publish the nested JSON snapshot that feeds the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from arrbook.functions.frames import union_by_name
from arrbook.operators import watchlists
from arrbook.sources import files
from arrbook.warehouse.marts import Marts, reporting_month
from arrbook.warehouse.store import REPORTS, Warehouse

FILE_NAME = "dashboard_snapshot.json"


def build_kpi_summary(marts: Marts) -> DataFrame:
    """Build the KPI summary from the stored marts."""
    totals = [
        marts["region_scorecard"],
        marts["segment_performance"].select("metric_month", "segment"),
        marts["revenue_bridge"],
    ]
    return watchlists.kpi_summary(union_by_name(totals))


def build_snapshot(marts: Marts) -> DataFrame:
    """Build a single nested row with the latest month, the KPI summary and six ranked lists."""
    month = reporting_month(marts)
    ranked_lists = {
        "region_watchlist": watchlists.region_watchlist(marts["region_scorecard"]),
        "segment_watchlist": watchlists.segment_watchlist(marts["segment_performance"]),
        "cohort_retention_focus": watchlists.cohort_focus(marts["cohort_retention"]),
        "channel_efficiency": watchlists.channel_focus(marts["channel_efficiency"]),
        "renewal_focus": watchlists.renewal_focus(marts["renewal_windows"], month),
        "risk_queue": watchlists.risk_queue(marts["at_risk_accounts"]),
    }
    kpis = build_kpi_summary(marts)
    summary = kpis.select(
        "latest_month", F.struct(*kpis.drop("latest_month").columns).alias("summary")
    )
    sections = union_by_name(
        [summary, *(_collect_as_array(name, df) for name, df in ranked_lists.items())]
    )
    return sections.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in sections.columns)
    )


def publish_snapshot(warehouse: Warehouse, marts: Marts) -> DataFrame:
    """Overwrite the JSON snapshot, preserving null fields, and read it back as a DataFrame."""
    snapshot_df = build_snapshot(marts)
    json_column = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "pretty": "true"}
    )
    location = warehouse.path(REPORTS, FILE_NAME)
    files.write_text(
        warehouse.spark, location, snapshot_df.select(json_column).first()[0] + "\n"
    )
    return warehouse.spark.read.schema(snapshot_df.schema).json(
        location, multiLine=True, mode="FAILFAST"
    )


def flatten_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Flatten the snapshot to one row per leaf value for tabular tools. An empty book yields no rows."""
    leaves = F.concat(*map(_section_leaves, snapshot_df.schema))
    return snapshot_df.filter(F.col("latest_month").isNotNull()).select(
        F.inline(leaves)
    )


def _collect_as_array(name: str, ranked_df: DataFrame) -> DataFrame:
    """Collect a top-k list into a single row holding an array of structs ordered by ``list_position``."""
    record = F.struct(*ranked_df.drop("list_position").columns).alias("record")
    return ranked_df.agg(
        F.sort_array(F.collect_list(F.struct("list_position", record)))["record"].alias(
            name
        )
    )


def _section_leaves(member: StructField) -> Column:
    """Return the leaf values of a top-level field, treating a scalar or struct as a single-record array."""
    if isinstance(member.dataType, ArrayType):
        records, fields = F.col(member.name), member.dataType.elementType.fields
    elif isinstance(member.dataType, StructType):
        records, fields = F.array(member.name), member.dataType.fields
    else:
        records, fields = F.array(F.struct(member.name)), [member]

    def flatten_record(record: Column, index: Column) -> Column:
        return F.array(
            *(
                _leaf_struct(member.name, index + 1, field, record[field.name])
                for field in fields
            )
        )

    return F.flatten(F.transform(records, flatten_record))


def _leaf_struct(
    section: str, position: Column, field: StructField, value: Column
) -> Column:
    text, number = (
        (value, F.lit(None))
        if isinstance(field.dataType, StringType)
        else (F.lit(None), value)
    )
    return F.struct(
        F.lit(section).alias("section"),
        position.alias("list_position"),
        F.lit(field.name).alias("field_name"),
        text.cast("string").alias("text_value"),
        number.cast("double").alias("number_value"),
    )
