"""Data quality checks and recurring business questions that analysts run against the stored marts."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.concurrency import run_concurrently_by_name
from arrbook.functions.frames import union_by_name
from arrbook.operators import quality, questions
from arrbook.operators.channels import CAMPAIGN_KEY
from arrbook.operators.renewals import RENEWAL_GROUP_KEY
from arrbook.operators.selection import row_key
from arrbook.warehouse.marts import MARTS, Marts
from arrbook.warehouse.store import ANSWERS, QUARANTINE, Warehouse


class Check(NamedTuple):
    """A data quality check: the mart to validate and the operator that flags violations."""

    mart: str
    mark: Callable[[DataFrame], DataFrame]


class Question(NamedTuple):
    """A business question: the mart to query, the operator that computes the answer, and the answer's key columns."""

    mart: str
    answer: Callable[[DataFrame], DataFrame]
    key: Sequence[str]


CHECKS = {
    "retention_bounds": Check("cohort_retention", quality.check_retention_bounds),
    "negative_movements": Check("revenue_bridge", quality.check_negative_movements),
    "segment_coverage": Check("segment_performance", quality.check_segment_coverage),
    "intervention_counts": Check("renewal_windows", quality.check_intervention_counts),
}

QUESTIONS = {
    "best_cohorts": Question(
        "cohort_retention", questions.best_cohorts, ["cohort_month"]
    ),
    "region_exposure": Question(
        "region_scorecard", questions.region_exposure, ["region"]
    ),
    "efficient_channels": Question(
        "channel_efficiency", questions.efficient_channels, CAMPAIGN_KEY
    ),
    "accounts_to_review": Question(
        "at_risk_accounts", questions.accounts_to_review, ["account_id"]
    ),
    "segment_exposure": Question(
        "segment_performance", questions.segment_exposure, ["segment"]
    ),
    "renewal_interventions": Question(
        "renewal_windows", questions.renewal_interventions, RENEWAL_GROUP_KEY
    ),
}


def run_checks(warehouse: Warehouse, marts: Marts | None = None) -> DataFrame:
    """Run all checks, quarantine violations and return one summary row per check. Violations do not abort the run.

    Validates ``marts`` if provided, otherwise the marts stored in the warehouse.
    """

    def run_check(name: str) -> DataFrame:
        mart, flag_violations = CHECKS[name]
        flagged_df = flag_violations(marts[mart] if marts else warehouse.table(mart))
        warehouse.replace(name, quality.filter_violations(flagged_df), QUARANTINE)
        return quality.summarize_check(name, flagged_df)

    return union_by_name(
        run_concurrently_by_name(warehouse.spark, CHECKS, run_check).values()
    )


def answer_questions(warehouse: Warehouse) -> DataFrame:
    """Write each question's full answer and return the position and key of every written row."""
    marts = warehouse.register_views(MARTS)
    return union_by_name(
        run_concurrently_by_name(
            warehouse.spark, QUESTIONS, partial(_write_answer, warehouse, marts)
        ).values()
    )


def review_warehouse(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks and questions read-only against an existing warehouse and return one summary row for each.

    Violations and answers are written to ``output_dir``. No source tables are required.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output = Warehouse(spark, output_dir)
    if missing := [name for name in MARTS if not warehouse.has(name)]:
        raise FileNotFoundError(
            f"The warehouse {warehouse_dir} lacks the mart {' and '.join(missing)}"
        )
    marts = warehouse.register_views(MARTS)

    def run_and_summarize(name: str) -> DataFrame:
        if name in CHECKS:
            kind = "check"
            mart = CHECKS[name].mart
            first_key = F.lit(None).cast("string")
            results = output.replace(
                name,
                quality.filter_violations(CHECKS[name].mark(marts[mart])),
                QUARANTINE,
            )
        else:
            kind = "question"
            mart = QUESTIONS[name].mart
            first_key = F.expr("if(list_position = 1, row_key, NULL)")
            results = _write_answer(output, marts, name)
        month = F.col(
            "metric_month" if "metric_month" in marts[mart].columns else "cohort_month"
        )
        results = results.select(
            F.lit(True).alias("is_result"), first_key.alias("first_key")
        )
        return union_by_name([marts[mart].select(month.alias("month")), results]).agg(
            F.lit(kind).alias("item_kind"),
            F.lit(name).alias("item_name"),
            F.lit(mart).alias("mart_name"),
            F.count_if(F.isnull("is_result")).alias("mart_rows"),
            F.max("month").alias("latest_month"),
            F.count("is_result").alias("result_rows"),
            F.max("first_key").alias("first_row_key"),
        )

    return union_by_name(
        run_concurrently_by_name(
            spark, [*CHECKS, *QUESTIONS], run_and_summarize
        ).values()
    )


def _write_answer(output: Warehouse, marts: Marts, name: str) -> DataFrame:
    question = QUESTIONS[name]
    answer_df = output.replace(name, question.answer(marts[question.mart]), ANSWERS)
    return answer_df.select(
        F.lit(name).alias("question_name"),
        "list_position",
        row_key(question.key).alias("row_key"),
    )
