"""Per-segment Markov chain over renewal and health states, for ARR projection and lifetime value.

Spark aggregates all account-months with :func:`arrbook.operators.renewals.count_state_transitions` to at most
120 rows per segment. The matrices are small, so the linear algebra runs in one task per segment.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.functions.frames import join_null_safe
from arrbook.functions.signals import is_active
from arrbook.operators.lookups import broadcast_if_small
from arrbook.operators.renewals import renewal_state

MONTHLY_DISCOUNT_FACTOR = 0.99


def project_book(transitions: DataFrame, horizon: int = 12) -> DataFrame:
    """Project the expected retained accounts and ARR for each future month, assuming no new accounts."""

    def project(
        transition_matrix: np.ndarray, state_totals: pd.DataFrame
    ) -> pd.DataFrame:
        needs_intervention = state_totals.index.str.endswith("/1")
        accounts = state_totals["accounts"].to_numpy()
        arr = state_totals["arr_usd"].to_numpy()
        rows = []
        for months_ahead in range(1, horizon + 1) if accounts.any() else ():
            accounts = accounts @ transition_matrix
            arr = arr @ transition_matrix
            rows.append(
                (
                    months_ahead,
                    accounts.sum(),
                    accounts[needs_intervention].sum(),
                    arr.sum(),
                )
            )
        return pd.DataFrame(rows, columns=range(4))

    schema = """
        months_ahead int, expected_accounts double, expected_intervention_accounts double,
        expected_arr_usd double
    """
    return _apply_per_segment(transitions, project, schema)


def estimate_lifetime_value(
    current: DataFrame,
    transitions: DataFrame,
    discount: float = MONTHLY_DISCOUNT_FACTOR,
) -> DataFrame:
    """Estimate each active account's expected discounted months until churn and its lifetime value."""

    def solve(
        transition_matrix: np.ndarray, state_totals: pd.DataFrame
    ) -> pd.DataFrame:
        months = np.linalg.solve(
            np.eye(len(state_totals)) - discount * transition_matrix,
            np.ones(len(state_totals)),
        )
        return pd.DataFrame(zip(state_totals.index, months))

    lifetimes = _apply_per_segment(
        transitions, solve, "current_state string, discounted_months double"
    )
    accounts = current.where(is_active()).select(
        "account_id", "segment", renewal_state().alias("current_state"), "arr_usd"
    )
    joined = join_null_safe(
        accounts, broadcast_if_small(lifetimes), ["segment", "current_state"], "inner"
    )
    return joined.withColumn(
        "lifetime_value_usd", F.col("discounted_months") * F.col("arr_usd") / 12
    )


def _apply_per_segment(
    transitions: DataFrame,
    func: Callable[[np.ndarray, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each segment's transition matrix and its current accounts and ARR per state.

    The matrix excludes ``lost``, so its rows may sum to less than 1. A state with no observed outgoing
    transitions is treated as absorbing. The columns ``func`` returns are matched to ``schema`` by position.
    The functions are closures, so executors do not need this package installed.
    """

    def process_segment(segment_pdf: pd.DataFrame) -> pd.DataFrame:
        states = sorted(segment_pdf["from_state"].unique())
        is_current = segment_pdf["to_state"].isna()
        state_totals = segment_pdf[is_current].set_index("from_state")[
            ["accounts", "arr_usd"]
        ]
        counts = segment_pdf[~is_current].pivot(
            index="from_state", columns="to_state", values="accounts"
        )
        probs = counts.div(counts.sum(axis=1), axis=0).reindex(
            index=states, columns=states
        )
        transition_matrix = np.nan_to_num(probs.to_numpy(dtype=float)) + np.diag(
            ~np.isin(states, list(counts.index))
        )
        result = func(transition_matrix, state_totals.reindex(states, fill_value=0))
        result.insert(0, -1, segment_pdf["segment"].iloc[0])
        return result

    prepared = transitions.withColumn("arr_usd", F.col("arr_usd").cast("double"))
    return prepared.groupBy("segment").applyInPandas(
        process_segment, f"segment string, {schema}"
    )
