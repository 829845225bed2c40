"""Corporate families: root accounts resolved from the CRM parent hierarchy, and revenue per family."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.signals import is_paying
from arrbook.operators.facts import distinct_metrics
from arrbook.operators.lookups import find_hot_keys, salted_join
from arrbook.operators.revenue import bridge_from_balances
from arrbook.sources.scratch import materialize


def resolve_account_roots(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every account with the root id of its parent chain and its depth below that root.

    Chains may be of any length and pass through ids that are not accounts. If a chain reaches a cycle, the
    smallest id in the cycle is the root.
    """
    parents = links.filter(F.col("parent_account_id").isNotNull())
    paths = _resolve_parent_chains(parents)
    cyclic_paths = paths.filter("reaches_loop")
    # A path may traverse a cycle before the cycle is detected, inflating its depth. Dropping the root's own link
    # breaks the cycle, so resolving the chains again gives the true depths.
    non_root_paths = cyclic_paths.filter(F.col("account_id") != F.col("reached"))
    depths = _resolve_parent_chains(
        parents.join(non_root_paths, "account_id", "left_semi")
    ).select("account_id", "links")
    resolved = union_by_name(
        [
            paths.filter(~F.col("reaches_loop")),
            cyclic_paths.drop("links").join(depths, "account_id", "left"),
        ]
    )
    return accounts.join(resolved, "account_id", "left").select(
        "account_id",
        F.coalesce("reached", "account_id").alias("root_account_id"),
        F.coalesce("links", F.lit(0)).cast("int").alias("link_depth"),
        F.coalesce("reaches_loop", F.lit(False)).alias("reaches_loop"),
    )


def with_family_sizes(roots: DataFrame) -> DataFrame:
    """Add ``family_accounts``. Aggregating and joining back avoids a skewed window partition for a large family."""
    members = materialize(roots)
    root_col = "root_account_id"
    sizes = members.groupBy(root_col).agg(F.count("*").alias("family_accounts"))
    joined = salted_join(
        members,
        sizes,
        root_col,
        find_hot_keys(members, root_col),
        spread_by="account_id",
    )
    return joined.select(*roots.columns, "family_accounts")


def family_revenue_bridge(roots: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the revenue bridge at family level, so ARR moving within a family counts as neither churn nor new."""
    family_months = (
        distinct_metrics(metrics)
        .join(roots, "account_id")
        .groupBy(F.col("root_account_id").alias("account_id"), "metric_month")
        .agg(F.sum("arr_usd").alias("arr_usd"))
    )
    return bridge_from_balances(
        family_months, F.count_if(is_paying()).alias("paying_families")
    )


def _resolve_parent_chains(parents: DataFrame) -> DataFrame:
    """Resolve each parent chain by pointer doubling, in O(log n) iterations for a longest chain of n links.

    Each path tracks the id it has ``reached``, the number of ``links`` traversed and the ``smallest`` id visited.
    """
    paths = parents.select(
        "account_id",
        F.col("parent_account_id").alias("reached"),
        F.lit(1).cast("bigint").alias("links"),
        F.col("parent_account_id").alias("smallest"),
        F.lit(False).alias("reaches_loop"),
        F.lit(False).alias("is_finished"),
    )
    finished = paths.limit(0)
    while hot_keys := find_hot_keys(paths, "reached"):
        extended = materialize(_extend_paths(paths, paths.union(finished), hot_keys))
        finished = finished.union(extended.filter("is_finished"))
        paths = extended.filter(~F.col("is_finished"))
    return finished


def _extend_paths(
    paths: DataFrame, known_paths: DataFrame, hot_keys: list[str | None]
) -> DataFrame:
    """Extend each path with the known path that starts at the id it has reached.

    If both halves have the same smallest id, the path has visited that id twice with nothing smaller in between,
    so it is the root of a cycle. The join is salted because a large family's paths converge on its root at once.
    """
    next_paths = known_paths.select(
        F.col("account_id").alias("reached"),
        F.struct(*known_paths.columns[1:]).alias("onward"),
    )
    is_at_root = F.col("onward").isNull()
    closes_cycle = ~F.col("onward.is_finished") & (
        F.col("smallest") == F.col("onward.smallest")
    )
    return salted_join(
        paths, next_paths, "reached", hot_keys, spread_by="account_id"
    ).select(
        "account_id",
        F.coalesce(
            F.when(closes_cycle, F.col("smallest")), "onward.reached", "reached"
        ).alias("reached"),
        (F.col("links") + F.coalesce("onward.links", F.lit(0))).alias("links"),
        F.least("smallest", "onward.smallest").alias("smallest"),
        (~is_at_root & (closes_cycle | F.col("onward.reaches_loop"))).alias(
            "reaches_loop"
        ),
        (is_at_root | closes_cycle | F.col("onward.is_finished")).alias("is_finished"),
    )
