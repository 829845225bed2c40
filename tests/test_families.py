"""Check account root resolution against a reference traversal of the parent links."""

import random

from arrbook.operators.families import resolve_account_roots
from tests.support import rows_of, create_source_df


def _traverse_to_root(parents, account):
    path = [account]
    while (parent := parents.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    root = path[-1] if parent is None else min(path[path.index(parent) :])
    return account, root, path.index(root), parent is not None


def test_resolves_roots_for_long_chains_and_cycles(spark):
    rng, parents = random.Random(3), {}
    ids = iter(rng.sample([f"{number:04}" for number in range(2000)], 2000))
    for cycle_length in (0, 1, 2, 3, 4, 8, 17, 64):
        for tail_length in (0, 1, 5, 70):
            chain = [next(ids) for _ in range(tail_length + max(cycle_length, 1))]
            parents.update(
                zip(chain, [*chain[1:], chain[tail_length] if cycle_length else None])
            )
    accounts = [account for account in parents if rng.random() < 0.9] + ["unlinked"]

    roots_df = resolve_account_roots(
        create_source_df(
            spark, "raw_accounts", [{"account_id": account} for account in accounts]
        ),
        spark.createDataFrame(
            parents.items(), "account_id string, parent_account_id string"
        ),
    )
    assert rows_of(roots_df) == sorted(
        _traverse_to_root(parents, account) for account in accounts
    )
