"""Tests that solver iterations shuffle values but not links, even with a skewed node or pool."""

import numpy as np
import pytest

from tallyhouse.operators import solver
from tallyhouse.session import temporary_settings
from tallyhouse.sources.literals import create_small_df
from tests.support import shuffles, collect_tuples


def test_iterations_do_not_shuffle_links_and_salting_preserves_solution(
    spark, monkeypatch
):
    links = [(node, 0, 0.5) for node in range(6)] + [
        (0, pool, 1.0) for pool in range(1, 6)
    ]
    original_through_pools = solver._through_pools
    recorded_shuffles = []

    def record_shuffles(*dfs):
        inflows = original_through_pools(*dfs)
        recorded_shuffles.extend(shuffles(inflows))
        return inflows

    monkeypatch.setattr(solver, "_through_pools", record_shuffles)
    monkeypatch.setattr(solver, "LINKS_PER_TASK", 2)
    equations = spark.range(7).selectExpr(
        "id AS node", "9D AS own", "1D AS target", "1e-9 AS tolerance"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = create_small_df(spark, links, "node long, pool long, weight double")
        solution = dict(
            collect_tuples(
                solver.solve_pooled_system(equations, links_df).select("node", "value")
            )
        )

    weights = np.zeros((7, 6))
    for node, pool, weight in links:
        weights[node, pool] = weight
    expected = np.linalg.solve(9 * np.eye(7) - weights @ weights.T, np.ones(7))
    assert solution == pytest.approx(dict(enumerate(expected)))
    assert recorded_shuffles and not any(
        "weight" in columns for columns, _ in recorded_shuffles
    )
