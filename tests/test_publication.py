"""Hidden counts cannot be worked out, by linear algebra, and none is hidden without need."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.operators.disclosure import deducible, hide_cells
from cohortlens.plans.publication import TOTAL, publishable_client_counts, publishable_counts


def follows(rows: list[set[int]], n_columns: int) -> set:
    """Hidden cells with one value in all tables that agree with the shown ones; the last row and column are totals."""
    cells = [(r, c) for r, hidden in enumerate(rows) for c in sorted(hidden)]
    if not cells:
        return set()
    sums = np.zeros((len(rows) + n_columns, len(cells)))
    for i, (r, c) in enumerate(cells):
        sums[r, i] = -1 if c == n_columns - 1 else 1
        sums[len(rows) + c, i] = -1 if r == len(rows) - 1 else 1
    rank = np.linalg.matrix_rank(sums)
    free = np.linalg.svd(sums)[2][rank:]
    return {cell for i, cell in enumerate(cells) if not (np.abs(free[:, i]) > 1e-9).any()}


def check(hidden: list[set[int]], small: list[set[int]], n_columns: int) -> None:
    assert not follows(hidden, n_columns)
    for row, cells in enumerate(hidden):
        assert small[row] <= cells
        for extra in cells - small[row]:
            shown = [set(c) - ({extra} if r == row else set()) for r, c in enumerate(hidden)]
            assert follows(shown, n_columns)


def test_hiding_is_safe_and_minimal():
    rng = random.Random(5)
    for _ in range(150):
        n_rows, n_columns = rng.randint(2, 7), rng.randint(2, 5)
        small = [{c for c in range(n_columns) if rng.random() < rng.choice([0.1, 0.4])} for _ in range(n_rows)]
        assert deducible(small) == follows(small, n_columns)
        check(hide_cells(small, n_columns), small, n_columns)
    assert hide_cells([set(), set(), set()], 3) == [set(), set(), set()]


@pytest.mark.parametrize("providers", [1, 3, 60])
def test_published_counts(spark, providers):
    """Made-up clients; with many providers most follow the choice for their kind."""
    rng = random.Random(providers)
    rows = [(f"p{p:02}", kind) for p in range(providers) for kind in ("a", "b", "c") for _ in range(rng.choice([0, 5, 11, 20, 30]) + (kind == "a"))]
    table = {(r[0], r[1]): r[2] for r in publishable_counts(spark.createDataFrame([*rows, (None, "a"), ("p", None)], "who string, kind string"), "who", "kind").collect()}
    names, kinds = [*sorted({who for who, _ in rows}), TOTAL], [*sorted({kind for _, kind in rows}), TOTAL]
    assert set(table) == {(who, kind) for who in names for kind in kinds}
    true = {(who, kind): sum((who in (w, TOTAL)) and (kind in (k, TOTAL)) for w, k in rows) for who in names for kind in kinds}
    assert all(n is None or n == true[cell] for cell, n in table.items())
    hidden = [{i for i, kind in enumerate(kinds) if table[who, kind] is None} for who in names]
    check(hidden, [{i for i, kind in enumerate(kinds) if true[who, kind] < 11} for who in names], len(kinds))


def test_client_counts_of_tables(spark, sf_small, odd_dir):
    assert any(r["n"] is None for r in publishable_client_counts(spark, sf_small).collect())
    publishable_client_counts(spark, odd_dir).collect()
