"""No hidden headcount follows from the shown ones, by linear algebra over random tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import folder

from hrlens import jobs
from hrlens.plans.disclosure import ALL, hidden_cells


def with_totals(cells: dict) -> dict:
    counts = defaultdict(int)
    for (row, column), n in cells.items():
        for key in ((row, column), (row, ALL), (ALL, column), (ALL, ALL)):
            counts[key] += n
    return dict(counts)


def check(counts: dict, hidden: set) -> None:
    small = {cell for cell, n in counts.items() if n < 5}
    assert small <= hidden
    assert len(hidden - small) <= 3 * len(small)
    assert (ALL, ALL) not in hidden - small
    cells = sorted(hidden)
    # One equation for each row and column: its cells add up to its total.
    lines = sorted({(0, row) for row, _ in cells} | {(1, column) for _, column in cells})
    sums = np.zeros((len(lines), len(cells)))
    for i, (row, column) in enumerate(cells):
        sums[lines.index((0, row)), i] = -1 if column == ALL else 1
        sums[lines.index((1, column)), i] = -1 if row == ALL else 1
    rank = np.linalg.matrix_rank(sums) if cells else 0
    for i in range(len(cells)):
        # A count is fixed by the others exactly if the equations lose rank without it.
        assert np.linalg.matrix_rank(np.delete(sums, i, axis=1)) == rank, cells[i]


@pytest.mark.parametrize("seed", range(60))
def test_hidden_counts_cannot_be_worked_out(seed):
    rng = np.random.default_rng(seed)
    rows, columns = rng.integers(1, 7, 2)
    cells = {(f"r{i}", f"c{j}"): int(rng.choice([1, 2, 4, 5, 6, 30, 200])) for i in range(rows) for j in range(columns) if rng.random() < rng.choice([0.3, 0.9])}
    counts = with_totals(cells)
    check(counts, hidden_cells(counts))


def test_released_counts_are_true(spark):
    where = folder("odd")
    found = jobs.public_headcount_release(spark, where).collect()
    months = defaultdict(dict)
    for row in found:
        months[row.month_start][row.region, row.department] = row.headcount
    assert months and len(found) == sum(map(len, months.values()))
    again = {tuple(row) for row in jobs.public_headcount_release(spark, where).collect()}
    assert again == {tuple(row) for row in found}
    for shown in months.values():
        assert all(n is None or n >= 5 for n in shown.values())
        for region in {region for region, _ in shown}:
            own = [n for (r, d), n in shown.items() if r == region and d != ALL]
            if None not in own and shown[region, ALL] is not None:
                assert sum(own) == shown[region, ALL]
