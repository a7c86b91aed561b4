"""Which counts of a table with totals must be hidden so that no small one can be worked out.

Rows and columns that share hidden cells form a graph, with a link for each hidden
cell.  Adding and subtracting shown counts gives a hidden one exactly if its link
lies on no circle.  Tables have few columns, so rows with the same small counts are
alike: it is enough to solve the table for some rows of each kind.
"""

from __future__ import annotations

from collections.abc import Sequence

Cells = set[tuple[int, int]]


def deducible(rows: Sequence[set[int]]) -> Cells:
    """Hidden cells that follow from the others; ``rows`` holds each row's hidden columns."""
    columns: dict[int, list[int]] = {}
    for row, hidden in enumerate(rows):
        for column in hidden:
            columns.setdefault(column, []).append(row)
    order: dict[tuple[str, int], int] = {}
    found: Cells = set()

    def visit(node: tuple[str, int], came_from: tuple[str, int] | None) -> int:
        """The earliest node that a circle leads back to from here."""
        order[node] = earliest = len(order)
        kind, place = node
        for other in (("column", c) for c in rows[place]) if kind == "row" else (("row", r) for r in columns[place]):
            if other == came_from:
                continue
            if other in order:
                earliest = min(earliest, order[other])
                continue
            back = visit(other, node)
            earliest = min(earliest, back)
            if back > order[node]:
                found.add((place, other[1]) if kind == "row" else (other[1], place))
        return earliest

    for column in columns:
        if ("column", column) not in order:
            visit(("column", column), None)
    return found


def hide_cells(small: Sequence[set[int]], n_columns: int) -> list[set[int]]:
    """Columns to hide in each row: the small ones, and no others without need.

    ``small`` holds the columns of small counts for each row, totals among both.  All
    cells are hidden at first, then shown one by one, the last columns first, with
    all that follows from them, unless a small count does.
    """
    hidden = [set(range(n_columns)) for _ in small]
    changed = True
    while changed:
        changed = False
        for column in reversed(range(n_columns)):
            for row in reversed(range(len(small))):
                if column not in hidden[row] or column in small[row]:
                    continue
                trial = [set(columns) for columns in hidden]
                follows = {(row, column)}
                while follows and not any(c in small[r] for r, c in follows):
                    for r, c in follows:
                        trial[r].discard(c)
                    follows = deducible(trial)
                if not follows:
                    hidden, changed = trial, True
    return hidden
