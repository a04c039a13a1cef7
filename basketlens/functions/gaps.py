"""Column expressions for the day-gap features of a purchase window.

For a user, slot ``k`` (1 = newest) of an ``n``-order window has the day
gap ``d[k]`` (days since the order before it). For a pair, ``b[k]`` says
whether the product was bought in slot ``k``. The slots ``1..n`` are cut
into runs that end at every bought slot below ``n`` and at ``n`` itself;
a run's value is the sum of its gaps:

- a run ending at a bought slot ``k < n`` is NULL if any of its gaps is NULL;
- the tail run (ending at ``n``) always exists, whether or not slot ``n``
  was bought, and a NULL ``d[n]`` counts as 0 in it;
- other slots below ``n`` have no run value (NULL).

The expressions are unrolled per slot so they stay inside whole-stage
code generation (no higher-order array functions, no UDF).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any(flags: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _run_sum(bought: Sequence[Column], gaps: Sequence[Column], end: int) -> Column:
    """Sum of gaps over the run ending at slot ``end`` (1-based).

    Gap ``i`` belongs to the run when no slot in ``i .. end-1`` was bought.
    An included NULL gap makes the sum NULL.
    """
    total = None
    for i in range(1, end + 1):
        cut = _any([bought[j - 1] for j in range(i, end)])
        term = F.when(~cut, gaps[i - 1]).otherwise(F.lit(0.0))
        total = term if total is None else total + term
    return total


def run_values(bought: Sequence[Column], gaps: Sequence[Column]) -> list[Column]:
    """The ``n`` run values ``g[1..n]``; ``g[n]`` is the tail run."""
    n = len(gaps)
    if len(bought) != n or n < 1:
        raise ValueError("bought flags and gaps must have the same positive length")
    values = [F.when(bought[k - 1], _run_sum(bought, gaps, k)) for k in range(1, n)]
    tail_gaps = list(gaps[:-1]) + [F.coalesce(gaps[-1], F.lit(0.0))]
    values.append(_run_sum(bought, tail_gaps, n))
    return values


def _greatest(cols: Sequence[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def _least(cols: Sequence[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def gap_max(values: Sequence[Column]) -> Column:
    """Largest non-NULL run value, 0 when all are NULL."""
    return F.coalesce(_greatest(values), F.lit(0.0))


def gap_min(values: Sequence[Column], last_gap: Column) -> Column:
    """Shortest run value with the tail rule.

    If the oldest slot's own gap ``d[n]`` is NULL (the user has at most
    ``n`` prior orders), the tail run does not compete: the smallest
    non-NULL run among the others, else the maximum. Otherwise every run
    competes, and a NULL tail makes the result NULL.
    """
    head, tail = list(values[:-1]), values[-1]
    best_head = _least(head) if head else F.lit(None).cast("double")
    without_tail = F.coalesce(best_head, gap_max(values))
    with_tail = F.when(tail.isNotNull(), _least(head + [tail]) if head else tail)
    return F.when(last_gap.isNull(), without_tail).otherwise(with_tail)
