"""Table rules as data: name the first rule a row breaks.

A rule is ``(name, condition that must hold)``. Instead of aborting a load
on the first bad row (what an in-table constraint does), every row is
tagged with the first rule it breaks, so a job can keep the valid rows and
set the others aside with a reason, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule (in order) a row breaks, NULL when it breaks none.

    A condition that evaluates to NULL counts as holding, as a SQL ``CHECK``
    constraint does.
    """
    out = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        out = F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)).otherwise(out)
    return out
