"""As-of matching: the events of a key nearest to an anchor time.

Spark has no as-of join. This one is a composition that stays distributed:
an equi-join on the key, a range filter, then the per-group extreme from
``operators.ranking`` (a partial aggregate plus a semi-join, never a
per-key sort). Ties at the nearest time are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.ranking import rows_at_extreme


def nearest_events(
    events: DataFrame,
    anchors: DataFrame,
    key: Sequence[str],
    event_time: str,
    anchor_time: str,
    *,
    direction: str = "forward",
) -> DataFrame:
    """Events joined to their key's anchor row(s), keeping for each (key,
    anchor time) only the events at the nearest time:

    - ``forward``: the earliest event at or after the anchor time;
    - ``backward``: the latest event strictly before the anchor time.

    Anchors without a qualifying event are absent. Output columns are the
    event columns followed by the anchor's other columns.
    """
    key = list(key)
    joined = events.join(anchors, key)
    if direction == "forward":
        eligible = joined.where(F.col(event_time) >= F.col(anchor_time))
        how = "min"
    elif direction == "backward":
        eligible = joined.where(F.col(event_time) < F.col(anchor_time))
        how = "max"
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    return rows_at_extreme(eligible, [*key, anchor_time], event_time, how)
