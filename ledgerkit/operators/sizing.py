"""Join strategy for dimensions: measured at run time, never assumed.

Rates, currencies and the chart of accounts are small by nature, and the
day grids built from them are bounded by days x keys, but nothing in the data
guarantees a size.  Their joins are therefore written as plain joins and left
to adaptive query execution, which broadcasts a side only after measuring its
real size against ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise keeps a shuffle join.  The only explicit broadcast hints are on
frames built from a parameter list (the months of a report), whose size is the
length of that list.
"""

from __future__ import annotations

# Session settings the jobs are designed for; a cluster sets them at submit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}
