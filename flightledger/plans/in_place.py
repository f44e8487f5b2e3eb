"""Refreshing an existing report table in place, one bucket set at a time.

A refresh only changes owned rows of the flights it can reach, so only their
report buckets are read, merged and swapped back (staged first). A
one-flight refresh of a large report therefore rewrites one bucket.

What a refresh changed and which requests it rejected is written to its run
folder before the report is touched. A run that broke off is finished by
running it again with the same folder: finished parts are used as they are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightledger.plans.refresh import RefreshResult
from flightledger.sources.sinks import ReportTable, is_complete


def refresh_in_place(
    table: ReportTable,
    reachable: DataFrame,
    refresh: Callable[[DataFrame], RefreshResult],
    run_dir: str,
) -> None:
    """Apply ``refresh`` to the buckets of the ``reachable`` flights (column ``flight_id``).

    ``refresh`` maps the current rows of those buckets to its result; rows it
    would write elsewhere cannot exist, because ``reachable`` covers every
    flight the refresh writes or tombstones. ``run_dir`` gets the tables
    ``changes`` and ``rejected``, both empty when no bucket is reachable.
    """
    buckets = table.touched(reachable)
    result = refresh(table.rows_of_buckets(buckets))
    for name, rows in (("rejected", result.rejected), ("changes", result.merge.changes())):
        path = os.path.join(run_dir, name)
        if not is_complete(table.spark, path):
            rows.write.mode("overwrite").parquet(path)
    if buckets:
        table.replace_buckets(table.in_buckets(result.report, buckets), os.path.join(run_dir, "staging"))
