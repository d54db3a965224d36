"""Loading new log files and bringing stored audit views up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usagelens.plans import loading
from usagelens.plans.stored_views import StoredViews
from usagelens.sinks.store import UsageStore


def load_and_refresh(
    store: UsageStore, stored: StoredViews, log: DataFrame, files: DataFrame, today: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Load the new, closed log files, refresh all ``stored`` views and tell what changed in each.

    ``log`` holds the usage rows from before the store's own loads.  Loads that the views lack are
    taken in, also those of an earlier run that stopped before its refresh, so a stopped run is
    simply repeated.  The views follow loads of new files; after a reload or a load that was taken
    back they are to be built anew.
    """
    stored.build(log)
    loading.load_log_directory(store, files, today, ledger)
    known = stored.loads()
    new = [load for load in store.load_ids() if load not in known]
    before = log.unionByName(store.rows_of(list(known))) if known else log
    return stored.refresh(before, store.rows_of(new), new)
