"""Each precinct's reports as keyed stream state, to follow its lead.

A trigger hands a precinct's new rows to its own state, which holds one entry
per report time.  Reports are placed by their time, however late they come,
and only lead changes that appear, change or vanish are passed on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Workers get this module's class with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stands for a missing count; lower than any.
NO_COUNT = -2**63
CHANGES = "precinct string, moment long, prev_leader string, leader string"


def changes_of(reports: dict[int, tuple[int, int]]) -> dict[int, tuple[str, str]]:
    """(leader before, leader) at every report whose leader is not the one before's.

    ``reports`` maps a time to the two candidates' counts.
    """
    found, before = {}, None
    for moment in sorted(reports):
        biden, trump = reports[moment]
        now = "Tied"
        if NO_COUNT not in (biden, trump) and biden != trump:
            now = "Biden" if biden > trump else "Trump"
        if before is not None and before != now:
            found[moment] = (before, now)
        before = now
    return found


class LeadHistory(StatefulProcessor):
    """Keeps a precinct's reports and tells which of its lead changes are new or gone."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reports = handle.getValueState(
            "reports", "moments array<long>, biden array<long>, trump array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.reports.get() if self.reports.exists() else ([], [], [])
        reports = {int(m): (int(b), int(t)) for m, b, t in zip(*held)}
        before = changes_of(reports)
        for part in rows:
            for moment, biden, trump in zip(*(part[c].tolist() for c in ("moment", "biden", "trump"))):
                b, t = reports.get(moment, (NO_COUNT, NO_COUNT))
                reports[moment] = (max(b, biden), max(t, trump))
        after = changes_of(reports)
        self.reports.update((list(reports), [b for b, _ in reports.values()],
                             [t for _, t in reports.values()]))
        told = [(key[0], m, *after.get(m, (None, None)))
                for m in sorted(before.keys() | after.keys()) if before.get(m) != after.get(m)]
        yield pd.DataFrame(told, columns=["precinct", "moment", "prev_leader", "leader"])

    def close(self) -> None:
        pass
