"""Streaming jobs give the batch results; retried batches add nothing."""

from __future__ import annotations

import os
from fluxguard.plans import queries as Q
from fluxguard.session import fresh_path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_rerun_over_same_records_adds_nothing(spark, small):
    from fluxguard.operators import records as R
    from fluxguard.sources import series_store as STORE
    raw = Q.Tables(spark, small).raw_records
    folder = fresh_path(spark, "archive-rerun")
    for _ in range(2):
        STORE.write_archive(R.decode_readings(raw), folder, run_id=STORE.run_id_for(raw))
    assert STORE.read_archive(spark, folder).count() == raw.count()
