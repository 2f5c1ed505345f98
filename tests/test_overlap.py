"""Tests and barrier helpers for running independent job steps concurrently."""

from pathlib import Path

import pytest
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import scratch_folder, scratch_scope


def wrap_with_barrier(barrier, step):
    def wrapper(*args, **kwargs):
        barrier.wait(timeout=90)
        return step(*args, **kwargs)

    return wrapper


def raise_connection_error(*_):
    raise ConnectionError("made-up outage")


def test_caller_scope_cleans_up_scratch_folder_of_concurrent_step(spark):
    with scratch_scope(spark):
        (folder,) = run_concurrently(spark, lambda: scratch_folder(spark))
        assert Path(folder).exists()
    assert not Path(folder).exists()


def scores(df):
    return sorted(df.select("ingest_seq", "raw_score").collect())
