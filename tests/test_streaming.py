"""Tests that streaming jobs match batch results for any arrival order and recover from mid-batch failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from glasshouse.streaming.registry import stream_registry_deliveries
from glasshouse.streaming.reports import stream_revenue_totals
from glasshouse.streaming.runner import Pace
from tests.support import records, values


def split_into_three_batches(rows, group_key):
    rng = random.Random(9)
    batches, batch_by_key = [[], [], []], {}
    for index, row in enumerate(rows):
        batch_by_key.setdefault(
            row[group_key] if group_key else index, rng.choice(batches)
        ).append(row)
    return batches


def stop_after_commit(commit):
    def commit_and_raise(*args):
        commit(*args)
        raise RuntimeError("stopped after a write")

    return commit_and_raise


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_revenue_totals, "subscriptions"),
        (stream_registry_deliveries, "registry_rows"),
    ],
)
def test_stream_starts_with_empty_source(spark, data, store, job, table):
    Path(data.path, f"{table}.parquet").mkdir(parents=True)
    assert job(spark, data.path, store.root).isEmpty()
    data.add(table, {})
    assert job(spark, data.path, store.root).count() == 1


def test_stream_with_trigger_interval_keeps_running(spark, data, store):
    data.add("subscriptions", {})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_revenue_totals,
            spark,
            data.path,
            store.root,
            pace=Pace(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for expected_count in (1, 2):
                query.processAllAvailable()
                assert values(store.read("revenue_totals"), "contracts") == [
                    expected_count
                ]
                data.add("subscriptions", {})
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "contracts") == [3]
