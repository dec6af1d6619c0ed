"""Tests for executor memory usage during tree training."""

import subprocess
import sys
import threading
from contextlib import contextmanager

import pytest
from halfstar.operators import sizing
from halfstar.operators.features import MeanEncoder, prepare_features
from halfstar.operators.summaries import null_counts
from halfstar.operators.tags import Vocabulary

FITTING_QUERIES = [
    "stream_score_boosted",
]


class FirstTreeReached(Exception):
    """Raised to abort a query once its training rows are packed."""


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(30_000, numPartitions=2).selectExpr(
        "id AS row_id",
        "pmod(hash(id, 1), 900) AS user_id",
        "pmod(hash(id, 2), 700) AS item_id",
        "pmod(hash(id, 3), 10) / 2 AS rating",
        "pmod(hash(id, 4), 9) AS rating_year",
        "nullif(pmod(hash(id, 5), 40), 0) AS release_year",
    )


def test_mean_encoder_fits_sequentially_on_large_tables(
    train, monkeypatch, as_if_large
):
    threads = []
    monkeypatch.setattr(
        sizing, "join_hint", lambda _: threads.append(threading.current_thread())
    )
    assert MeanEncoder.fit(train).n_fitted == 30_000
    assert threads == [threading.current_thread()] * 2


def make_cleanup_spy(events):
    @contextmanager
    def record_cleanup(_):
        yield
        events.append("cleaned")

    return record_cleanup


@pytest.fixture(scope="module")
def records(spark):
    """Records with duplicates, null and unseen keys, and a third of the rows from one user."""
    return spark.range(3_000, numPartitions=2).selectExpr(
        "nullif(if(id % 3 = 0, 7, int(id % 1000)), 1) AS user_id",
        "nullif(int(id % 750), 2) AS item_id",
        "nullif(id % 10, 0) / 2 AS rating",
        "id % 5 * 40000000 AS ts",
        "if(id % 50 = 0, NULL, 'Ferry (1972)') AS title",
        "'Farce' AS genres",
    )
