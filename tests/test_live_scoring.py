"""Tests for online scoring on cases small enough to verify by hand."""

import pytest

from shelfrank.operators import joins
from shelfrank.plain_sql import build_query_sql
from shelfrank.plans import replay
from shelfrank.sources import tables
from tests.support import assert_same_rows, rows, run_sql

RATED_PAIRS_SCHEMA = "user_id bigint, product_id bigint"
TRIGGERS_SCHEMA = (
    f"{RATED_PAIRS_SCHEMA}, history array<struct<product_id:bigint,score:double>>"
)


def test_scores_match_sql_with_broadcast_disabled(spark, folders, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(folders["odd"], build_query_sql(replay.replay_online_scores))
    assert_same_rows(replay.replay_online_scores(session, folders["odd"]), expected)
