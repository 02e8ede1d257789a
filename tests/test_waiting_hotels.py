"""Hotel lines that wait for geocoder answers: files in any order, restarts, and the end of the wait."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from geoenrich.streaming import waiting_hotels as W
from tests.compare import assert_same
from tests.conftest import duck

START = datetime(2024, 3, 1)


def test_tables_with_nulls_and_repeated_rows(spark, odd_dir):
    got = W.stream_hotels_awaiting_answers(spark, odd_dir)
    assert_same(got, duck(odd_dir), W.RELEASED_LINES_SQL)
    assert_same(W.stream_hotels_awaiting_answers(spark, odd_dir), duck(odd_dir), W.RELEASED_LINES_SQL)
