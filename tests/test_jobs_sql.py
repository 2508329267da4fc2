"""Jobs whose result plain SQL can state, compared with that SQL run in DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from game_data import data_dir
from questlog.plans import request_jobs, store_jobs, topic_jobs

CASES = [
    (topic_jobs.count_item_purchases, topic_jobs.COUNT_SWORD_PURCHASES_SQL),
    (topic_jobs.item_purchase_counts, topic_jobs.PURCHASES_AND_BUYERS_PER_ITEM_SQL),
    (topic_jobs.register_buy_table, topic_jobs.BUY_TABLE_SHAPE_SQL),
    (topic_jobs.catalog_drop_table, topic_jobs.DROPPED_BUY_TABLE_SQL),
    (store_jobs.split_state_keys, store_jobs.SPLIT_STATE_KEYS_SQL),
    (request_jobs.format_session_time, request_jobs.WHOLE_SECOND_TIMES_SQL),
    (request_jobs.label_late_requests, request_jobs.LATE_REQUESTS_SQL),
]


def duck(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    got = Counter(tuple(r) for r in job(spark, folder).collect())
    exp = Counter(tuple(r) for r in duck(folder, sql))
    assert got == exp
