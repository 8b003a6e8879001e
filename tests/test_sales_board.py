"""The live sales board: any arrival, restart or replay gives the sums over the whole tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlake import model
from marketlake.streaming.sales_board import stream_sales_by_hour
from tests.test_lake_jobs import items_df, orders_df, write_file

HOURS = [dt.datetime(2023, 3, 26, h) for h in (1, 2, 3)]
ORDERS = [(f"o{i}", i % 7 and HOURS[i % 3] + dt.timedelta(minutes=i) or None) for i in range(30)]
LINES = [(f"o{i % 40}", i % 3, str(i)) for i in range(90)] + [("o1", 1, "1")] * 2


def expected():
    hours = {o: t.replace(minute=0) for o, t in ORDERS if t}
    return sorted((h, sum(x == h for x in hours.values()),
                   sum((Decimal(p) for o, _, p in LINES if hours.get(o) == h), Decimal(0))) for h in set(hours.values()))


@pytest.fixture
def landing(spark, tmp_path):
    """Land rows of both tables in a few files each."""
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(name, make, rows):
        write_file(make(spark, rows), folder / f"{name}-{len(list(folder.iterdir()))}.parquet")
    return folder, land


def board(df):
    return sorted(map(tuple, df.collect()))


def test_any_arrival_and_restarts(spark, lake, landing):
    folder, land = landing
    draw = random.Random(2)
    lines = draw.sample(LINES, len(LINES))

    def run():
        return stream_sales_by_hour(spark, lake, str(folder), f"{folder}-progress", "orders-*", "lines-*", max_files=1)

    land("lines", items_df, lines[:50])
    assert board(run()) == []
    land("orders", orders_df, ORDERS[10:])
    land("orders", orders_df, ORDERS[:10])
    land("lines", items_df, lines[50:])

    # The run stops right after a batch replaced the board, so that batch is replayed.
    overwrite = lake.overwrite

    def stopping(*args, **options):
        overwrite(*args, **options)
        raise RuntimeError("stopped")

    lake.overwrite = stopping
    with pytest.raises(Exception, match="stopped"):
        run()
    lake.overwrite = overwrite
    assert board(run()) == expected()
    assert board(run()) == expected()


def test_new_checkpoint_starts_a_new_board(spark, lake, landing):
    folder, land = landing
    land("orders", orders_df, ORDERS)
    land("lines", items_df, LINES)
    for progress in ("first", "second"):
        found = stream_sales_by_hour(spark, lake, str(folder), f"{folder}-{progress}", "orders-*", "lines-*")
        assert board(found) == expected()
