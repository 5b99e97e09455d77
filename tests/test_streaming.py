"""Streams must give the batch answer across restarts, small batches and failures in the middle of a batch."""

import os
import random
import time
from datetime import timedelta

import pytest

from bidtrail.definitions import get_job_sql
from bidtrail.incremental.jobs import incremental_clean_bids
from bidtrail.sources.warehouse import Warehouse
from bidtrail.streaming import bids, jobs, matching, traffic
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import stopping_at
from tests.frames import time_at, make_bid_event, make_source_row
from tests.measuring import rows_read
from tests.tangled_tables import generate_edge_case_tables, write_rows


class StreamHarness:
    """A source folder into which files arrive one after another, and the destination of the job that reads it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = folder / "source [1]"
        self.destination = str(folder / "tables")
        self.clock = time.time() - 1000

    def deliver(self, table, rows):
        self.clock += 1
        path = self.source / f"{table}.parquet" / f"{int(self.clock)}.parquet"
        write_rows(table, rows, path)
        os.utime(path, (self.clock, self.clock))

    def run(self, job):
        return job(self.spark, str(self.source), self.destination, files_per_batch=1)

    def read(self, table):
        return Warehouse(self.spark, self.destination).read(table)


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


# job, the tables it streams, and the table at whose write it is stopped
CASES = [
    (jobs.stream_event_ingest, ["event_log"], None),
    (jobs.stream_first_bids, ["event_log"], bids.FIRST_BIDS),
    (jobs.stream_lot_leaders, ["event_log"], bids.LOT_LEADERS),
    (jobs.stream_bid_matching, ["event_log", "entered_bids"], matching.BID_PAIRS),
    (jobs.stream_user_source, ["event_log"], matching.USER_SOURCES),
    (jobs.stream_hourly_traffic, ["event_log", "click_log"], traffic.HOURLY_TRAFFIC),
    (jobs.stream_visits, ["event_log"], traffic.VISITS),
    (jobs.stream_click_bursts, ["click_log"], traffic.CLICK_WINDOWS),
]


@pytest.mark.parametrize(
    ("job", "streamed", "table"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_stream_of_shuffled_files_resumes_without_losing_or_doubling_rows(
    inbox, tangled, job, streamed, table
):
    tables = generate_edge_case_tables(seed=1)
    for name in {"houses", "entered_bids"} - set(streamed):
        inbox.deliver(name, tables[name])
    for name in streamed:
        random.Random(1).shuffle(tables[name])

    def deliver_quarter(number):
        for name in streamed:
            size = len(tables[name])
            inbox.deliver(
                name, tables[name][size * number // 4 : size * (number + 1) // 4]
            )

    deliver_quarter(0)
    inbox.run(job)
    deliver_quarter(1)
    for published in [False, True] if table else []:
        with stopping_at(table, published=published):
            inbox.run(job)
    deliver_quarter(2)
    deliver_quarter(3)
    result = inbox.run(job)
    assert not result.isEmpty()
    assert_matches_sql(result, get_job_sql(job.__name__), tangled)
    assert_same_rows(inbox.run(job), result)


def test_late_event_joins_two_visits_and_exactly_thirty_minutes_continues_one(inbox):
    inbox.deliver(
        "event_log",
        [make_bid_event(1, 100, 0), make_bid_event(1, 200, 3600, source="other")],
    )
    assert inbox.run(jobs.stream_visits).count() == 2
    late = make_bid_event(
        1, "", 1800, source="partner", loaded_at=time_at(1800) + timedelta(hours=48)
    )
    inbox.deliver("event_log", [late, make_bid_event(1, 300, 5400.000001)])
    assert_same_rows(
        inbox.run(jobs.stream_visits).select(
            "first_ts", "last_ts", "event_count", "bids", "entry_source"
        ),
        [
            (time_at(0), time_at(3600), 3, 2, "partner"),
            (time_at(5400.000001), time_at(5400.000001), 1, 1, None),
        ],
    )


def test_standing_is_emitted_only_when_it_changes(inbox):
    for event in (
        make_bid_event(1, 300, 9),
        make_bid_event(1, 300, 9),
        make_bid_event(1, 200, 5),
        make_bid_event(1, 100, 0),
    ):
        inbox.deliver("event_log", [event])
    inbox.run(jobs.stream_lot_leaders)
    emitted = inbox.read(bids.LOT_LEADER_CHANGES).select(
        "batch", "high_amount", "second_amount"
    )
    assert_same_rows(emitted, [(0, 300, None), (2, 300, 200)])


def make_click(seconds, delay=60):
    times = {"ts": time_at(seconds), "loaded_at": time_at(seconds + delay)}
    return make_source_row(
        "click_log", program_id="7001", client_ip="192.0.2.1", **times
    )


def test_burst_alert_is_written_once_and_its_count_keeps_growing(inbox):
    for count in (29, 1, 5):
        inbox.deliver("click_log", [make_click(10)] * count)
    bursts = inbox.run(jobs.stream_click_bursts)
    assert_same_rows(
        bursts.select("window_start", "clicks"), [(time_at(-300), 35), (time_at(0), 35)]
    )
    assert_same_rows(
        inbox.read(traffic.BURST_ALERTS).select("window_start", "clicks"),
        [(time_at(-300), 30), (time_at(0), 30)],
    )


def test_rows_that_are_not_on_time_are_set_aside(spark, inbox):
    two_days = 48 * 3600
    inbox.deliver(
        "click_log",
        [
            make_click(1, 0),
            make_click(2, two_days),
            make_click(3, two_days + 1),
            make_click(4, -1),
        ],
    )
    inbox.deliver("event_log", [make_bid_event(1, 100, source="partner")])
    assert_same_rows(
        inbox.run(jobs.stream_hourly_traffic), [("7001", time_at(0), 2, 0, 1, 1)]
    )
    late = spark.read.parquet(f"{inbox.destination}/{traffic.LATE_TRAFFIC}")
    assert_same_rows(
        late.select("kind", "ts"), [("click", time_at(3)), ("click", time_at(4))]
    )


def test_file_far_out_of_load_order_still_counts(inbox):
    month = 30 * 86_400
    for seconds, count in ((0, 29), (month, 1), (month, 1), (0, 1)):
        inbox.deliver("click_log", [make_click(seconds)] * count)
    assert_same_rows(
        inbox.run(jobs.stream_click_bursts).select("clicks"), [(30,), (30,)]
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_lot_leaders,
        jobs.stream_bid_matching,
        jobs.stream_user_source,
        incremental_clean_bids,
    ],
    ids=lambda job: job.__name__,
)
def test_small_load_reads_no_more_after_ten_times_the_history(
    spark, tmp_path, configure, job
):
    configure(
        {
            "parquet.page.row.count.limit": "100",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )

    def stored_rows_read(history):
        inbox = StreamHarness(spark, tmp_path / str(history))
        for name in ("houses", "categories", "listings_archive", "listings_live"):
            inbox.deliver(name, [])
        inbox.deliver(
            "entered_bids",
            [
                (lot, lot, lot, 100, time_at(60 * lot), "web")
                for lot in range(1, history + 1)
            ],
        )
        inbox.deliver(
            "event_log",
            [
                make_bid_event(lot, 100, 60 * lot + 0.5, source="other")
                for lot in range(1, history)
            ],
        )
        job(spark, str(inbox.source), inbox.destination)
        # One bid is new, and one is as late as a bid can be.
        inbox.deliver(
            "event_log",
            [
                make_bid_event(lot, 100, 60 * lot, source="partner")
                for lot in (1, history)
            ],
        )
        with rows_read(spark) as counts:
            job(spark, str(inbox.source), inbox.destination)
        return sum(
            count
            for location, count in counts.items()
            if "entered_bids.parquet" not in location
        )

    assert stored_rows_read(10_000) <= 1.2 * stored_rows_read(1_000)
