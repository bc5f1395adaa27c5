"""Tests for streaming jobs and the daily merge across multiple batches, restarts, redelivery and late data."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from starloom.models.factors import FactorModels, ModelInfo
from starloom.models.neighbours import NearestItems
from starloom.operators.matrix import RatingMatrix
from starloom.plans.feed_merge import merge_feed
from starloom.sources.tables import SCHEMAS, stream_table, table_path
from starloom.sources.totals import AggregateTable
from starloom.streaming import ingestion, monitoring, serving
from starloom.streaming.sinks import BatchTable
from tests import brute_force
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    edge_case_ratings,
    settings,
    shuffled,
)

SECONDS_PER_DAY = 86_400


def timestamp_on_day(day: int) -> datetime:
    return datetime(2024, 1, day, 23, 30)


# Synthetic events. The second batch contains one redelivered event, late events and invalid events.
FIRST_BATCH = [
    (1, "u", "a", "4", str(5 * SECONDS_PER_DAY), timestamp_on_day(5)),
    (2, "u", "b", "5.0", None, timestamp_on_day(6)),
    (3, "v", "a", "1", "9", timestamp_on_day(5)),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    (4, "u", "a", "1", str(2 * SECONDS_PER_DAY), timestamp_on_day(2)),
    (5, "u", "a", "1", str(2 * SECONDS_PER_DAY), timestamp_on_day(2)),
    (6, "u", "c", "9", "9", timestamp_on_day(3)),
    (7, "v", "b", "bad", "9", timestamp_on_day(5)),
    (8, "", "b", "3", "9", timestamp_on_day(5)),
]


class LandingZone:
    """An input directory that receives table data incrementally, plus the working directory of the job reading it."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.data_dir = str(root / "data")
        self.folder = str(root / "job")

    def deliver(self, table: str, rows: list) -> None:
        writer = self.spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write
        writer.mode("append").parquet(table_path(self.data_dir, table))

    def stream(self, table: str):
        return stream_table(self.spark, self.data_dir, table, files_per_batch=1)

    def forget_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash between writing output and committing the checkpoint."""
        commits_dir = Path(self.folder, "checkpoint/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_with_a_stop(
        self, build_job, table: str = "rating_feed", batches=(FIRST_BATCH, SECOND_BATCH)
    ):
        self.deliver(table, batches[0])
        build_job(self.stream(table), self.folder).catch_up()
        self.forget_last_commit()
        self.deliver(table, batches[1])
        return build_job(self.stream(table), self.folder).catch_up()


@pytest.fixture
def landing(spark, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield LandingZone(spark, tmp_path)


@pytest.fixture
def models(spark) -> FactorModels:
    users = spark.createDataFrame([("u", "m", None, [1.5])], SCHEMAS["user_factors"])
    items = spark.createDataFrame([("a", "m", None, [2.0])], SCHEMAS["item_factors"])
    return FactorModels({"m": ModelInfo("plain", 1, None)}, users, items)


def test_current_ratings(landing):
    expected = [
        ("u", "a", 2.0, 5 * SECONDS_PER_DAY, 3),
        ("u", "b", 5.0, None, 1),
        ("u", "c", 9.0, 9, 1),
        ("v", "a", 1.0, 9, 1),
    ]
    assert_same_rows(landing.run_with_a_stop(ingestion.current_ratings), expected)


def test_daily_histogram(landing):
    expected = [
        (date(1970, 1, 6), 4, 1),
        (date(1970, 1, 3), 1, 2),
        (date(1970, 1, 1), 1, 1),
    ]
    assert_same_rows(landing.run_with_a_stop(monitoring.daily_histogram), expected)


def test_late_event_moves_qualification_date_earlier(spark, landing):
    pairs = [("u", "a"), ("u", "z"), ("v", "x"), ("v", "y"), ("v", "z")]
    history = spark.createDataFrame(pairs, ["user_id", "item_id"])
    result = landing.run_with_a_stop(
        lambda feed, job_dir: ingestion.detect_newly_active_users(
            history, feed, job_dir, 3
        )
    )
    assert_same_rows(result, [("u", 2, 4, date(2024, 1, 3))])


def test_single_event_batch_shuffles_only_affected_user_history(
    spark, landing, monkeypatch
):
    history = spark.range(6000).selectExpr(
        "string(id DIV 2) AS user_id", "string(id) AS item_id"
    )
    shuffle_counts = []
    monkeypatch.setattr(
        AggregateTable,
        "upsert",
        lambda table, batch, changes: shuffle_counts.append(shuffled(changes)),
    )
    landing.deliver("rating_feed", [(1, "7", "new", "4", "9", timestamp_on_day(5))])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingestion.detect_newly_active_users(
            history, landing.stream("rating_feed"), landing.folder, 3
        ).catch_up()
    assert len(shuffle_counts) == 1 and 0 < shuffle_counts[0] <= 10


def test_daily_model_error(landing, models):
    result = landing.run_with_a_stop(
        lambda feed, job_dir: monitoring.track_daily_model_error(models, feed, job_dir)
    )
    metrics_by_day = {2: (2, 2, 2.0), 3: (1, 0, None), 5: (2, 1, 1.0), 6: (1, 0, None)}
    assert_same_rows(
        result,
        [
            ("m", date(2024, 1, day), *metrics)
            for day, metrics in metrics_by_day.items()
        ],
    )


def test_lists_and_events_match_regardless_of_arrival_order(landing):
    def build_job(feed, job_dir):
        return monitoring.track_list_hits(
            landing.stream("served_lists"), feed, job_dir, 3
        )

    window_start = timestamp_on_day(5) - timedelta(days=14)
    landing.deliver(
        "served_lists",
        [
            (10, "r", "u", [None, "a", "a", "b"], window_start),
            (11, "r", None, None, timestamp_on_day(1)),
        ],
    )
    landing.run_with_a_stop(build_job)
    before_window = window_start - timedelta(microseconds=1)
    landing.deliver(
        "served_lists",
        [
            (12, "r", "v", ["a", "b"], timestamp_on_day(5)),
            (13, "r", "v", ["a"], before_window),
        ],
    )
    expected = [
        (10, 1, "a", 2, 4.0),
        (10, 4, "a", 2, 1.0),
        (10, 5, "a", 2, 1.0),
        (12, 3, "a", 1, 1.0),
    ]
    assert_same_rows(
        build_job(landing.stream("rating_feed"), landing.folder).catch_up(), expected
    )


def test_list_hits_use_no_state_store_and_handle_redelivery_and_replay(
    landing, tmp_path
):
    def build_job():
        return monitoring.track_list_hits(
            landing.stream("served_lists"),
            landing.stream("rating_feed"),
            landing.folder,
        )

    served_list = (1, "r", "u", ["a", "b"], timestamp_on_day(1))
    event = (1, "u", "a", "5", "9", timestamp_on_day(2))
    landing.deliver("served_lists", [served_list, served_list])
    landing.deliver("rating_feed", [event, event])
    query = build_job().writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    landing.deliver(
        "served_lists", [served_list, (2, "r", "u", ["b", "a"], timestamp_on_day(1))]
    )
    landing.deliver(
        "rating_feed", [event, (2, "u", "b", "3", "9", timestamp_on_day(3))]
    )
    expected = [
        (1, 1, "a", 1, 5.0),
        (1, 2, "b", 2, 3.0),
        (2, 1, "a", 2, 5.0),
        (2, 2, "b", 1, 3.0),
    ]
    assert_same_rows(build_job().catch_up(), expected)
    (commits_dir,) = tmp_path.rglob("commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    assert_same_rows(build_job().catch_up(), expected)


def test_stream_join_spreads_hot_key_across_partitions(spark, landing):
    served_lists = [
        (n, "r", "u", ["a"], timestamp_on_day(1) - timedelta(days=n % 20))
        for n in range(40)
    ]
    events = [(n, "u", "a", "5", "9", timestamp_on_day(1 + n % 20)) for n in range(40)]
    landing.deliver("served_lists", served_lists + served_lists[:3])
    landing.deliver("rating_feed", events)
    streams = landing.stream("served_lists"), landing.stream("rating_feed")
    hits = monitoring.join_lists_to_events(
        *streams, 10, 14, monitoring.JoinPartitioning()
    ).selectExpr("*", "spark_partition_id() task")
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        writer = hits.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{landing.folder}/state"
        )
        query = writer.start(f"{landing.folder}/hits")
        query.awaitTermination()
    assert "symmetricHashJoin" in [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ]
    result = spark.read.parquet(f"{landing.folder}/hits").toPandas()
    expected = [
        (served[0], event[0])
        for served in served_lists
        for event in events
        if timedelta(0) <= event[-1] - served[-1] <= timedelta(days=14)
    ]
    assert sorted(
        zip(result.list_id, result.event_id)
    ) == expected and result.task.value_counts().max() < 0.6 * len(result)


def test_prediction_requests_are_served_exactly_once(landing, models):
    expected = [
        (1, "u", "a", "m", "ok", 3),
        (2, None, "a", "m", "unknown_id", 0),
        (3, "u", "a", "M", "unknown_model", None),
    ]
    requests = [(*row[:4], timestamp_on_day(9 - row[0])) for row in expected]
    result = landing.run_with_a_stop(
        lambda stream, job_dir: serving.serve_predictions(models, stream, job_dir),
        "score_requests",
        (requests[:1], requests[1:]),
    )
    assert_same_rows(result, expected)


def test_list_requests_are_served_exactly_once_with_requested_length(spark, landing):
    rows = edge_case_ratings()
    model = NearestItems.fit(
        RatingMatrix.build(spark.createDataFrame(rows, RATINGS_SCHEMA))
    ).computed()
    request_params = [
        ("a", 2),
        ("a", None),
        ("NA", 0),
        ("NA", -1),
        (None, 5),
        ("stranger", 5),
        ("a", 2**31 - 1),
        ("007", 12),
    ]
    requests = [
        (request_id, *params, timestamp_on_day(1))
        for request_id, params in enumerate(request_params)
    ]
    result = landing.run_with_a_stop(
        lambda stream, job_dir: serving.serve_lists(model, stream, job_dir),
        "list_requests",
        (requests[:4], requests[4:]),
    )
    reference = brute_force.ItemNeighbourModel(rows, "nearest", 20)
    expected = []
    for request_id, (user, length) in enumerate(request_params):
        entries = reference.recommend(
            reference.by_user.get(user, {}), 10 if length is None else max(length, 0)
        )
        expected.append(
            (
                request_id,
                [item for _, item, _ in entries],
                [score for _, _, score in entries],
            )
        )
    assert_same_rows(result, expected)


def test_files_are_ingested_exactly_once_regardless_of_age(spark, landing, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic CSV files that include a header row and an unclosed quote.
    (input_dir / "one.csv").write_bytes(
        b"user,item,rating,time\r\nu,a,4,10\r\nu,a,4,10\r\n"
    )
    ingestion.ingest_files(spark, str(input_dir), landing.folder).catch_up()
    landing.forget_last_commit()
    (input_dir / "two.csv").write_bytes(b'"v,a,5,3\nv,a,1,3\nv,"b,c",2\n')
    os.utime(input_dir / "two.csv", (SECONDS_PER_DAY, SECONDS_PER_DAY))
    totals = ingestion.ingest_files(spark, str(input_dir), landing.folder).catch_up()
    assert_same_rows(totals, [("a", 3, 3.0, 10), ("b,c", 1, 2.0, None)])
    assert BatchTable(spark, f"{landing.folder}/accepted").read().count() == 4
    quarantined = (
        BatchTable(spark, f"{landing.folder}/quarantine")
        .read()
        .selectExpr("right(file_name, 7)", "status")
    )
    assert_same_rows(quarantined, [("one.csv", "bad_rating"), ("two.csv", "malformed")])


def test_daily_merge_is_resumable_and_idempotent(spark, landing):
    rows = [("u", "a", "2", "7"), ("u", "a", "2", "7"), ("w", "a", "3", "")]
    history = spark.createDataFrame(rows, SCHEMAS["ratings_raw"])
    feed = spark.createDataFrame(FIRST_BATCH + SECOND_BATCH, SCHEMAS["rating_feed"])
    expected_partial = [
        ("u", "a", 1.5, 2 * SECONDS_PER_DAY, 4, "both"),
        ("w", "a", 3.0, None, 1, "history"),
    ]
    assert_same_rows(
        merge_feed(history, feed, landing.folder, through=date(2024, 1, 2)),
        expected_partial,
    )
    new_rows = [
        ("u", "b", 5.0, None, 1, "feed"),
        ("u", "c", 9.0, 9, 1, "feed"),
        ("v", "a", 1.0, 9, 1, "feed"),
    ]
    expected_final = [
        ("u", "a", 2.0, 5 * SECONDS_PER_DAY, 5, "both"),
        expected_partial[1],
        *new_rows,
    ]
    for _ in range(2):
        assert_same_rows(merge_feed(history, feed, landing.folder), expected_final)


def test_next_merge_picks_up_partial_days_and_late_rows(spark, landing):
    history = spark.createDataFrame([], SCHEMAS["ratings_raw"])
    for events in (
        [FIRST_BATCH[0], FIRST_BATCH[1], SECOND_BATCH[1]],
        FIRST_BATCH + SECOND_BATCH,
    ):
        merged = merge_feed(
            history,
            spark.createDataFrame(events, SCHEMAS["rating_feed"]),
            landing.folder,
        )
    expected = [
        ("u", "a", 2.0, 5 * SECONDS_PER_DAY, 3),
        ("u", "b", 5.0, None, 1),
        ("u", "c", 9.0, 9, 1),
        ("v", "a", 1.0, 9, 1),
    ]
    assert_same_rows(merged.drop("origin"), expected)
