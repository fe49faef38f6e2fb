"""Tests that compare approximate and machine learning job results with the ground truth."""

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_rows, collect_rows, written
from tests.model import MODELS
from tests.model import terms as T
from tests.tables import START_TIME, delivery, append_tables
from waybill.plans import dispatch, health, recovery


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Build a dataset whose cardinality is too high for any of the sketches to be exact."""
    rng = Random(4)
    subjects = (
        ["hot"] * 20_000
        + ["edge"] * 1_200
        + ["light"] * 599
        + [f"rare.{n}" for n in range(38_201)]
    )
    rng.shuffle(subjects)
    deliveries = [
        delivery(n, subject=subject, batch_id=n // 20)
        for n, subject in enumerate(subjects)
    ]
    deliveries.append(delivery(10**6, stream_name=None, subject=""))
    events = [
        {
            "stream_name": "S",
            "stream_sequence": n,
            "published_at_ns": 0,
            "stored_at_ns": rng.getrandbits(62),
        }
        for n in range(60_000)
    ]
    source_dir = tmp_path_factory.mktemp("many")
    for part in range(3):
        append_tables(
            source_dir, deliveries=deliveries[part::3], stored_events=events[part::3]
        )
    return T.Dataset(source_dir)


@pytest.mark.parametrize("job", [health.latency_percentiles])
def test_sketches_stay_within_error_bounds(spark, data, job):
    assert_same_rows(collect_rows(job(spark, data.folder)), MODELS[job.__name__](data))


def test_jitter_is_uniform_and_differs_between_batches(spark, data):
    delays = [
        row.full_jitter_seconds
        for row in dispatch.retry_backoff_schedule(spark, data.folder).collect()
    ]
    assert len(set(delays)) == len(delays) == 3_000
    assert all(
        240 < count < 360
        for count in Counter(int(10 * delay) for delay in delays).values()
    )


def test_error_clusters_match_root_causes(strained, tmp_path):
    rng = Random(5)
    # Synthetic error messages with fake addresses and passwords.
    templates = [
        "connection to 10.0.0.{n} refused",
        "connection to 10.0.0.{n} reset",
        "login of {word} failed, password={word}",
        "table {word} has no column '{word} {word}'",
        "subject orders.{word}.n{n} exceeds {n} bytes",
        "trace:\n{trace}",
    ]

    def make_error_message(label):
        word = "".join(rng.choices("aeioubdgklmnü", k=6))
        number = rng.randrange(250)
        return templates[label].format(
            n=number,
            word=word,
            trace=f"at step_{number} in {word}\n" * rng.randint(1, 9),
        )

    true_labels = rng.choices(range(len(templates)), weights=[12, 1, 3, 3, 2, 2], k=400)
    letters = [
        {
            "letter_id": letter_id,
            "published_at": START_TIME,
            "document": T.canonical({"error": make_error_message(label)}),
        }
        for letter_id, label in enumerate(true_labels)
    ]
    source = append_tables(
        tmp_path / "in",
        dead_letters=[
            *letters,
            *letters[:9],
            {"letter_id": 999, "published_at": START_TIME},
        ],
    )
    clusters = recovery.dead_letter_error_clusters(
        strained, source, tmp_path / "out"
    ).collect()
    assignments = written(strained, tmp_path / "out", "assignments").collect()
    assert sorted(cluster.letters for cluster in clusters) == sorted(
        Counter(true_labels).values()
    )
    assert len(
        {(true_labels[row.letter_id], row.cluster_id) for row in assignments}
    ) == len(templates)
    assert "login of <*> failed, password=<redacted>" in {
        cluster.template for cluster in clusters
    }
