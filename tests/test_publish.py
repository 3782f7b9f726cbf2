"""Publishing dimension versions: the one-pass form against a plain sequential model."""

import datetime as dt

from pyspark.sql import functions as F

from monthstar.functions.dates import OPEN_END
from monthstar.operators.publish import publish_all, publish_batch, refused_runs

D = dt.date
SCHEMA = "customer_id bigint, country string, record_date date, valid_from date, valid_to date"


def _sequential(rows):
    """Plain-Python model: runs in order; each row closes the latest-starting version."""
    mart = []
    runs = sorted({r[2] for r in rows})
    for run in runs:
        batch = [r for r in rows if r[2] == run]
        keys = {(m[0], m[3]) for m in mart}
        seen = set()
        if any((r[0], r[3]) in keys or (r[0], r[3]) in seen or seen.add((r[0], r[3])) for r in batch):
            continue
        for r in batch:
            mine = [m for m in mart if m[0] == r[0]]
            if mine:
                top = max(mine, key=lambda m: m[3])
                top[4] = r[3] - dt.timedelta(days=1)
            mart.append([r[0], r[1], r[2], r[3], OPEN_END])
    return sorted(tuple(m) for m in mart)


# Made-up conformed rows for the test.
ROWS = [
    # ordinary changes
    (1, "Chile", D(2024, 1, 28), D(2021, 3, 1), OPEN_END),
    (1, "Peru", D(2024, 3, 28), D(2024, 3, 28), OPEN_END),
    (1, "Chile", D(2024, 5, 28), D(2024, 5, 28), OPEN_END),
    # a first version starting in the future, then changes before it
    (2, "Chile", D(2024, 1, 28), D(2024, 9, 1), OPEN_END),
    (2, "Peru", D(2024, 3, 28), D(2024, 3, 28), OPEN_END),
    (2, "Chile", D(2024, 4, 28), D(2024, 4, 28), OPEN_END),
    # a later run repeating a published key is refused whole
    (3, "Chile", D(2024, 1, 28), D(2024, 6, 28), OPEN_END),
    (3, "Peru", D(2024, 6, 28), D(2024, 6, 28), OPEN_END),
    (4, "Peru", D(2024, 6, 28), D(2024, 6, 28), OPEN_END),
]


def test_matches_sequential_model(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in publish_all(df).select(*df.columns).collect())
    assert got == _sequential(ROWS)


def test_refused_runs(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert refused_runs(df, ["customer_id", "valid_from"]) == [D(2024, 6, 28)]


def test_repeat_within_a_run_is_refused(spark):
    rows = [(9, "Chile", D(2024, 2, 28), D(2024, 2, 28), OPEN_END),
            (9, "Peru", D(2024, 2, 28), D(2024, 2, 28), OPEN_END),
            (8, "Peru", D(2024, 3, 28), D(2024, 3, 28), OPEN_END)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert refused_runs(df, ["customer_id", "valid_from"]) == [D(2024, 2, 28)]


def test_run_by_run_needs_only_the_latest_versions(spark):
    """A customer whose first version starts in the future keeps later ones open; a repeated key is reported."""
    batch = spark.createDataFrame(ROWS, SCHEMA)
    latest = batch.limit(0).withColumn("is_latest", F.lit(True))
    settled, refused = [], []
    for run in sorted({r[2] for r in ROWS}):
        after = publish_batch(latest, batch.where(F.col("record_date") == F.lit(run))).collect()
        if any(r.repeats for r in after):
            refused.append(run)
            continue
        settled += [tuple(r)[:5] for r in after if r.state == "settled"]
        latest = spark.createDataFrame([tuple(r)[:6] for r in after if r.state == "latest"], latest.schema)
    assert refused == [D(2024, 6, 28)]
    assert sorted(settled + [tuple(r)[:5] for r in latest.collect()]) == _sequential(ROWS)
    assert all(r[4] != OPEN_END for r in settled)
