"""As-of join of facts to published versions, against a brute-force search."""

import datetime as dt
import random

from monthstar.functions.dates import OPEN_END
from monthstar.operators.asof import as_of_join
from monthstar.operators.publish import publish_all

D = dt.date


def _brute(facts, versions):
    out = []
    for c, d in facts:
        hits = [v for v in versions if v[0] == c and v[3] <= d <= v[4]]
        best = max(hits, key=lambda v: v[3]) if hits else None
        out.append((c, d, best[1] if best else None))
    return sorted(out, key=str)


def test_matches_brute_force_on_published_marts(spark):
    # made-up customers and versions, drawn at random for the test
    rnd = random.Random(7)
    rows = []
    runs = [D(2024, m, 28) for m in range(1, 13)]
    for c in range(40):
        present = [r for r in runs if rnd.random() < 0.6]
        for i, r in enumerate(present):
            start = D(2024, rnd.randint(1, 12), rnd.randint(1, 28)) if i == 0 else r
            rows.append((c, f"L{rnd.randint(0, 3)}", r, start, OPEN_END))
    mart = publish_all(spark.createDataFrame(
        rows, "customer_id bigint, label string, record_date date, valid_from date, valid_to date"))
    versions = [tuple(r) for r in mart.select("customer_id", "label", "record_date",
                                               "valid_from", "valid_to").collect()]
    facts = sorted({(c, r) for c in range(40) for r in runs if rnd.random() < 0.5})
    fdf = spark.createDataFrame(facts, "customer_id bigint, record_date date")
    got = as_of_join(fdf, "record_date", {"v": (mart, ["label"])})
    got = sorted((tuple(r) for r in got.select("customer_id", "record_date", "label").collect()), key=str)
    assert got == _brute(facts, versions)
