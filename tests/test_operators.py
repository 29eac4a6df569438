"""Column and row operators on a few made-up trips, nulls included."""

from __future__ import annotations

import numpy as np
import pytest

from cyclepulse import jobs
from cyclepulse.operators.filters import different_endpoint, drop_missing, same_endpoint
from cyclepulse.operators.reshape import unpivot
from cyclepulse.operators.stats import exact_quantiles
from cyclepulse.plans import routes
from cyclepulse.plans.jobs_write import route_reports, saved_route_measures
from cyclepulse.plans.trips import clean_trips
from cyclepulse.sources.tables import read_trips


@pytest.fixture(scope="module")
def ends(spark):
    return spark.createDataFrame([("A", "A"), ("A", "B"), (None, "B"), ("A", None), (None, None)], "a string, b string")


def test_endpoint_filters_drop_nulls(ends):
    assert [tuple(r) for r in same_endpoint(ends, "a", "b").collect()] == [("A", "A")]
    assert [tuple(r) for r in different_endpoint(ends, "a", "b").collect()] == [("A", "B")]
    assert drop_missing(ends, "a").count() == 3 and drop_missing(ends, "a", "b").count() == 2


def test_unpivot_keeps_nulls(spark):
    wide = spark.createDataFrame([("r", 1, None)], "id string, x int, y int")
    assert {tuple(r) for r in unpivot(wide, ["id"]).collect()} == {("r", "x", 1), ("r", "y", None)}


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_column_jobs_keep_values(spark, tiny):
    chosen = jobs.select_columns(spark, tiny)
    assert same(chosen, jobs.clean_trips(spark, tiny).select(chosen.columns))
    usage = jobs.route_usage(spark, tiny)
    dropped = jobs.drop_columns(spark, tiny)
    assert dropped.columns == [c for c in usage.columns if c not in ("member_trips", "member_duration_s")]
    assert same(dropped, usage.select(dropped.columns))
    renamed = jobs.rename_columns(spark, tiny)
    assert same(renamed, usage.select("origin", "destination", "casual_trips", "member_trips").select(renamed.columns))


def test_quantiles_of_values_crowded_in_a_narrow_span(spark):
    values = np.random.default_rng(5).permutation(1000 + np.arange(20_001) ** 2 / 1e9)
    rows = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = {r.p: r.quantile for r in exact_quantiles(rows, [], "v", [0.25, 0.5, 0.9]).collect()}
    assert all(got[p] == pytest.approx(np.quantile(values, p), rel=1e-14) for p in got) and len(got) == 3


def test_top_routes_from_the_saved_table(spark, tiny, scratch):
    clean = clean_trips(read_trips(spark, tiny))
    route_reports(spark, clean, scratch)
    saved = saved_route_measures(spark, scratch)
    got, expected = routes.top_routes(saved, "casual"), jobs.top_casual_routes(spark, tiny)
    assert same(got, expected)
    assert not any("trips.parquet" in f for f in got.inputFiles())
