import datetime as dt
import os
import random

import pytest

from tidemark.operators import reports as R

FOUND = "market_factor string, environmental_factor string, correlation double, lag_hours int, sample_size bigint, type string, rank int, in_top boolean"


def test_findings_are_explained(spark):
    names = spark.createDataFrame([("market_a_close", "Alpha", "the Alpha index")], "series string, name string, description string")
    cases = [("market_a_close", "schumann_upload_amplitude", 0.5, 2), ("market_b_close", "solar_kp", -0.5, 2),
             ("market_a_close", "gcp_upload_z", 0.2, 0), ("market_a_close", "x_flux", -0.2, 0), ("market_a_close", "odd", 0.2, 0)]
    rows = [(*c, 10, "", i, True) for i, c in enumerate(cases)]
    got = {r["rank"]: (r.headline, r.explanation) for r in R.explain_findings(spark.createDataFrame(rows, FOUND), names).collect()}
    assert [got[i][1] for i in range(5)] == [
        "Earth's electromagnetic resonance amplitude appears to positively predict the Alpha index with a 2-hour lead time. This could be useful for forecasting.",
        "Earth's geomagnetic field disturbance (Kp index) appears to negatively predict market_b_close with a 2-hour lead time. This could be useful for forecasting.",
        "When GCP random number generator coherence changes, the Alpha index shows a similar movement at the same time.",
        "When solar radio flux/sunspot activity changes, the Alpha index shows a contrary movement at the same time.",
        "When odd changes, the Alpha index shows a similar movement at the same time."]
    assert got[0][0] == "When Schumann Resonance increases, Alpha tends to rise 2h later"


def store_runs(spark, folder, runs):
    t0 = dt.datetime(2025, 10, 1)
    rows = [(run, t0 + dt.timedelta(hours=h), s, v) for run, series in runs.items() for s, values in series.items()
            for h, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:30], "run_id string, ts timestamp, series string, value double") \
        .write.parquet(os.path.join(folder, "aligned_runs.parquet"))
