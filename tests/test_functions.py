import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import labels as L
from tidemark.functions.names import clean_symbol, factor_base, is_blacklisted
from tidemark.functions.timeparse import parse_iso_utc


def test_time_text_shapes(spark):
    rows = [("2025-09-15T18:00:00.000Z",), ("2025-09-15 18:00:00-04:00",), ("2025-09-15",),
            ("2025-09-15T18:01:00",), ("NaT",), ("n/a",), ("15/09/2025 09:30",), ("",), (None,),
            ("12:30:00",), ("1757959200",), ("2025-02-30T00:00:00Z",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(parse_iso_utc(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2025, 9, 15, 18), dt.datetime(2025, 9, 15, 22),
                       dt.datetime(2025, 9, 15), dt.datetime(2025, 9, 15, 18, 1)]
    assert got[4:] == [None] * 8


def test_names(spark):
    df = spark.createDataFrame([("^VIX",), ("BRK.B",)], "s string")
    assert [r[0] for r in df.select(clean_symbol(F.col("s"))).collect()] == ["VIX", "BRK_B"]
    df = spark.createDataFrame([("x_lower_band",), ("market_spy_close",)], "s string")
    assert [r[0] for r in df.select(factor_base(F.col("s"))).collect()] == ["xer_band", "market_spy"]
    df = spark.createDataFrame([("gcp_upload_egg_id",), ("x_grid",), ("geomagnetic_f107_flux_quality",)],
                               "s string")
    assert [r[0] for r in df.select(is_blacklisted(F.col("s"))).collect()] == [True, False, True]


def test_labels(spark):
    df = spark.createDataFrame([(-0.7,), (0.5,), (0.4,), (0.3999,)], "r double")
    assert [r[0] for r in df.select(L.strength_label(F.col("r"))).collect()] == [
        "Very Strong", "Strong", "Moderate", "Weak"]
    drivers = ["schumann_upload_frequency", "schumann_upload_power", "planetary_499_mars_x",
               "planetary_310_x", "geomagnetic_planetary_k_index_kp_index", "geomagnetic_f107_flux_flux",
               "solar_wind", "gcp_upload_z_score", "other_thing"]
    df = spark.createDataFrame([(d,) for d in drivers], "d string")
    assert [r[0] for r in df.select(L.driver_display_name(F.col("d"))).collect()] == [
        "Schumann Frequency", "Schumann Resonance", "Mars Position", "Planetary Factor",
        "Planetary Factor", "Geomagnetic Activity", "Solar Activity", "Global Consciousness",
        "other thing"]
