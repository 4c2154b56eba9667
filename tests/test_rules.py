import datetime as dt
import os
import random

import numpy as np
import pandas as pd

from tidemark.operators import rules as RU

START = dt.datetime(2025, 1, 1)


def by_hand(series, split, horizon, least):
    """The rules by plain loops over pairs and hours; ``split`` is an hour number."""
    hours, found = len(next(iter(series.values()))), {}
    for driver in (s for s in series if not s.startswith("market_")):
        last, state = None, []
        for v in series[driver]:
            last = last if v is None else round(v, 6)
            state.append(last)
        early = sorted(v for v in state[:split] if v is not None)
        if not early:
            continue
        q = [next(v for v in early if 4 * sum(x <= v for x in early) >= k * len(early)) for k in (1, 2, 3)]
        tokens = [None if v is None else sum(v > x for x in q) for v in state]
        for target in (s for s in series if s.startswith("market_") and s.endswith("_close")):
            v, seen = series[target], {}
            for h in range(3, hours - horizon):
                key = tuple(tokens[h - 3:h + 1])
                if None in key or v[h] in (None, 0) or v[h + horizon] is None or h < split <= h + horizon:
                    continue
                seen.setdefault(key, ([], []))[h >= split].append(v[h + horizon] / v[h] - 1)
            for key, (train, held) in seen.items():
                if len(train) >= least:
                    mean = sum(train) / len(train)
                    found[target, driver, *key] = ("buy" if mean > 0 else "sell" if mean < 0 else "hold", len(train), round(mean, 9),
                                                   len(held), round(sum(held) / len(held), 9) if held else None)
    return found


def test_rules_equal_plain_loops_and_are_found_by_their_tokens(spark, tmp_dir):
    rng = random.Random(5)
    gaps = lambda values: [None if rng.random() < 0.1 else v for v in values]
    series = {
        "market_a_close": gaps([100 + rng.gauss(0, 3) for _ in range(300)]), "market_b_close": [0.0] * 20 + [2.0] * 280,
        "market_a_volume": [5.0] * 300, "solar_x": gaps([float(h // 10 % 4) for h in range(300)]),
        "solar_late": [None] * 250 + [1.0] * 50, "solar_same": [None] * 7 + [1.23456789] * 293}
    rows = [(name, START + dt.timedelta(hours=h), v) for name, values in series.items() for h, v in enumerate(values)]
    aligned = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    split = START + dt.timedelta(hours=180)
    expected = by_hand(series, 180, 24, 10)
    assert {k[1] for k in expected} == {"solar_x", "solar_same"} and {v[0] for v in expected.values()} == {"buy", "sell", "hold"}
    shown = lambda df: {tuple(r[:6]): (r[6], r[7], round(r[8], 9), r[9], None if r[10] is None else round(r[10], 9)) for r in df.collect()}
    path = os.path.join(tmp_dir, "rules")
    RU.save_rules(RU.mine_rules(aligned, split), path)
    assert shown(RU.saved_rules(spark, path)) == expected
    assert shown(RU.saved_rules(spark, path, (0, 0, 0, 0))) == {k: v for k, v in expected.items() if k[2:] == (0, 0, 0, 0)}
    # Small tiles, in series and in hours, change nothing.
    assert shown(RU.mine_rules(aligned, split, series_per_block=2, hours_per_block=50)) == expected
    assert RU.mine_rules(aligned.limit(0), split).count() == 0


def test_rare_patterns_are_dropped_before_their_sums_move():
    h = np.arange(40)
    returns = pd.DataFrame({"series": ["t"], "h": [h], "r": [np.ones(40)]})
    # Pattern 5 has 20 hours before the split and 10 after it, pattern 6 has 4 and 6.
    code = np.repeat([10, 11, 12, 13], [20, 10, 4, 6])
    patterns = pd.DataFrame({"series": ["d"], "h": [h], "code": [code]})
    assert RU._add_up(10)(returns, patterns).to_numpy().tolist() == [["t", "d", 5, 20, 20.0, 10, 10.0]]
    assert RU._add_up(0)(returns, patterns)["pattern"].tolist() == [5, 6]
