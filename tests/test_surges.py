"""The surge scan against every block counted by itself."""

import math
from collections import Counter

from geoevents.plans import jobs as J
from geoevents.operators.surges import surge_scan


def plain(rows):
    """Rows (x, y, month number) to the best block of each end month."""
    cells, n = Counter((x, y) for x, y, _ in rows), len(rows)
    out = {}
    for end in {m for *_, m in rows}:
        best = None
        for r in range(11):
            for k in range(1, 7):
                recent = [(x, y) for x, y, m in rows if end - k < m <= end]
                for a, b in sorted(cells):
                    c = sum(abs(x - a) <= r and abs(y - b) <= r for x, y in recent)
                    e = sum(v for (x, y), v in cells.items() if abs(x - a) <= r and abs(y - b) <= r) * len(recent) / n
                    if c > e:
                        llr = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if c < n else 0)
                        if best is None or llr > best[-1] + 1e-9:
                            best = (f"bin_{a}_{b}", r, k, c, e, llr)
        if best:
            out[f"{end // 12}-{end % 12 + 1:02d}"] = best
    return out


def test_surges_equal_all_blocks(spark):
    # Made-up crimes: a spread of cells, and a surge in two months at one corner.
    rows = [(100 + i * 7 % 23, 50 + i * 5 % 19, 2020 * 12 + i * 11 % 14) for i in range(90)]
    rows += [(101 + i % 2, 51, 2020 * 12 + 5 + i % 2) for i in range(12)]
    crime = spark.createDataFrame([(x, y, f"{m // 12}-{m % 12 + 1:02d}-15") for x, y, m in rows], "bin_x long, bin_y long, d string"
                                  ).selectExpr("bin_x", "bin_y", "date(d) as event_date")
    want, got = plain(rows), {r.period: tuple(r)[1:] for r in surge_scan(crime).collect()}
    assert got.keys() == want.keys()
    for period, (*block, expected, llr) in want.items():
        assert list(got[period][:4]) == block, period
        assert math.isclose(got[period][4], expected) and math.isclose(got[period][5], llr)


def test_every_month_of_the_lake(spark, small):
    rows = J.crime_surge_scan(spark, small).collect()
    months = J.lake(spark, small).tagged("crime").select("year", "month").distinct().count()
    assert 0 < len(rows) == len({r.period for r in rows}) <= months and all(r.crimes > r.expected and r.llr > 0 for r in rows)
    assert surge_scan(J.lake(spark, small).tagged("crime").limit(0)).count() == 0
