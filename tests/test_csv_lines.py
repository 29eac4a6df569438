"""The CSV line parser reads back what a standard CSV writer wrote."""

from __future__ import annotations

import csv
import io
import random
import string

from pyspark.sql import functions as F

from cyclepulse.operators.stats import group_stats
from cyclepulse.sources.export_folder import field_count, field_value, split_fields

# Made-up field values mixing commas, quotes, blanks and plain text.
ALPHABET = string.ascii_letters + string.digits + ' ,"&()-.'


def _random_field(rng: random.Random) -> str:
    n = rng.randint(1, 12)
    return "".join(rng.choice(ALPHABET) for _ in range(n)).strip() or "x"


def test_round_trip_against_python_csv(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        fields = [_random_field(rng) for _ in range(rng.randint(1, 9))]
        fields = [f if f != "NA" else "N A" for f in fields]
        buf = io.StringIO()
        quoting = csv.QUOTE_ALL if rng.random() < 0.3 else csv.QUOTE_MINIMAL
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = df.select(
        "line",
        field_count("line").alias("n"),
        F.transform(split_fields("line"), field_value).alias("values"),
    ).collect()
    by_line = {r.line: (r.n, r.values) for r in got}
    for line, fields in rows:
        n, values = by_line[line]
        assert n == len(fields), line
        assert values == fields, line


def test_approximate_stats_option(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 1002)], "k string, x double")
    exact = group_stats(df, ["k"], "x").first()
    approx = group_stats(df, ["k"], "x", exact=False).first()
    assert (exact.n, exact.mean, exact.median) == (1001, 501.0, 501.0)
    assert approx.n == 1001 and abs(approx.median - 501.0) <= 1.0
    assert approx.sd == exact.sd or abs(approx.sd - exact.sd) < 1e-9
