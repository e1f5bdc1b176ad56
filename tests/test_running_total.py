"""Running totals over ranges against a plain sum."""

from itertools import accumulate, groupby

from pyspark.sql import functions as F

from stocklens.operators.running import running_total


def test_totals_start_anew_in_each_group_and_cross_ranges(spark):
    rows = [((None, "a", "b")[i % 3 if i < 60 else 1], i * 7919 % 1000, i) for i in range(900)]
    frame = spark.createDataFrame(rows, "kind string, place int, amount long").repartition(9)
    found = running_total(frame, [F.col("place")], "amount", "total", within=("kind",)).collect()
    assert len(found) == len(rows)
    key = lambda row: (row[0] or "", row[1])
    expected = {}
    for kind, group in groupby(sorted(rows, key=key), key=lambda row: row[0]):
        group = list(group)
        expected |= {(kind, row[1]): total for row, total in zip(group, accumulate(row[2] for row in group))}
    assert {(r["kind"], r["place"]): r["total"] for r in found} == expected
    whole = running_total(frame, [F.desc("place")], "amount", "total").orderBy("place").first()
    assert whole["total"] == sum(row[2] for row in rows)
