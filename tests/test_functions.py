"""Expression helpers and distributed order statistics against brute force."""

import hashlib
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.exprs import card_network, hours_between, rounded_ratio
from paymart.functions.ranking import group_middle_values, with_global_position


def _half_away(value: Decimal, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    sign = -1 if value < 0 else 1
    return sign * abs(value).quantize(q, rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=40, max_size=40))
def test_rounded_ratio_is_exact(spark, pairs):
    # Exact halves and near-halves are the interesting cases.
    pairs = pairs + [(1005, 1000), (-1005, 1000), (201, 200000), (1, 3), (2, 3), (5, 0), (0, 7)]
    schema = T.StructType([T.StructField("n", T.DecimalType(20, 4)), T.StructField("d", T.DecimalType(12, 2))])
    rows = [(Decimal(n).scaleb(-4), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, schema)
    got = df.select(rounded_ratio("n", "d", 2, num_scale=4, den_scale=2).alias("r")).collect()
    for (n, d), row in zip(rows, got):
        if d == 0:
            assert row.r is None
            continue
        with localcontext() as ctx:
            ctx.prec = 60
            expected = _half_away(n / d, 2)
        assert row.r == expected, (n, d)


def test_card_network_matches_md5_parity(spark):
    ids = [f"vc_{i:08d}" for i in range(200)] + [None, "", "Ümlaut-card"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r.n for r in df.select(card_network("id").alias("n")).collect()]
    for card, network in zip(ids, got):
        if card is None:
            assert network == "mastercard"
        else:
            even = int(hashlib.md5(card.encode("utf-8")).hexdigest()[:8], 16) % 2 == 0
            assert network == ("visa" if even else "mastercard")


def test_hours_between_keeps_fractions(spark):
    df = spark.createDataFrame(
        [("2025-03-09 01:30:00", "2025-03-09 03:30:00.000001")], "a string, b string"
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    (h,) = df.select(hours_between("a", "b")).first()
    assert abs(h - (2 + 1 / 3.6e9)) < 1e-12


def test_global_position_is_a_total_order(spark):
    rnd = random.Random(7)
    # One key holds a third of the rows; nulls and ties included.
    keys = ["hot"] * 300 + [rnd.choice(["a", "b", None]) for _ in range(600)]
    rows = [(k, rnd.randint(0, 50)) for k in keys]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = with_global_position(df, ["k", "v"], "pos", start=1).collect()
    assert sorted(r.pos for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.pos)
    as_keys = [((r.k is not None), r.k or "", r.v) for r in ordered]
    assert as_keys == sorted(as_keys)


def test_group_middle_values_give_the_exact_median(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(-1000, 10**12)) for _ in range(999)]
    rows += [(g, rnd.choice([None, rnd.randint(0, 100)])) for g in ["x", "y", None] for _ in range(rnd.randint(1, 40))]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = {r.g: (r.lower_middle + r.upper_middle) / 2 for r in group_middle_values(df, ["g"], "v").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = [v for gg, v in rows if gg == g and v is not None]
        if values:
            expected[g] = statistics.median(values)
    assert got == expected


def test_durations_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = [("2026-03-08 02:44:46.622329", "2026-03-11 03:42:46.622329"),   # starts in a skipped hour
            ("2025-11-02 01:30:00", "2025-11-02 01:29:59.999999"),          # repeated hour, negative
            ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25")]
    got = {}
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame(rows, "a string, b string").select(
                F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
            got[tz] = [r.h for r in df.select(hours_between("a", "b").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [72.96666666666667, -1e-06 / 3600, 0.75 / 3600]
    for values in got.values():
        assert [round(v, 12) for v in values] == [round(v, 12) for v in expected]
