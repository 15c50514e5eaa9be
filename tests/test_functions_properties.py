"""Column expressions agree with plain Python on many generated values
(checked a batch at a time, so each example list is one Spark job)."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardstats.functions.formats import days_and_hours
from wardstats.functions.money import conform_decimal, format_money
from wardstats.functions.times import MONTHS, parse_twelve_hour

BATCH = settings(max_examples=4, deadline=None)
cents = st.integers(min_value=-9_999_999, max_value=9_999_999)


def money_text(v: Decimal) -> str:
    body = f"{abs(v):.2f}"
    if body.startswith("0."):
        body = body[1:]
    return ("-$" if v < 0 else "$") + body


@BATCH
@given(st.lists(cents, min_size=1, max_size=200))
def test_format_money(spark, values):
    amounts = [Decimal(c).scaleb(-2) for c in values]
    df = spark.createDataFrame([(a,) for a in amounts], "v decimal(7,2)")
    got = [r[0] for r in df.select(format_money("v")).collect()]
    assert got == [money_text(a) for a in amounts]


def stay_text(seconds: int) -> str:
    days, rest = divmod(seconds, 86400)
    tenths = (rest + 180) // 360
    return f"{days} days {tenths // 10}.{tenths % 10} hour(s)"


@BATCH
@given(st.lists(st.integers(min_value=-10 * 86400, max_value=200 * 86400), min_size=1, max_size=200))
def test_days_and_hours(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s long")
    got = [r[0] for r in df.select(days_and_hours(F.col("s"))).collect()]
    assert got == [stay_text(v) for v in values]


@BATCH
@given(st.lists(st.integers(min_value=-10 ** 9, max_value=10 ** 9), min_size=1, max_size=200))
def test_conform_decimal_half_away_from_zero(spark, values):
    raw = [Decimal(v).scaleb(-3) for v in values]
    df = spark.createDataFrame([(r,) for r in raw], "v decimal(12,3)")
    got = [r[0] for r in df.select(conform_decimal("v", 7, 2)).collect()]
    want = []
    for r in raw:
        q = r.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(q if abs(q) < Decimal("100000") else None)
    assert got == want


def twelve_hour_text(ts: datetime, month_case: str, gap: str) -> str:
    mon = MONTHS[ts.month - 1]
    mon = mon.lower() if month_case == "lower" else mon.title() if month_case == "title" else mon
    hour = ts.hour % 12 or 12
    half = "AM" if ts.hour < 12 else "PM"
    return f"{ts.day:02d}/{mon}/{ts.year:04d}{gap}{hour:02d}:{ts.minute:02d}:{ts.second:02d}{gap}{half}"


@BATCH
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=4000 * 86400),
                          st.sampled_from(["upper", "lower", "title"]),
                          st.sampled_from([" ", "  ", "   "])), min_size=1, max_size=100))
def test_parse_twelve_hour_round_trip(spark, cases):
    base = datetime(2015, 1, 1)
    stamps = [base + timedelta(seconds=s) for s, _, _ in cases]
    texts = [twelve_hour_text(ts, case, gap) for ts, (_, case, gap) in zip(stamps, cases)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_twelve_hour("t")).collect()]
    assert got == stamps
