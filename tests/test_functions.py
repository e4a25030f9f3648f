"""Edge values of the cleansing and loading expressions.

The delivered texts below, malformed ones included, are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from warestar.functions.text import decimal_comma_number, integer_text, rule_value, short_date


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    value, valid = fn(F.col("v"))
    return [(r.value, r.valid) for r in df.select(value.alias("value"), valid.alias("valid")).collect()]


@pytest.mark.parametrize("rule,text,expected", [
    ("Q", '" a "', " a "),
    ("Q", '""', ""),
    ("QB", '"5-LOW          "', "5-LOW"),
    ("QB", '  "BUILDING  "', "BUILDING"),
    ("QBD", '"..a. "b". "', 'a. "b'),
    ("QBD", '"Größe café. "', "Größe café"),
])
def test_trim_rules(spark, rule, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(rule_value(F.col("v"), rule)).first()[0] == expected


def test_trim_passes_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(rule_value(F.col("v"), "QBD")).first()[0] is None


def test_decimal_comma_money(spark):
    got = _eval(spark, ["172799,49", ",04", "-12,40", "17", "1.234,56", "12,50,0", "", None],
                decimal_comma_number)
    assert got == [(172799.49, True), (0.04, True), (-12.4, True), (17.0, True),
                   (None, False), (None, False), (None, False), (None, True)]


def test_short_dates(spark):
    got = _eval(spark, ["29.02.96", "29.02.00", "2.1.96", "31.12.69", "01.01.70",
                        "31.02.96", "02.01.1996", "29.02.97", "13.13.99", None], short_date)
    assert got == [
        (dt.date(1996, 2, 29), True), (dt.date(2000, 2, 29), True), (dt.date(1996, 1, 2), True),
        (dt.date(2069, 12, 31), True), (dt.date(1970, 1, 1), True),
        (None, False), (None, False), (None, False), (None, False), (None, True)]


def test_integer_text_rounds_half_away_from_zero(spark):
    got = _eval(spark, ["902.5", "-902.5", "902.4", "17", "902,5", "x", None], integer_text)
    assert got == [(903, True), (-903, True), (902, True), (17, True),
                   (None, False), (None, False), (None, True)]


def test_integer_text_takes_all_of_64_bits_and_rounds_once(spark):
    most = 2 ** 63 - 1
    got = _eval(spark, ["9000000000000000001", str(most), str(most + 1), "0.49999999999", "-0.5"], integer_text)
    assert got == [(9000000000000000001, True), (most, True), (None, False), (0, True), (-1, True)]


def test_enforce_contract_fails_on_bad_rows(spark):
    from pyspark.errors import PySparkException

    from warestar.operators.cleanse import enforce_contract
    from warestar.specs import CUSTOMER

    good = spark.createDataFrame([(1, "ok", "addr", 7, "1-2", 1.0, "SEG", "note")],
                                 CUSTOMER.core_schema)
    assert enforce_contract(good, CUSTOMER).count() == 1
    for bad in [(None, "ok", "a", 7, "p", 1.0, "s", "c"),
                (2, "n" * 26, "a", 7, "p", 1.0, "s", "c")]:
        df = spark.createDataFrame([bad], CUSTOMER.core_schema)
        with pytest.raises(PySparkException):
            enforce_contract(df, CUSTOMER).collect()


def test_short_date_reads_every_day_of_the_century(spark):
    days = [dt.date(1970, 1, 1) + dt.timedelta(n) for n in range(36525)]
    real = {f"{d.day}.{d.month}.{d:%y}": d for d in days} | {f"{d:%d.%m.%y}": d for d in days}
    texts = {f"{d}.{m}.{y:02d}" for d in range(33) for m in range(14) for y in range(100)} | set(real)
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", short_date(F.col("t"))[0].alias("day"))
    assert {r.t: r.day for r in parsed.collect() if r.day} == real
    # Parsing by a date pattern takes about twice as long as a cast.
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
