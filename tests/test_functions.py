"""Column functions on small rows built here, including awkward ones."""

import datetime

from pyspark.sql import functions as F

from fundsift.functions.dates import parse_deal_date, read_deal_date
from fundsift.functions.money import parse_money
from fundsift.functions.text import blank_to_null, fold_case_and_spaces, normalise_text, strip_whitespace, title_case


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_whitespace_all_unicode_spaces(spark):
    got = _one(spark, strip_whitespace, ["\t a \n", "\xa0b　", "  ", None, "c d", "\x1ce\x1f"])
    assert got == ["a", "b", "", None, "c d", "e"]


def test_blank_to_null_tokens_before_trimming(spark):
    got = _one(spark, blank_to_null, ["NA", " NA ", "\t", "", "null", "x "])
    assert got == [None, " NA ", None, None, None, "x "]


def test_normalise_text(spark):
    assert _one(spark, normalise_text, ["  NA", "N/A", " a ", "   "]) == ["NA", None, "a", None]


def test_title_case_like_python(spark):
    words = ["pre-series a", "HealthAI", "o'neil", "3m co", "sERIES b", "ØSTERLUND", "DataHUB",
             "a b", "x y", "ǆemal", "  two  spaces ", "ÉCOLE-NORMALE"]
    got = _one(spark, title_case, words)
    assert got == [w.title() for w in words]


def test_parse_money_shapes(spark):
    values = ["$1,234,567", "₹9,00,000", "1 000", "1e6", "-$5", "$-5", "$", "€5", "5M", "(500)", "5d",
              "0x1p3", "NaN", "inf", "1_000", "1e30", "USD 1,234", "-0", "NA", " ", None, ".5", "7."]
    got = _one(spark, parse_money, values)
    assert got == [1234567.0, 900000.0, 1000.0, 1e6, -5.0, -5.0, None, None, None, None, None,
                   None, None, None, None, None, None, 0.0, None, None, None, 0.5, 7.0]
    assert str(got[17]) == "0.0"


def test_parse_deal_date(spark):
    values = ["2020-01-05", "2020-1-5", " 2021-8-9\t", "2020-02-30", "junk", "05/01/2020", "2021-07-11 15:32:00",
              "2021", "Q3 2021", None]
    got = _one(spark, parse_deal_date, values)
    d = datetime.date
    assert got == [d(2020, 1, 5), d(2020, 1, 5), d(2021, 8, 9), None, None, None, None, None, None, None]


def test_folding_lowers_letter_by_letter(spark):
    given = spark.createDataFrame([("ΟΔΟΣ \u00a0 Fund",)], "v string")
    assert given.select(fold_case_and_spaces("v")).first()[0] == "οδοσ fund"


def test_values_that_are_clean_already_and_almost_clean_ones(spark):
    values = ["Acme", "Pre-Series A", "HealthAI", "3M Co", "O'neil", "Été Co", "A\u00a0b", "", "Co é", "iOS", "A1b"]
    assert _one(spark, title_case, values) == [v.title() for v in values]
    assert _one(spark, strip_whitespace, ["a", "~ ", " !", "a\u3000", "é "]) == ["a", "~", "!", "a", "é"]


def test_dates_are_read_without_a_formatter(spark):
    read = spark.createDataFrame([("0000-01-01",), ("2021-8-5",), ("2021-02-30",), ("2021-08-05\n",)], "t string").select(read_deal_date("t").cast("string"))
    assert [row[0] for row in read.collect()] == ["0000-01-01", "2021-08-05", None, None]
    assert "gettimestamp" not in read._jdf.queryExecution().analyzed().toString().lower()
