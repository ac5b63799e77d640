import sys

from pyspark.sql import functions as F

from backbeat.functions.tags import TagBody
from backbeat.functions.text import UNICODE_WHITESPACE, strip_unicode, trim_spaces
from backbeat.functions.time import parse_instant, utc_date, utc_hour
from tests.fixtures import TAG_CASES, tag_responses


def test_unicode_whitespace_is_pythons():
    expected = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    assert UNICODE_WHITESPACE == expected


def test_strip_matches_python_and_trim_keeps_tabs(spark):
    # Made-up names with assorted white space around them.
    texts = ["\t　 Ab c \n", " ,\tDi ", " x ", "", "   ", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(strip_unicode(F.col("s")).alias("a"), trim_spaces(F.col("s")).alias("b")).collect()
    assert [r.a for r in rows] == [t.strip() for t in texts]
    assert [r.b for r in rows] == [t.strip(" ") for t in texts]


def test_parse_instant_accepts_zone_forms_only(spark):
    base = 1709294400000000  # 2024-03-01T12:00:00Z in microseconds
    cases = {
        "2024-03-01T12:00:00Z": base,
        "2024-03-01T12:00:00.250Z": base + 250000,
        "2024-03-01T13:00:00.5+01:00": base + 500000,
        "2024-03-01T12:00:00": None,
        "2024-03-01 12:00:00Z": None,
        "junk": None,
        "2024-13-01T12:00:00Z": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.us for r in df.select("s", F.unix_micros(parse_instant(F.col("s"))).alias("us")).collect()}
    assert got == cases


def test_utc_calendar_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-02T00:30:00Z",)], "s string").select(
        parse_instant(F.col("s")).alias("t")
    )
    row = df.select(utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).first()
    assert str(row.d) == "2024-01-02" and row.h == 0


def test_tag_status_cases(spark):
    body = TagBody(F.col("body"))
    rows = (
        body.with_parsed(tag_responses(spark))
        .withColumn("status", body.status())
        .withColumn("genres", body.genres(F.col("status")))
        .collect()
    )
    got = {r.artist_name: (r.status, r.genres) for r in rows}
    for name, _, status, genres in TAG_CASES:
        assert got[name] == (status, genres), name
