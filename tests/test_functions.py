"""Unit tests for column expressions, using hand-picked inputs."""

import sys
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, timestamp_micros

from gatemeter.functions.prompts import word_count
from gatemeter.functions.times import (
    parse_iso_timestamp,
    is_on_utc_date,
    utc_date,
    utc_month,
)
from gatemeter.operators.prompts import keyword_rule_audit, with_category, with_features
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.support import assert_rows_equal, values


def make_query_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "query_text string")


def test_prompt_features(spark):
    expected = [
        ("Write an email", 3, 14, False, False, 0, "code_generation"),
        ("classic rock", 2, 12, False, False, 0, "code_generation"),
        ("What is a prefix?", 4, 17, False, False, 1, "code_debugging"),
        ("EXPLAIN why, why", 3, 16, False, False, 1, "explanation"),
        ("translation summary", 2, 19, False, False, 0, "translation"),
        ("Summarize https://a.b", 2, 21, False, True, 0, "summarization"),
        ("newsletter", 1, 10, False, False, 0, "writing"),
        ("sentiment HTTP://A.B", 2, 20, False, False, 0, "analysis"),
        ("our devs", 2, 8, False, False, 0, "comparison"),
        ("show the whole", 3, 14, False, False, 2, "general_qa"),
        ("```x", 1, 4, True, False, 0, "general_qa"),
        ("what  is 🙂", 3, 10, False, False, 1, "general_qa"),
        ("FIX IT, ZOË", 3, 11, False, False, 0, "code_debugging"),
        ("FİX", 1, 3, False, False, 0, "general_qa"),
        ("x" * 100_000 + " vs", 2, 100_003, False, False, 0, "comparison"),
        ("", 0, 0, False, False, 0, "general_qa"),
        (None, None, None, None, None, None, None),
    ]
    assert_rows_equal(
        with_features(make_query_text_df(spark, [row[0] for row in expected])), expected
    )


def test_word_count_matches_python_split(spark):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    samples = [
        f"{sep}a{sep}{sep}b"
        for sep in [*whitespace, "\u200b", "\u180e", "\ufeff", "\x1b"]
    ]
    counts_df = make_query_text_df(spark, samples).withColumn(
        "words", word_count(col("query_text"))
    )
    assert_rows_equal(counts_df, [(text, len(text.split())) for text in samples])


def test_accepts_custom_keyword_rules(spark):
    rules = {"mail": ["email"], "code": ["write", "c++"]}
    prompts_df = make_query_text_df(
        spark, ["Write an email", "rewrite in C++", "hello"]
    )
    assert values(with_category(prompts_df, rules), "category") == [
        ("code",),
        ("general_qa",),
        ("mail",),
    ]
    assert_rows_equal(
        keyword_rule_audit(prompts_df, rules),
        [
            ("mail", "email", 1, 0, 0),
            ("code", "write", 2, 1, 1),
            ("code", "c++", 1, 0, 0),
        ],
    )


def test_parses_iso_timestamps_with_microsecond_precision(spark):
    expected = [
        ("2025-06-01T10:00:00", datetime(2025, 6, 1, 10, tzinfo=UTC)),
        ("2025-06-01 10:00:00.5Z", datetime(2025, 6, 1, 10, 0, 0, 500_000, tzinfo=UTC)),
        (
            "2024-02-29T00:00:00.000001+05:30",
            datetime(2024, 2, 28, 18, 30, 0, 1, tzinfo=UTC),
        ),
        ("2025-06-01T10:00:00-18:00", datetime(2025, 6, 2, 4, tzinfo=UTC)),
        ("0001-01-02T00:00:00", datetime(1, 1, 2, tzinfo=UTC)),
        ("1582-10-10 00:00:00", datetime(1582, 10, 10, tzinfo=UTC)),
        *((text, None) for text in INVALID_TIMESTAMPS),
    ]
    input_df = make_query_text_df(spark, [text for text, _ in expected])
    assert_rows_equal(
        input_df.withColumn("instant", parse_iso_timestamp(col("query_text"))), expected
    )


def test_dates_use_utc_before_and_after_unix_epoch(spark):
    timestamp = timestamp_micros("id")
    dates_df = spark.range(-1, 1).select(
        utc_date(timestamp).alias("day"),
        utc_month(timestamp).alias("month"),
        is_on_utc_date(timestamp, date(1970, 1, 1)).alias("on_first_day"),
    )
    assert values(dates_df) == [
        (date(1969, 12, 31), date(1969, 12, 1), False),
        (date(1970, 1, 1), date(1970, 1, 1), True),
    ]
