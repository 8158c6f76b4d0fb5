"""Time-based train/test split, so that models are evaluated on unseen future data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gatemeter.functions.times import DAY

TEST_DAYS = 14


class TrainTestSplit(NamedTuple):
    """Earlier requests for training and later requests for testing."""

    training: DataFrame
    test: DataFrame


def split_by_time(logs: DataFrame, days: int = TEST_DAYS) -> TrainTestSplit:
    """Hold out the last ``days`` UTC days, up to and including the day of the latest request."""
    latest_micros = logs.agg(unix_micros(F.max("timestamp"))).first()[0] or 0
    first_test_day = latest_micros // DAY - days + 1
    is_test = col("timestamp") >= timestamp_micros(lit(first_test_day * DAY))
    return TrainTestSplit(logs.filter(~is_test), logs.filter(is_test))
