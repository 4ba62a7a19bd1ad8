import base64
import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import to_tuples
from timepoint.functions import clock, naming


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates an expression over inputs in column `x` and returns an input-to-result dict."""

    def evaluate_expression(expression, data_type: str, cases) -> dict:
        return dict(
            to_tuples(
                spark.createDataFrame([(x,) for x in cases], f"x {data_type}").select(
                    "x", expression
                )
            )
        )

    return evaluate_expression


def epoch(text: str) -> int:
    return int(
        dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp()
    )


def test_service_date_rolls_over_at_8pm_in_standard_and_daylight_time(evaluate):
    cases = {
        epoch("2026-01-25 00:59:59"): dt.date(2026, 1, 24),
        epoch("2026-01-25 01:00:00"): dt.date(2026, 1, 25),
        epoch("2026-07-01 23:59:59"): dt.date(2026, 7, 1),
        epoch("2026-07-02 00:00:00"): dt.date(2026, 7, 2),
        0: dt.date(1969, 12, 31),
        None: None,
    }
    assert (
        evaluate(clock.service_date(clock.epoch_to_timestamp("x")), "bigint", cases)
        == cases
    )


def test_epoch_to_timestamp_returns_null_when_out_of_range(evaluate):
    cases = {0: dt.datetime(1970, 1, 1), 2**63 - 1: None, -(2**63): None}
    assert evaluate(clock.epoch_to_timestamp("x"), "bigint", cases) == cases


def test_service_day_starts_before_midnight_when_dst_begins(evaluate):
    cases = {
        dt.date(2026, 3, 7): epoch("2026-03-07 05:00"),
        dt.date(2026, 3, 8): epoch("2026-03-08 04:00"),
    }
    assert (
        evaluate(
            clock.service_day_start_epoch("x", lit("America/New_York")), "date", cases
        )
        == cases
    )


def test_parse_gtfs_time(evaluate):
    cases = {
        "7:05:09": 25509,
        "25:00:00": 90000,
        **dict.fromkeys(["7:5:09", "07:60:00", "07:00:00\n", "", None]),
    }
    assert evaluate(clock.parse_gtfs_time("x"), "string", cases) == cases


def test_parse_compact_date(evaluate):
    malformed = [
        "20260229",
        "2026-03-08",
        "00000101",
        "２０２６０３０８",
        " 20260308",
        None,
    ]
    cases = {"20240229": dt.date(2024, 2, 29), **dict.fromkeys(malformed)}
    assert evaluate(clock.parse_compact_date("x"), "string", cases) == cases


def test_invalid_timezones_are_null(evaluate):
    cases = {name: name for name in ("Europe/Berlin", "UTC", "Etc/GMT+5", "EST")}
    cases |= dict.fromkeys(
        ["europe/berlin", "Mars/Olympus", "+01:00", "UTC+1", "PST", "Z", ""]
    )
    assert evaluate(clock.valid_timezone_or_null(col("x")), "string", cases) == cases


def test_feed_key_encoding_round_trips_urls_of_any_length(evaluate):
    urls = ["", "https://a.example/?>>>???", "https://ö.example/" + "x" * 500]
    for url, key in evaluate(naming.encode_feed_key("x"), "string", urls).items():
        assert not set(key) & set("+/=\r\n")
        assert base64.urlsafe_b64decode(key + "==").decode() == url


def test_size_labels(evaluate):
    cases = {
        -5000: "-5000 B",
        999: "999 B",
        1000: "1.0 KB",
        1250: "1.2 KB",
        1350: "1.4 KB",
        999_999: "1000.0 KB",
        10**6: "1.0 MB",
        25 * 10**11: "2500.0 GB",
    }
    assert evaluate(naming.size_label("x"), "bigint", cases) == cases


def test_surrogate_keys_do_not_collide_on_nulls_or_delimiters(spark):
    pairs = [
        (None, None),
        (None, ""),
        ("", None),
        ("null", None),
        ("a-", "b"),
        ("a", "-b"),
    ]
    keys_df = spark.createDataFrame(pairs, "a string, b string").select(
        naming.surrogate_key("a", "b")
    )
    assert len(set(to_tuples(keys_df))) == len(pairs)
