"""Unit tests for column expressions and date helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_compact, col

from feedpulse.functions.bins import bin_label, bins_from_edges
from feedpulse.functions.measures import post_engagement, strict_mean, video_engagement
from feedpulse.functions.tags import (
    distinct_tags,
    is_json_array,
    parse_json_tags,
    parse_literal_tags,
)
from feedpulse.functions.times import (
    to_epoch_ms,
    parse_date,
    report_dates,
    to_utc_date,
    to_utc_hour,
    to_utc_timestamp,
)
from feedpulse.periods import Period, days_between, parse_day
from tests.support import configured, make_df, ms, rows

# All tag lists below, including the malformed ones, are synthetic.
JSON_TAG_CASES = {
    "[1,2]": [1, 2],
    '["1","2"]': [1, 2],
    '[ "007", 2 ]': [7, 2],
    '[5, "5", 5.0, "5.0"]': [5, 5, 5, 5],
    '[2.9, "-2.9", 1e2, 0]': [2, -2, 100, 0],
    "[9007199254740993, 9007199254740993.0]": [2**53 + 1, 2**53 + 1],
    '[1,null,"","other",true,[2],{"a":3},"NaN","5d",1e30,4]': [1, *[None] * 9, 4],
    "\n[1]\n": [1],
    '[4,{"a":1,"a":2}]': [4, None],
    **dict.fromkeys(['[1],"x":2', "[1],5", "[1],5]", "[1]}]]"]),
    "[]": [],
    "[" + ",".join(['"3"'] * 20_000) + "]": [3] * 20_000,
    **dict.fromkeys(
        [None, "", "junk", "null", "{}", "5", '"[1]"', '["1"', "[1,]", "[01]"]
    ),
    **dict.fromkeys(["['1']", "[1]x", "[1]]", "[1][2]", "[1],[2]", "[NaN]"]),
}

LITERAL_TAG_CASES = {
    **dict.fromkeys(
        ["[1, 2]", "(1, 2)", "{1, 2}", "1,2", "['1', '2']", '["1","2.7"]'], [1, 2]
    ),
    **dict.fromkeys(["[1,]", "1", "[1.0]", "[None, 1]"], [1]),
    **dict.fromkeys(["[]", "", "[1 2]", "[1][2]", "junk", "NULL"], []),
    "[3, 3, -1]": [3, 3, -1],
    None: None,
}

CODEGEN_CONFIGS = {
    "compiled": {},
    "interpreted": {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    },
    "lenient": {"spark.sql.ansi.enabled": "false"},
}


def evaluate(spark, data_type, values, expression):
    input_df = make_df(
        spark, f"x {data_type}", [(value,) for value in values]
    ).repartition(2)
    return dict(rows(input_df.select("x", expression)))


@pytest.mark.parametrize("engine", CODEGEN_CONFIGS)
def test_parses_tag_lists(spark, engine):
    with configured(spark, CODEGEN_CONFIGS[engine]):
        assert (
            evaluate(spark, "string", JSON_TAG_CASES, parse_json_tags("x"))
            == JSON_TAG_CASES
        )
        non_null_tags = array_compact(parse_literal_tags("x"))
        assert (
            evaluate(spark, "string", LITERAL_TAG_CASES, non_null_tags)
            == LITERAL_TAG_CASES
        )


def test_is_json_array_accepts_any_element_type(spark):
    expected = {text: tags is not None for text, tags in JSON_TAG_CASES.items()}
    assert evaluate(spark, "string", JSON_TAG_CASES, is_json_array("x")) == expected


def test_distinct_tags_are_sorted_numerically(spark):
    text = "[10,null,9,10]"
    assert evaluate(spark, "string", [text], distinct_tags(parse_json_tags("x"))) == {
        text: [9, 10]
    }


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Sao_Paulo"])
def test_time_conversions_ignore_session_time_zone(spark, zone):
    # This local time falls in a daylight saving gap in São Paulo.
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123_000)
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        converted_df = (
            make_df(spark, "x bigint", [(ms(timestamp.isoformat()),)])
            .select(
                to_utc_timestamp("x").alias("ts"), to_utc_date("x"), to_utc_hour("x")
            )
            .withColumn("back", to_epoch_ms("ts"))
        )
        assert rows(converted_df) == [
            (timestamp, timestamp.date(), 0, ms(timestamp.isoformat()))
        ]


def test_out_of_range_timestamps_become_null(spark):
    expected = {-1: date(1969, 12, 31), 2**63 - 1: None, -(2**63): None, None: None}
    assert evaluate(spark, "bigint", expected, to_utc_date("x")) == expected
    assert (
        evaluate(spark, "bigint", expected, to_utc_timestamp("x").cast("date"))
        == expected
    )


def test_only_midnight_maps_to_two_report_dates(spark):
    midnight = ms("2018-11-27")
    before = date(2018, 11, 26)
    after = date(2018, 11, 27)
    expected = {
        midnight - 1: [before],
        midnight: [before, after],
        midnight + 1: [after],
    }
    assert evaluate(spark, "bigint", expected, report_dates("x")) == expected


def test_parse_date_accepts_only_day_first_or_iso_format(spark):
    expected = {
        **dict.fromkeys(["05-11-2018", "2018-11-05"], date(2018, 11, 5)),
        **dict.fromkeys(
            ["31-11-2018", "2018-02-29", "11-13-2018", "5-11-2018", "2018-11"]
        ),
        **dict.fromkeys(
            ["2018-11-05 ", "2018-11-05\n", "2018-11-05T00", "latest", "", None]
        ),
    }
    assert evaluate(spark, "string", expected, parse_date(col("x"))) == expected


def test_parse_day_rejects_month_first_format():
    assert parse_day("05-11-2018") == parse_day("2018-11-05") == date(2018, 11, 5)
    with pytest.raises(ValueError):
        parse_day("11-24-2018")


def test_date_ranges_reject_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2018, 11, 2), date(2018, 11, 1))
    with pytest.raises(ValueError):
        days_between(date(2018, 11, 2), date(2018, 11, 1))


def test_bins_include_only_their_upper_edge(spark):
    expected = {
        0: None,
        1: "(0, 10]",
        10: "(0, 10]",
        11: "(10, 20]",
        21: None,
        None: None,
    }
    assert (
        evaluate(spark, "bigint", expected, bin_label(col("x"), [0, 10, 20]))
        == expected
    )


@pytest.mark.parametrize("edges", [[], [1], [1, 1], [2, 1]])
def test_bin_edges_must_be_strictly_increasing(edges):
    with pytest.raises(ValueError):
        bins_from_edges(edges)


def test_engagement_scores_apply_weights_and_ignore_nulls(spark):
    schema = (
        "view_count bigint, like_count bigint, share_count bigint, comment_count bigint"
    )
    posts_df = make_df(spark, schema, [(1, 10, 100, 1000), (None, -1, None, 2)])
    assert rows(posts_df.select(post_engagement())) == [(11_051,), (15,)]
    assert rows(posts_df.select(video_engagement({"like_count": 2}))) == [(20,), (-2,)]


@pytest.mark.parametrize("values, mean", [([1, 2], 1.5), ([1, None], None), ([], None)])
def test_strict_mean_propagates_nulls(spark, values, mean):
    df = make_df(spark, "x bigint", [(value,) for value in values])
    assert rows(df.agg(strict_mean("x"))) == [(mean,)]
