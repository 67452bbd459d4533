"""End-to-end CLI tests, from raw input files to published CSV. All test data is synthetic."""

import json
from pathlib import Path

import pytest

from feedpulse.catalog import discover_queries
from feedpulse.cli import main
from feedpulse.sources.tables import Tables
from tests.support import sorted_rows, read_csv_records, make_df, ms, write_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def landed(tmp_path):
    noon = ms("2018-11-05 12:00")
    video = {
        "videoId": 1,
        "publishDate": noon,
        "channelName": "ours",
        "tags": [30],
        "count": 8,
    }
    posts = [
        {
            "videoId": n,
            "userId": user,
            "publishDate": noon,
            "tags": '["30"]',
            "viewCount": 2,
        }
        for n, user in enumerate([5, 5, 6, 9])
    ]
    payloads = {
        "VIEW": {"weeklyVideoView": [video], "dailyVideoView": [video]},
        "LIKE": {"weeklyVideoLike": [{"videoId": 1, "count": 2}]},
        "posts": {"list": posts},
        "followers": {"list": [{"userId": 5, "followers": 3}]},
    }
    for endpoint, data in payloads.items():
        write_text(
            tmp_path / "landed" / endpoint / "1.json",
            json.dumps({"data": data}, indent=2),
        )
    write_text(tmp_path / "landed/SHARE/1.json", "<html>busy</html>")
    return ["--response-files", str(tmp_path / "landed"), "--start", "05-11-2018"]


def test_daily_video_from_files(landed, out):
    options = ["--house-channel", "ours"]
    main(["daily-video", *landed, "--end", "06-11-2018", *options, "--output", out])
    assert read_csv_records(f"{out}/video_performance/period=2018-11-05") == [
        [
            "1",
            "2018-11-05 12:00:00.000",
            "",
            "ours",
            "[30]",
            "8",
            "2",
            "0",
            "0",
            "0",
            "18",
            "image",
        ]
    ]


def test_weekly_tags_from_files(landed, out, tmp_path):
    files = [
        write_text(tmp_path / name, '"[30, 31]"\n')
        for name in ("login.csv", "anonymous.csv")
    ]
    options = ["--master-tags", "30", "31", "--interest-files", *files]
    main(["weekly-tags", *landed, "--end", "11-11-2018", *options, "--output", out])
    records = read_csv_records(f"{out}/tag_view_rates/period=2018-11-05_to_2018-11-11")
    assert records == [["30", "8", "1", "2", "8.0", "4.0"]]


def test_daily_ugc_from_files(spark, landed, out, tmp_path):
    make_df(spark, "bot_accounts", [(9,)]).createOrReplaceTempView("seeded")
    options = ["--bot-table", "seeded", "--lookback", "2018-11-01"]
    options += [
        "--tag-names-file",
        write_text(tmp_path / "t.csv", 'tag_id,tag_name\n30,"a, b"\n'),
    ]
    options += ["--user-names-file", write_text(tmp_path / "u.csv", "6,Mira,NULL\n")]
    main(["daily-ugc", *landed, "--end", "2018-11-06", *options, "--output", out])
    expected = {
        "daily_figures": ["4", "3", "1", "2", "3.0", "3", "1", "", ""],
        "tag_performance": ["30", "a, b", "3", "6", "0", "0", "0", "6"],
        "top_creators_window": ["6", "1", "Mira", ""],
    }
    for report, record in expected.items():
        assert read_csv_records(f"{out}/{report}/period=2018-11-05") == [record]


@pytest.mark.parametrize(
    "steps",
    [
        "files-to-reports",
        "ingest-videos ingest-views ingest-posts ingest-interests merge-names merge-tags nightly",
    ],
    ids=["one job", "step by step"],
)
def test_builds_nightly_reports_from_raw_files(spark, landed, out, tmp_path, steps):
    exports = {
        "tag_names": 'tag_id,tag_name\n30,old\n30,"a, b"\n',
        "user_names": "6,Mira,NULL\n",
        "login_interests": '"[30, 31]"\n',
        "anonymous_interests": "30\n",
    }
    for kind, text in exports.items():
        write_text(tmp_path / f"exports/2018-11-05/{kind}.csv", text)
    path_args = [*landed[:2], "--output", out]
    export_args = ["--export-files", str(tmp_path / "exports")]
    report_args = (
        "--end 2018-11-06 --house-channel ours --master-tags 30 --seeded-ids 9".split()
    )
    *load_steps, report_step = steps.split()
    for step in load_steps:
        main([step, *path_args, *(export_args if step in load_steps[3:] else [])])
    make_df(spark, "bot_accounts", []).createOrReplaceTempView("nobody")
    report_args += ["--bot-table", "nobody"]
    main(
        [
            report_step,
            *path_args,
            *report_args,
            *(["--input", out] if load_steps else export_args),
        ]
    )

    expected = {
        "video_performance/period=2018-11-03": ["8", "2", "0", "0", "0", "18", "image"],
        "tag_view_rates/period=2018-10-31_to_2018-11-06": [
            "30",
            "8",
            "1",
            "2",
            "8.0",
            "4.0",
        ],
        "tag_performance/period=2018-11-05": [
            "30",
            "a, b",
            "3",
            "6",
            "0",
            "0",
            "0",
            "6",
        ],
        "top_creators_window/period=2018-11-05": ["6", "1", "Mira", ""],
    }
    for report, suffix in expected.items():
        assert [
            record[-len(suffix) :] for record in read_csv_records(f"{out}/{report}")
        ] == [suffix]


def test_streams_response_files_incrementally(spark, landed, out):
    command = ["stream-responses", *landed[:2], "--output", out]
    main(command)
    write_text(
        Path(landed[1], "followers/2.json"), '{"data": {"list": [{"userId": 6}]}}'
    )
    main(command)
    assert sorted_rows(Tables(spark, f"{out}/streamed").user_followers) == [
        (5, 3),
        (6, None),
    ]


@pytest.mark.parametrize(
    "command, written",
    [
        ("nightly --end 2018-11-05", "video_performance/period=2018-11-02"),
        (
            "backfill tag_performance --first 2018-11-03 --last 2018-11-04 --no-resume",
            "tag_*/p*04",
        ),
        (
            "late-posts --first 2018-11-03 --last 2018-11-04",
            "post_counts/period=2018-11-04",
        ),
        ("merge-names", "current_names/*-changes"),
        ("stream-post-counts --files-per-batch 1", "daily_post_counts/*1-changes"),
        ("query post_counts", "post_counts.parquet"),
    ],
)
def test_jobs_run_on_input_table_directory(awkward_folder, out, command, written):
    main([*command.split(), "--input", str(awkward_folder), "--output", out])
    assert list(Path(out).glob(f"{written}/_SUCCESS"))


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_invalid_date_error_shows_expected_format(capsys, out):
    with pytest.raises(SystemExit):
        main(["nightly", "--end", "11-27-2018", "--output", out])
    assert "DD-MM-YYYY" in capsys.readouterr().err
