"""Test the CLI in-process, using the test Spark session."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import (
    RESPONSE_SCHEMA,
    collect_multiset,
    make_response,
    make_spec,
    write_parquet,
)
from weighbridge.cli import (
    API_KEY_ENV_VAR,
    EXIT_QUALITY_GATE_FAILED,
    main,
    discover_queries,
)
from weighbridge.sinks.layout import with_positions
from weighbridge.sources.tables import TABLE_SCHEMAS
from weighbridge.storage import generate_unique_name
from weighbridge.streaming.deliveries import LatestSpecs


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_writes_result_to_output_path(spark, tmp_path):
    write_parquet(
        tmp_path / "raw_specs.parquet", [make_spec(), make_spec(total_weight="9 kg")]
    )
    output = str(tmp_path / "result")
    assert main(["query", "offending_values", str(tmp_path), "--output", output]) == 0
    assert collect_multiset(spark.read.parquet(output)) == {("below_min", 9): 1}


def test_stream_resumes_from_state_in_home_dir(folder, tmp_path):
    feed_dir = tmp_path / "spec_feed.parquet"
    home_dir = folder / "home"
    feed_dir.mkdir()
    for day, model in [(9, "Dart"), (2, "Dart"), (3, "Other")]:
        delivery = make_spec(
            model=model, delivery_id=day, fetched_at=datetime(2023, 6, day, tzinfo=UTC)
        )
        write_parquet(
            feed_dir / f"{day}.parquet", [delivery], TABLE_SCHEMAS["spec_feed"]
        )
        assert (
            main(["stream", "latest_specs", folder.path, "--home", home_dir.path]) == 0
        )
    assert collect_multiset(LatestSpecs(home_dir).latest.read(), "delivery_id") == {
        9: 1,
        3: 1,
    }


def test_refresh_prints_alert_on_gate_failure_and_passes_with_wider_limits(
    spark, tmp_path, capsys
):
    responses_path = tmp_path / "answers.parquet"
    table = generate_unique_name("motorcycles")
    write_parquet(
        responses_path,
        [make_response(1, [make_spec(total_weight="650 kg")])],
        RESPONSE_SCHEMA,
    )
    command = [
        "refresh",
        "--recorded",
        str(responses_path),
        "--makes",
        "Acme",
        "--years",
        "2020",
    ]
    command += ["--home", str(tmp_path / "home"), "--table", table]

    assert main(command) == EXIT_QUALITY_GATE_FAILED
    alert = capsys.readouterr().err
    assert (
        "motorcycles with weight > 600 kg\n1 rows\nDistinct values: 1, from 650.0"
        in alert
    )
    assert main([*command, "--max-weight", "700"]) == 0
    assert collect_multiset(spark.table(table), "total_weight_kg") == {650: 1}


def test_refresh_loads_json_array_file(spark, tmp_path):
    snapshot = tmp_path / "data.json"
    table = generate_unique_name("motorcycles")
    command = [
        "refresh",
        "--files",
        str(snapshot),
        "--home",
        str(tmp_path),
        "--table",
        table,
    ]
    snapshot.write_text(json.dumps([make_spec(year=2022 - n % 8) for n in range(300)]))
    assert main(command) == 0
    snapshot.write_text(json.dumps([make_spec(total_weight="9 kg")]))
    assert main(command) == EXIT_QUALITY_GATE_FAILED

    stored_rows = sorted(
        collect_multiset(
            with_positions(spark.table(table)), "file_no", "row_no", "year"
        )
    )
    assert [row[:2] for row in stored_rows] == [
        (file_no, n) for file_no in (0, 1) for n in range(150)
    ]
    assert stored_rows == sorted(stored_rows, key=lambda row: (row[0], row[2]))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [([], API_KEY_ENV_VAR), (["--min-weight", "700"], "exceeds")],
)
def test_invalid_config_exits_before_sending_requests(
    spark, folder, monkeypatch, options, complaint
):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=complaint):
        main(
            [
                "refresh",
                "--url",
                "https://specs.invalid",
                "--home",
                folder.path,
                *options,
            ]
        )
