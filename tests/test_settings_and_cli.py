"""Test settings files and the CLI. All hosts and credentials here are dummy values."""

import json
from pathlib import Path

import pytest

from ackledger.cli import main
from ackledger.schemas import MACHINES, RAW_ACKS, SYNC_LOG
from ackledger.settings import load_settings
from ackledger.sources.topic import Topic, from_kafka, kafka_options
from ackledger.storage.targets import open_log_table
from tests.support import at, frame, log_row, ack_record, collect_tuples, write_table

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_live_example_uses_wall_clock_and_hides_password_in_repr():
    settings = load_settings(EXAMPLES_DIR / "live.toml")
    assert (
        settings.windows.clock,
        settings.windows.window_ms,
        settings.rules.lock_type,
    ) == ("wall", 120_000, 4)
    assert settings.sync_log.database.properties["password"] == "change-me"
    assert "change-me" not in repr(settings)


def test_file_example_uses_arrival_clock():
    assert load_settings(EXAMPLES_DIR / "files.toml").windows.clock == "arrival"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('[run]\nfolder = "x"', "source needs"),
        ('[source]\nbrokers = "b:9093"\npassword = "hunter2"', "source needs"),
        ('[source]\npath = "x"\ncolour = "hunter2"', "colour"),
        (
            '[source]\npath = "x"\n[sync_log]\nurl = "jdbc:postgresql://h/d?password=hunter2"',
            "sync_log",
        ),
        ("[sorce]", "unknown sections: sorce"),
    ],
)
def test_invalid_settings_exit_without_leaking_secrets(
    tmp_path, capsys, text, complaint
):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["stream", str(tmp_path / "job.toml")])
    message = capsys.readouterr().err
    assert complaint in message
    assert "hunter2" not in message


def test_kafka_options_include_credentials_offsets_and_overrides():
    source = Topic(
        "b:9093",
        "acks",
        user="me",
        password='p"w\\',
        options={"kafka.fetch.min.bytes": "1"},
    )
    options = kafka_options(source, {0: 42, 1: None})
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="me" password="p\"w\\";'
    )
    assert (options["subscribe"], options["kafka.fetch.min.bytes"]) == ("acks", "1")
    assert json.loads(options["startingOffsets"]) == {"acks": {"0": 42, "1": -2}}
    assert kafka_options(source)["startingOffsets"] == "earliest"


def test_kafka_rows_are_mapped_to_raw_acks_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    raw_acks_df = from_kafka(frame(spark, [(b"k", b"v", "acks", 3, 9, at(0))], schema))
    assert (raw_acks_df.schema, collect_tuples(raw_acks_df)) == (
        RAW_ACKS,
        [(b"k", b"v", 3, 9, at(0))],
    )


@pytest.fixture
def loaded_job(spark, tmp_path) -> str:
    """Set up three requests, one valid ack and one malformed (single-quoted) ack, and return the settings path."""
    single_quoted_ack = (None, b"{'req_id':'b'}", 0, 1, at(1))
    acks_path = write_table(
        tmp_path / "acks.parquet", [ack_record(0, 0, "a"), single_quoted_ack], RAW_ACKS
    )
    log_path = write_table(tmp_path / "log.parquet", map(log_row, "abc"), SYNC_LOG)
    machines_path = write_table(tmp_path / "machines.parquet", [], MACHINES)
    settings_path = tmp_path / "job.toml"
    settings_path.write_text(f"""
        source.path = "{acks_path}"
        sync_log.path = "{tmp_path}/log"
        machines.path = "{tmp_path}/machines"
        run = {{ folder = "{tmp_path}/run", until_caught_up = true, partitions = 2 }}
        """)
    main(["load", str(settings_path), "--log", log_path, "--machines", machines_path])
    return str(settings_path)


def test_stream_and_repair(spark, tmp_path, loaded_job):
    main(["stream", loaded_job])
    main(["repair", loaded_job])
    statuses_df = (
        open_log_table(spark, f"{tmp_path}/log").read().select("sync_id", "status")
    )
    assert dict(collect_tuples(statuses_df)) == {"a": 1, "b": 1, "c": 0}


def test_catch_up_and_compact(spark, loaded_job, capsys):
    main(["catch-up", loaded_job])
    main(["compact", loaded_job])
    snapshot_df = spark.read.parquet(capsys.readouterr().out.splitlines()[0])
    assert dict(collect_tuples(snapshot_df.select("sync_id", "status"))) == {
        "a": 1,
        "b": 0,
        "c": 0,
    }


def test_backfill_from_archive(spark, tmp_path, loaded_job, capsys):
    main(["monitor", "archive", loaded_job])
    option_paths = {
        "acks": "run/archive/archive",
        "log": "log.parquet",
        "machines": "machines.parquet",
        "output": "rebuilt",
    }
    main(
        [
            "backfill",
            *[f"--{option}={tmp_path / path}" for option, path in option_paths.items()],
        ]
    )
    output_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    assert collect_tuples(
        spark.read.parquet(output_paths["sync_log"])
        .where("status = 1")
        .select("sync_id")
    ) == [("a",)]


def test_query_writes_result_alongside_output_tables(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "terminal_time_normalize",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "normalized",
        "rejected",
        "result",
    }


def test_default_query_shows_acknowledged_requests(spark, awkward_dir, capsys):
    main(["query", "--data", awkward_dir])
    assert (
        capsys.readouterr().out.replace(" ", "").splitlines()[1]
        == "|sync_id|machine_id|status|duration|"
    )
