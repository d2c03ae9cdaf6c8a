"""CLI tests using the example configs. All credentials are dummy values."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import view
from viewmart import settings
from viewmart.cli import main
from viewmart.schemas import FACT_TABLE
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.streaming.devices import recently_viewed_table
from viewmart.streaming.products import unknown_products_table
from viewmart.workspace import get_shared_root

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
FOLDERS_CONFIG_PATH = str(EXAMPLES_DIR / "folders.toml")
LONG_URL = "https://shop.example/" + "x" * 300


@pytest.fixture
def output(spark, tmp_path, log, monkeypatch):
    """Seed the log with two views and a malformed message, and return the output directory."""
    monkeypatch.setenv("MESSAGES", str(tmp_path / "log"))
    monkeypatch.setenv("OUTPUT", str(tmp_path))
    fields = {
        "device_id": "d",
        "product_id": "1",
        "time_stamp": 0,
        "user_agent": "curl/8.4.0",
    }
    log.add(view("a", current_url=LONG_URL, **fields), view("b", **fields), b"not JSON")
    return tmp_path


def test_load_maintain_and_report(spark, output, capsys):
    (output / "dump.jsonl").write_text(json.dumps(view("a")))
    warehouse = FolderWarehouse(spark, str(output / "warehouse"))
    main(["load", FOLDERS_CONFIG_PATH, "--once"])
    for _ in range(2):
        main(["load-dump", FOLDERS_CONFIG_PATH, str(output / "dump.jsonl")])
    assert_rows_equal(
        warehouse.read(FACT_TABLE).select("_id"), [("a",), ("a",), ("b",)]
    )

    for command in ("compact", "repair", "relabel"):
        main([command, FOLDERS_CONFIG_PATH])
    assert warehouse.read(FACT_TABLE).count() == 3
    main(["compact", FOLDERS_CONFIG_PATH, "--drop-repeats"])
    main(["export", FOLDERS_CONFIG_PATH, str(output / "wide")])
    exported = spark.read.parquet(str(output / "wide"))
    assert_rows_equal(exported.select("_id", "browser"), [("a", "curl"), ("b", "curl")])
    main(
        [
            "run",
            "approx_product_reach",
            f"{output}/warehouse",
            "--output",
            f"{output}/reach",
        ]
    )
    assert_rows_equal(spark.read.parquet(str(output / "reach")), [("1", 2, 1)])
    main(["expire", FOLDERS_CONFIG_PATH, "--before", "9999-01-01"])
    assert all(table.isEmpty() for table in warehouse.read_star().values())

    capsys.readouterr()
    main(["unused", FOLDERS_CONFIG_PATH])
    on_disk = {f"file:{folder}" for folder in output.glob("warehouse/*/write=*")}
    assert set(capsys.readouterr().out.splitlines()) == on_disk


def test_load_dump_raises_if_loaded_directory_has_new_files(output):
    (output / "dumps").mkdir()
    (output / "dumps" / "1.jsonl").write_text(json.dumps(view("a")))
    main(["load-dump", FOLDERS_CONFIG_PATH, str(output / "dumps")])
    (output / "dumps" / "2.jsonl").write_text(json.dumps(view("b")))
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        main(["load-dump", FOLDERS_CONFIG_PATH, str(output / "dumps")])


def test_console_sink_is_opt_in_and_does_not_truncate(spark, output, log):
    with pytest.raises(SystemExit):
        main(["tap", FOLDERS_CONFIG_PATH, "--once"])
    log.add(*(view(f"number {number}") for number in range(30)))
    java = spark._jvm.java
    captured = spark._jvm.java.io.ByteArrayOutputStream()
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    console.setOutDirect(java.io.PrintStream(captured, True))
    try:
        main(["tap", FOLDERS_CONFIG_PATH, "--once", "--console"])
    finally:
        console.setOutDirect(original_stdout)
    assert (
        LONG_URL in captured.toString() and captured.toString().count("number ") == 30
    )


def test_backfill_rebuilds_warehouse_from_archive(spark, output):
    main(["archive", FOLDERS_CONFIG_PATH, str(output / "archive"), "--once"])
    for _ in range(2):
        main(["backfill", str(output / "archive"), str(output / "rebuilt")])
    facts = FolderWarehouse(spark, str(output / "rebuilt")).read(FACT_TABLE)
    assert_rows_equal(facts.select("_id", "offset"), [("a", 0), ("b", 1)])


def test_relay_tap_and_follow(spark, output):
    main(["relay", FOLDERS_CONFIG_PATH, "--once"])
    assert spark.read.parquet(str(output / "relayed")).count() == 2
    main(
        [
            "tap",
            FOLDERS_CONFIG_PATH,
            "--once",
            "--raw",
            "--output",
            str(output / "tapped"),
        ]
    )
    assert spark.read.parquet(str(output / "tapped")).count() == 3
    main(
        [
            "follow",
            FOLDERS_CONFIG_PATH,
            "recently-viewed",
            str(output / "recent"),
            "--once",
        ]
    )
    assert_rows_equal(
        recently_viewed_table(spark, str(output / "recent")).read(), [("d", 1, "1", 0)]
    )
    main(
        [
            "follow",
            FOLDERS_CONFIG_PATH,
            "unknown-products",
            str(output / "unknown"),
            "--once",
        ]
    )
    unknown = unknown_products_table(spark, str(output / "unknown")).read()
    assert_rows_equal(unknown.select("product_id", "messages"), [("1", 2)])


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    assert "The ten most viewed products of each day." in capsys.readouterr().out


def test_kafka_example_reads_credentials_from_environment(spark, monkeypatch):
    config = settings.Settings.from_file(str(EXAMPLES_DIR / "kafka_to_postgres.toml"))
    monkeypatch.delenv("KAFKA_JAAS_CONFIG", raising=False)
    with pytest.raises(settings.SettingsError, match="KAFKA_JAAS_CONFIG"):
        config.source(spark)

    for name in ("KAFKA_JAAS_CONFIG", "WAREHOUSE_USER", "WAREHOUSE_PASSWORD"):
        monkeypatch.setenv(name, f"made-up {name}")
    monkeypatch.setattr(settings, "kafka_source", lambda _, options: options)
    monkeypatch.setattr(
        settings, "DatabaseWarehouse", lambda _, url, options: (url, options)
    )
    assert config.source(spark)["kafka.sasl.jaas.config"] == "made-up KAFKA_JAAS_CONFIG"
    assert config.source(spark)["failOnDataLoss"] == "true"
    assert config.warehouse(spark)[1]["password"] == "made-up WAREHOUSE_PASSWORD"
    assert config.relay_target().format == "kafka"
    assert config.schedule("load", once=False).every_seconds == 30


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_spark)
