"""Deployment settings for sources and sinks.

Settings are read from TOML; see `examples/`. `${NAME}` placeholders in strings are expanded from
environment variables, so credentials do not have to be stored in the file.
"""

import os
import re
import tomllib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.agent_families import BUILT_IN_RULES
from viewmart.functions.agents import AgentRules
from viewmart.schemas import EVENT_FIELDS, EventSchema
from viewmart.sinks.database import DatabaseWarehouse
from viewmart.sinks.streams import StreamSink, folder_sink, kafka_sink
from viewmart.sinks.warehouse import FolderWarehouse, Warehouse
from viewmart.sources.topic import kafka_source, stream_saved_log
from viewmart.streaming.runner import TRIGGER_SECONDS, Schedule

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")


class SettingsError(ValueError):
    """Raised when a setting required by the command is missing or invalid."""


class Settings:
    """Builds sources, sinks and streaming query configuration from a settings file."""

    def __init__(self, values: Mapping[str, Any]):
        self._values = values

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file."""
        with open(path, "rb") as file:
            return cls(tomllib.load(file))

    def source(self, spark: SparkSession) -> DataFrame:
        """Build the input stream from `[source]`: Kafka options or the `path` of a saved log."""
        options = self._section("source")
        if "path" in options:
            return stream_saved_log(spark, options.pop("path"), options)
        return kafka_source(spark, options)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Build the warehouse from `[warehouse]`: a JDBC `url` with options, or a folder `path`."""
        options = self._section("warehouse")
        if "url" in options:
            return DatabaseWarehouse(spark, options.pop("url"), options)
        return self.folder_warehouse(spark)

    def folder_warehouse(self, spark: SparkSession) -> FolderWarehouse:
        """Build the warehouse from `[warehouse]` for commands that only support folders."""
        options = self._section("warehouse")
        if "path" not in options:
            raise SettingsError(
                "This command needs the path of a folder in [warehouse]."
            )
        return FolderWarehouse(spark, options["path"], self.event_schema().added_fields)

    def event_schema(self) -> EventSchema:
        """Return the standard event schema extended with the fact columns in `[added_fields]`."""
        added_fields = self._values.get("added_fields", {})
        try:
            return EventSchema({**EVENT_FIELDS, **added_fields}, tuple(added_fields))
        except ValueError as error:
            raise SettingsError(f"In [added_fields]: {error}") from error

    def relay_target(self) -> StreamSink:
        """Build the sink from `[relay]`: Kafka options or a folder `path`."""
        options = self._section("relay")
        return (
            folder_sink(options["path"]) if "path" in options else kafka_sink(options)
        )

    def agent_rules(self, spark: SparkSession) -> AgentRules:
        """Load user agent rules from the `agent_rules` Parquet path, or built-in rules if unset."""
        return load_agent_rules(
            spark, _render_value(self._values.get("agent_rules", ""))
        )

    def schedule(self, job_name: str, once: bool) -> Schedule:
        """Build the query config from `trigger_seconds` and a per-job path under `checkpoints`."""
        if "checkpoints" not in self._values:
            raise SettingsError(
                "Name a shared folder for saved progress in `checkpoints`."
            )
        trigger_seconds = (
            None if once else self._values.get("trigger_seconds", TRIGGER_SECONDS)
        )
        return Schedule(
            f"{_render_value(self._values['checkpoints'])}/{job_name}", trigger_seconds
        )

    def _section(self, name: str) -> dict[str, str]:
        if name not in self._values:
            raise SettingsError(f"The settings have no [{name}] section.")
        return _flatten_section(self._values[name])


def load_agent_rules(spark: SparkSession, path: str | None) -> AgentRules:
    """Load user agent rules from Parquet, or return the built-in rules if no path is given."""
    return AgentRules.from_table(spark.read.parquet(path)) if path else BUILT_IN_RULES


def _flatten_section(section: Mapping[str, Any], prefix: str = "") -> dict[str, str]:
    """Flatten nested tables into the dotted option names that Spark expects.

    TOML parses keys such as `kafka.sasl.mechanism` as nested tables.
    """
    options = {}
    for key, value in section.items():
        if isinstance(value, Mapping):
            options.update(_flatten_section(value, f"{prefix}{key}."))
        else:
            options[prefix + key] = _render_value(value)
    return options


def _render_value(value: Any) -> str:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise SettingsError(
                f"The settings use {match[0]}, which is not in the environment."
            )
        return os.environ[match[1]]

    return (
        str(value).lower()
        if isinstance(value, bool)
        else _VARIABLE_PATTERN.sub(resolve_env_var, str(value))
    )
