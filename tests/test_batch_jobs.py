"""Tests for the results and idempotency of batch loads and table maintenance."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows_equal, query, collect_tuples
from viewmart.catalog import expand_sql
from viewmart.functions.times import timestamp_to_utc_date, utc_date, week_start
from viewmart.operators.events import extract_archive_views
from viewmart.operators.star import build_star, dim_product
from viewmart.plans import derived, dimensions, facts
from viewmart.plans.copies import clone_stored_warehouse
from viewmart.schemas import FACT_FIELDS, FACT_TABLE, VIEW_COLUMNS
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_agent_rules, read_stored_star, read_table

EXPECTED_VIEWS_SQL = expand_sql(
    "SELECT * REPLACE ({{option_text}} AS option)"
    f" FROM (SELECT {', '.join(VIEW_COLUMNS)} FROM ({{{{kept_archive_views}}}}))"
)


@pytest.fixture
def archive(spark, awkward_dir):
    return read_table(spark, awkward_dir, "event_archive")


@pytest.fixture
def rules(spark, awkward_dir):
    return read_agent_rules(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return clone_stored_warehouse(spark, awkward_dir)


def test_append_preserves_existing_facts_and_uses_one_insert_timestamp(spark, data_dir):
    is_new = col("inserted_at") >= lit(datetime.now(UTC))
    facts_df = facts.fact_views_append(spark, data_dir)
    assert facts_df.dtypes == list(FACT_FIELDS.items())
    assert_rows_equal(facts_df.filter(~is_new), query(data_dir, "FROM stored_views"))
    assert_rows_equal(
        facts_df.filter(is_new).drop("inserted_at"), query(data_dir, EXPECTED_VIEWS_SQL)
    )
    assert facts_df.filter(is_new).select("inserted_at").distinct().count() == 1


def test_incremental_append_adds_only_new_ids(spark, data_dir):
    new_views_sql = f"FROM ({EXPECTED_VIEWS_SQL}) ANTI JOIN stored_views USING (_id) WHERE _id IS NOT NULL"
    appended_df = facts.fact_append_new_only(spark, data_dir)
    assert_rows_equal(appended_df.drop("inserted_at"), query(data_dir, new_views_sql))


def test_incremental_append_is_idempotent(archive, warehouse):
    assert not facts.append_new_facts(
        extract_archive_views(archive), warehouse.facts
    ).isEmpty()
    version = warehouse.facts.version()
    assert facts.append_new_facts(
        extract_archive_views(archive), warehouse.facts
    ).isEmpty()
    assert warehouse.facts.version() == version


def test_compaction_partitions_by_date_and_is_idempotent(warehouse):
    facts.compact(warehouse.facts)
    compacted_df = warehouse.facts.read_with_date(utc_date())
    dates = {
        str(date or "__HIVE_DEFAULT_PARTITION__")
        for (date,) in collect_tuples(compacted_df.select("date"))
    }
    assert {
        folder.split("date=")[1] for folder in warehouse.facts.version().folders
    } == dates
    facts.compact(warehouse.facts)
    assert_rows_equal(warehouse.facts.read_with_date(utc_date()), compacted_df)


def test_star_schema_is_independent_of_input_partitioning(archive, rules):
    baseline, repartitioned = (
        build_star(extract_archive_views(events_df), rules, ["archive_id"])
        for events_df in (archive, archive.repartition(7))
    )
    for name, df in baseline.items():
        assert_rows_equal(
            repartitioned[name].drop("inserted_at"), df.drop("inserted_at")
        )


def test_single_pass_upsert_matches_sequential_weekly_upserts(
    spark, awkward_dir, archive, warehouse
):
    weekly_df = archive.withColumn(
        "week", week_start(timestamp_to_utc_date("received_at"))
    )
    for (week,) in sorted(collect_tuples(weekly_df.select("week").distinct())):
        views_df = extract_archive_views(weekly_df.filter(col("week") == week))
        warehouse.upsert(
            "dim_product", dim_product(views_df, ["time_stamp", "archive_id"])
        )
    single_pass_df = dimensions.upsert_dim_product(spark, awkward_dir).drop("change")
    assert_rows_equal(single_pass_df, warehouse.read("dim_product"))


def test_summary_refresh_rewrites_only_affected_partitions(spark, tmp_path, warehouse):
    since = datetime(2024, 2, 1, tzinfo=UTC)
    facts_df = warehouse.facts.read_with_date(utc_date())
    summary = Table(spark, str(tmp_path), derived.SUMMARY_FIELDS)
    derived.build_summary(summary, facts_df.filter(col("inserted_at") < lit(since)))
    initial_folders = set(summary.version().folders)

    derived.refresh_summary(summary, facts_df, since)
    refreshed_df = summary.read()
    unaffected_days = (
        refreshed_df.filter(~col("refreshed")).select("date").distinct().count()
    )
    assert len(initial_folders & set(summary.version().folders)) == unaffected_days > 0
    derived.refresh_summary(summary, facts_df, since)
    assert_rows_equal(summary.read(), refreshed_df)


def test_export_writes_plain_parquet_partitioned_by_date(spark, tmp_path, awkward_dir):
    star = read_stored_star(spark, awkward_dir)
    derived.export_wide_table(star, str(tmp_path / "wide"))
    assert (tmp_path / "wide" / "date=__HIVE_DEFAULT_PARTITION__").is_dir()
    files = tmp_path / "wide" / "date=*" / "*.parquet"
    duckdb_count = query(awkward_dir, f"SELECT count(*) FROM '{files}'")
    assert collect_tuples(duckdb_count) == [(star[FACT_TABLE].count(),)]
