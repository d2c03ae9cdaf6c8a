"""Tests for the folder and database warehouses. The database runs embedded in the test process."""

from datetime import UTC, date, datetime

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, struct

from tests.support.compare import assert_rows_equal
from tests.support.tables import with_failing_column, make_df
from viewmart.schemas import DIMENSION_FIELDS, FACT_FIELDS, FACT_TABLE, LINEAGE_FIELDS
from viewmart.sinks.database import (
    POSTGRESQL,
    create_statement,
    create_embedded_warehouse,
    insert_statement,
    merge_statements,
    on_conflict_statement,
    get_session_warehouse,
)
from viewmart.sinks.versions import BatchId
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.workspace import session_defaults, run_concurrently

TIME_DIMENSION_SCHEMA = "date date, hour int, day_of_week string"


@pytest.fixture(params=["folders", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "folders":
        return FolderWarehouse(spark, str(tmp_path))
    return create_embedded_warehouse(spark)


@pytest.fixture
def products(spark):
    return lambda *rows: make_df(spark, "product_id string, url string", rows)


def test_dimensions_are_upserted_by_exact_key(warehouse, products):
    long_key = "ü" * 40_000
    initial = [("a", "1"), ("A", "2"), ("a ", "3"), ("", "4"), (long_key, "5")]
    warehouse.route_table_write("dim_product", products(*initial, (None, "6")))
    warehouse.route_table_write(
        "dim_product", products(("a", None), ("a", None), ("b", long_key))
    )
    assert_rows_equal(
        warehouse.read("dim_product"), [("a", None), *initial[1:], ("b", long_key)]
    )


def test_batch_replay_is_idempotent(spark, warehouse, products):
    def load_batch(batch_number):
        facts = make_df(
            spark, FACT_FIELDS, [{"_id": "same", "time_stamp": batch_number}] * 2
        )
        tables = {
            FACT_TABLE: facts,
            "dim_product": products(("a", f"url {batch_number}")),
        }
        warehouse.load(tables, BatchId("loader's query", batch_number))

    for batch_number in (0, 1, 0):
        load_batch(batch_number)
    assert_rows_equal(warehouse.read("dim_product"), [("a", "url 1")])
    assert_rows_equal(
        warehouse.read(FACT_TABLE).select("time_stamp"), [(0,), (0,), (1,), (1,)]
    )


def test_dates_and_timestamps_round_trip(spark, warehouse):
    days = [date.min, date(1969, 12, 31), date.max]
    time_rows = [(day, 23, "Mon") for day in days]
    warehouse.route_table_write(
        "dim_time", make_df(spark, TIME_DIMENSION_SCHEMA, time_rows)
    )
    notes = [(datetime(2024, 3, 31, 1, 30, 0, 123456, tzinfo=UTC),)]
    warehouse.route_table_write(
        "load_notes", make_df(spark, "noted_at timestamp", notes)
    )
    assert_rows_equal(warehouse.read("dim_time"), time_rows)
    assert_rows_equal(warehouse.read("load_notes"), notes)


def test_dates_in_gregorian_cutover_gap_round_trip(spark, warehouse):
    time_rows = [(date(1582, 10, day), 0, "Sun") for day in range(4, 16)]
    warehouse.upsert("dim_time", make_df(spark, TIME_DIMENSION_SCHEMA, time_rows))
    assert_rows_equal(warehouse.read("dim_time"), time_rows)


def test_failed_dimension_write_aborts_batch(spark, warehouse, products):
    warehouse.upsert("dim_product", products(("a", "kept")))
    tables = {
        FACT_TABLE: make_df(spark, FACT_FIELDS, [{"_id": "never stored"}]),
        "dim_product": with_failing_column(products(("a", "lost")), "url"),
    }
    with pytest.raises(Exception, match="planned failure"):
        warehouse.load(tables)
    assert_rows_equal(warehouse.read("dim_product"), [("a", "kept")])
    assert warehouse.read(FACT_TABLE).isEmpty()


def test_upsert_rolls_back_on_constraint_violation(spark):
    warehouse = create_embedded_warehouse(spark)
    warehouse.database.execute('ALTER TABLE dim_time ADD CHECK ("hour" < 24)')

    def upsert(batch_number, *hours):
        rows = [(date(2024, 1, 1), hour, f"batch {batch_number}") for hour in hours]
        rows = make_df(spark, TIME_DIMENSION_SCHEMA, rows)
        warehouse.upsert("dim_time", rows, BatchId("query", batch_number))

    upsert(0, 1)
    with pytest.raises(Py4JJavaError, match="check constraint"):
        upsert(1, 1, 2, 24)
    assert_rows_equal(warehouse.read("dim_time").drop("date"), [(1, "batch 0")])
    upsert(1, 1)
    assert_rows_equal(warehouse.read("dim_time").drop("date"), [(1, "batch 1")])
    staging_count_sql = (
        "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'STAGING%'"
    )
    assert warehouse.database.numbers(staging_count_sql) == [0]


def test_repeated_task_commit_does_not_duplicate_facts(spark, monkeypatch):
    warehouse = create_embedded_warehouse(spark)
    original_fill = warehouse._fill
    write_counts = iter([2, 1])

    def simulate_retry_after_executor_loss(staging_table, df):
        for _ in range(next(write_counts)):
            original_fill(staging_table, df)

    monkeypatch.setattr(warehouse, "_fill", simulate_retry_after_executor_loss)
    warehouse.append(
        FACT_TABLE, make_df(spark, FACT_FIELDS, [{"_id": "a"}, {"_id": "b"}])
    )
    assert_rows_equal(warehouse.read(FACT_TABLE).select("_id"), [("a",), ("b",)])


def test_externally_created_tables_keep_their_schema(spark, products):
    existing = create_embedded_warehouse(spark)
    existing.database.execute(
        "DROP TABLE dim_product",
        'CREATE TABLE dim_product ("product_id" VARCHAR(20) PRIMARY KEY, "url" CLOB)',
        "INSERT INTO dim_product VALUES ('a', 'old'), ('b', 'old')",
        *(
            f'ALTER TABLE fact_views DROP COLUMN "{name}"'
            for name in (*LINEAGE_FIELDS, "row_no")
        ),
    )
    with session_defaults(spark, {"spark.viewmart.jdbc.url": existing.url}):
        warehouse = get_session_warehouse(spark)
    facts = make_df(
        spark, {**FACT_FIELDS, **LINEAGE_FIELDS}, [{"_id": "a", "offset": 1}]
    )
    warehouse.load(
        {"dim_product": products(("b", "new"), ("c", "new")), FACT_TABLE: facts}
    )
    assert_rows_equal(
        warehouse.read("dim_product"), [("a", "old"), ("b", "new"), ("c", "new")]
    )
    assert_rows_equal(warehouse.read(FACT_TABLE), facts.select(*FACT_FIELDS))
    with pytest.raises(ValueError, match="Table names"):
        warehouse.append("x; DROP TABLE fact_views", facts)


def test_nul_characters_are_replaced_for_postgresql(products):
    assert_rows_equal(
        POSTGRESQL.storable(products(("a\0b", None))), [("a\ufffdb", None)]
    )


def test_merge_and_insert_statements_run_in_postgresql_like_dialect():
    with duckdb.connect() as conn:
        conn.sql(
            "CREATE TABLE target AS FROM (VALUES (1, 'a'), (2, 'b')) t(\"offset\", url)"
        )
        conn.sql(
            "CREATE TABLE staged AS FROM (VALUES (2, 'c'), (3, 'd')) t(\"offset\", url)"
        )
        for sql in merge_statements(
            "target", "staged", ["offset", "url"], ["offset"], ["url"]
        ):
            conn.sql(sql)
        conn.sql(insert_statement("target", "staged", ["url"]))
        rows = conn.sql("FROM target ORDER BY ALL").fetchall()
    assert rows == [(1, "a"), (2, "c"), (3, "d"), (None, "c"), (None, "d")]


def test_on_conflict_upsert_runs_in_postgresql_like_dialect():
    columns = [*DIMENSION_FIELDS["dim_time"], "key_digest"]
    upsert = on_conflict_statement(
        "dim_time", "staged", columns, ["key_digest"], ["day_of_week"]
    )
    with duckdb.connect() as conn:
        conn.sql(create_statement("dim_time", DIMENSION_FIELDS["dim_time"], POSTGRESQL))
        conn.sql(
            "INSERT INTO dim_time VALUES ('2024-01-01', 1, 'old', 'a'), (NULL, 2, 'old', 'b')"
        )
        staged_values = (
            "VALUES ('2024-01-01', 1, NULL, 'a'), ('1582-10-10', 3, 'new', 'c')"
        )
        conn.sql(
            f"CREATE TABLE staged AS FROM ({staged_values}) t({', '.join(columns)})"
        )
        conn.sql(upsert)
        rows = conn.sql(
            "SELECT date, day_of_week FROM dim_time ORDER BY hour"
        ).fetchall()
    assert rows == [
        (date(2024, 1, 1), None),
        (None, "old"),
        (date(1582, 10, 10), "new"),
    ]


def test_concurrent_upserts_of_same_new_keys_create_no_duplicates(
    spark, warehouse, products
):
    def upsert_batches(writer_id):
        for batch in range(2):
            warehouse.upsert(
                "dim_product",
                products(*((f"{batch} {n}", writer_id) for n in range(200))),
            )

    run_concurrently(spark, upsert_batches, ["one", "other"])
    expected = [(f"{batch} {n}",) for batch in range(2) for n in range(200)]
    assert_rows_equal(warehouse.read("dim_product").select("product_id"), expected)


def test_database_schema_evolves_with_new_columns(spark):
    warehouse = create_embedded_warehouse(spark)
    fact = make_df(spark, FACT_FIELDS, [{"_id": "a"}])
    warehouse.append(FACT_TABLE, fact)
    new_columns = {"depth": lit(3), "consent": struct(lit(True).alias("ads"))}
    warehouse.append(FACT_TABLE, fact.withColumns(new_columns))
    assert_rows_equal(
        warehouse.read(FACT_TABLE).select(*new_columns),
        [(None, None), (3, '{"ads":true}')],
    )
