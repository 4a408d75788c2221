"""Source reading: declared schemas, missing columns, and key-range splitting of extractions."""

from __future__ import annotations

import duckdb
import pytest

from servicelens.sources.jdbc import id_ranges, share_starts_sql
from servicelens.sources.tables import MissingColumnError, read_table


@pytest.mark.parametrize("parts", [1, 4, 7, 500])
def test_key_ranges_hold_equal_shares_of_uneven_keys(parts):
    # Keys with gaps, repeats and nulls, divided by the SQL that the source database gets.
    db = duckdb.connect()
    db.sql("CREATE TABLE r AS SELECT CASE WHEN i % 50 = 0 THEN NULL ELSE (i * i // 3) * 1000 END AS id, i FROM range(-100, 300) t(i)")
    clauses = id_ranges("id", [row[0] for row in db.sql(share_starts_sql("r", "id", parts)).fetchall()])
    counts = [db.sql(f"SELECT count(*) FROM r WHERE {c}").fetchall()[0][0] for c in clauses]
    assert sum(counts) == 400 and counts[-1] == 8 and clauses[-1] == "id IS NULL"
    assert max(counts[:-1]) <= -(-392 // parts) + 4
    assert id_ranges("id", []) == ["id IS NOT NULL", "id IS NULL"]
    changed = [row[0] for row in db.sql(share_starts_sql("r", "id", 2, "i > 200")).fetchall()]
    assert db.sql(f"SELECT count(*) FROM r WHERE i > 200 AND {id_ranges('id', changed)[0]}").fetchall()[0][0] == 49


def test_read_table_uses_declared_types(spark, sf0001):
    df = read_table(spark, sf0001, "service_requests")
    assert dict(df.dtypes)["registered_at"] == "timestamp_ntz"
    assert dict(df.dtypes)["cost"] == "string"


def test_missing_column_fails_with_its_name(spark, scratch_dir, sf0001):
    spark.read.parquet(f"{sf0001}/locations.parquet").select("location_id").write.parquet(
        f"{scratch_dir}/locations.parquet")
    with pytest.raises(MissingColumnError, match="name"):
        read_table(spark, scratch_dir, "locations")


def test_missing_table_fails_with_the_readers_error(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_table(spark, scratch_dir, "machines")


def test_a_changed_table_is_checked_again(spark, scratch_dir, sf0001):
    src = spark.read.parquet(f"{sf0001}/locations.parquet")
    src.write.parquet(f"{scratch_dir}/locations.parquet")
    assert read_table(spark, scratch_dir, "locations").count() == 40
    src.select("location_id").write.mode("overwrite").parquet(f"{scratch_dir}/locations.parquet")
    with pytest.raises(MissingColumnError, match="name"):
        read_table(spark, scratch_dir, "locations")


def test_validation_finds_the_same_problems_without_broadcasting_lookups(spark, sf0001):
    from servicelens.operators.current import current_requests
    from servicelens.operators.quality import validate_requests
    from servicelens.sources.tables import read_tables

    t = read_tables(spark, sf0001)
    current = current_requests(t.service_requests)
    found, limit = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for own in ("-1", limit):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
        found.append(sorted(map(str, validate_requests(current, t).collect())))
    assert found[0] == found[1] != []


def test_lookups_above_the_threshold_of_a_session_are_still_broadcast(spark, sf0001):
    from servicelens.operators.enrich import wide_requests
    from servicelens.sources.tables import read_tables

    t = read_tables(spark, sf0001)
    shuffles, limit = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for own in ("1", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
        plan = wide_requests(t.service_requests, t, ("machine",))._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange hashpartitioning(request_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shuffles[0] == 0 < shuffles[1]
