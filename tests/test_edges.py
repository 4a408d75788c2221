"""Edge cases of ids, names, numbers, replies and descriptions; all texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from servicelens.functions.text import fold_accents, title_case
from servicelens.operators import failures
from servicelens.operators.discover import discover_failures
from servicelens.operators.prompts import default_batch_key
from servicelens.operators.report import float_text
from servicelens.operators.spelling import spelling_groups
from servicelens.plans import history


def test_batch_of_a_very_large_id(spark):
    ids = [16888498602639359, 0, 29, 30]
    df = spark.createDataFrame([(i,) for i in ids], "request_id long")
    assert [r.b for r in df.select(default_batch_key().alias("b")).collect()] == [i // 30 for i in ids]


def test_title_case_of_ligatures_and_accents_of_all_scripts(spark):
    df = spark.createDataFrame([("ﬁltros ßa ǆx",)], "c string")
    assert df.select(title_case(F.col("c"))).first()[0] == "Filtros Ssa ǅx"
    df = spark.createDataFrame([("ガス",)], "c string")
    assert df.select(fold_accents(F.col("c"))).first()[0] == "カス"


def test_plain_decimal_text(spark):
    values = [1.0, -2.5, 1e-7, 1.25e-5, 1e16, 1.2345e20, 123456789012.5, 1e7, 12345678.25, 0.001, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
    assert texts[2:5] == ["0.0000001", "0.0000125", "10000000000000000.0"]


def test_reply_with_a_repeated_key_and_an_id_with_a_line_break(spark):
    reply = '{"Categorías": {"Motor": 1, "Motor": 2}, "Asignaciones": {"Motor": ["101\\n", "102"]}}'
    df = spark.createDataFrame([(3, None, reply, None)], "batch_id long, called_at timestamp_ntz, reply string, error string")
    assert df.select(failures.parse_reply(F.col("reply")).isNotNull()).first()[0]
    assert [r.request_id for r in failures.failure_assignments(df).collect()] == [None, 102]


def test_descriptions_all_alike_or_missing(spark):
    schema = "request_id long, description string"
    same = spark.createDataFrame([(1, "Motor roto"), (2, "motor roto "), (3, None)], schema)
    assert {tuple(r) for r in discover_failures(same).collect()} == {(1, "motor roto"), (2, "motor roto")}
    assert discover_failures(same.where("request_id = 3")).collect() == []
    rare = spark.createDataFrame([(1, "xa yb"), (2, "zc wd"), (3, "!!"), (4, "q")], schema)
    for r in discover_failures(rare, k=2).collect():
        assert r.category


def test_a_long_chain_of_spellings_is_one_group(spark):
    names = [("a" * i + "b" * (150 - i))[:40] + "x" * (i % 2) for i in range(0, 40, 1)]
    groups = spelling_groups(spark.createDataFrame([(n,) for n in set(names)], "provider string")).collect()
    assert len({r.group_name for r in groups}) == 1


def test_quarantine_table_holds_the_problems(spark, sf0001, scratch_dir):
    found = history.validate_requests(spark, sf0001, f"{scratch_dir}/quarantine")
    written = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert found.count() == written.count() > 0
