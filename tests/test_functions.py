"""Column functions and small-table edge cases, on rows built by each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from servicelens.functions.classify import asset_class, canonical_provider, provider_key, urgency_level
from servicelens.functions.parsing import calendar_columns, parse_cost, parse_timestamp, repair_days
from servicelens.functions.text import label, strip, title_case
from servicelens.operators import facets, metrics, report


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", "Ruiz"), (None, "Ruiz")], "a string, b string")
    assert [r[0] for r in df.select(label(F.col("a"), F.col("b"))).collect()] == [None, "Ana Ruiz", None]


@pytest.mark.parametrize("text, expected", [
    ("03/04/2025", dt.datetime(2025, 4, 3)),
    ("3/4/2025 7:05", dt.datetime(2025, 4, 3, 7, 5)),
    (" 01/01/2022 02:11:09 ", dt.datetime(2022, 1, 1, 2, 11, 9)),
    ("2025-04-03 07:05:09", dt.datetime(2025, 4, 3, 7, 5, 9)),
    ("2025-04-03", dt.datetime(2025, 4, 3)),
    ("29/02/2024", dt.datetime(2024, 2, 29)),
    ("31/02/2025", None), ("29/02/2023", None), ("sin fecha", None), ("", None), ("  ", None), (None, None),
    ("15-13-2023", None), ("03/04/2025 24:00:00", None), ("2025-4-3", None), ("03/04/20255", None),
])
def test_parse_timestamp(spark, text, expected):
    assert one_col(spark, [text]).select(parse_timestamp(F.col("s"))).first()[0] == expected


def test_parse_timestamp_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        got = one_col(spark, ["02/04/2000 02:30:00"]).select(parse_timestamp(F.col("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2000, 4, 2, 2, 30)


@pytest.mark.parametrize("text, expected", [
    (" 12.5 ", "12.5"), ("1e3", "1000"), ("-40", "-40"), ("1234.50", "1234.5"), (".5", "0.5"),
    ("1,200", "0"), ("$5", "0"), ("NaN", "0"), ("12d", "0"), ("n/a", "0"), ("", "0"), (None, "0"),
    ("99999999999999999999.5", "0"), ("١٢", "0"),
])
def test_parse_cost(spark, text, expected):
    assert one_col(spark, [text]).select(parse_cost(F.col("s"))).first()[0] == Decimal(expected)


@pytest.mark.parametrize("start, end, expected", [
    (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 0),
    (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4, 12), 3),
    (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1), 0),
    (None, dt.datetime(2024, 1, 1), None),
    (dt.datetime(2024, 1, 1), None, None),
])
def test_repair_days(spark, start, end, expected):
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(repair_days(F.col("a"), F.col("b"))).first()[0] == expected


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 3, 10),), (None,)], "t timestamp_ntz")
    cal = calendar_columns(F.col("t"))
    rows = df.select(cal["year"], cal["month_label"], cal["month_start"]).collect()
    assert tuple(rows[0]) == (2025, "Sep-25", dt.date(2025, 9, 1))
    assert tuple(rows[1]) == (None, None, None)


@pytest.mark.parametrize("category, expected", [
    ("Maquinaria Agrícola", "Maquinaria Agrícola"),
    ("MAQUINARIA AGRICOLA PESADA", "Maquinaria Agrícola"),
    ("Herramienta agricola", "Herramienta Agrícola"),
    ("Maquinaria Pesada", "Maquinaria Pesada"),
    ("Instalación Agrícola", "Instalaciones"),
    ("instalacion Hidráulica", "Instalaciones"),
    ("Vehículo Ligero", "Otros"),
    ("Agrícola Semillas", "Otros"),
    ("Maquinaria Agrícola Pesada", "Maquinaria Agrícola"),
    (None, "Otros"),
])
def test_asset_class(spark, category, expected):
    assert one_col(spark, [category]).select(asset_class(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [
    (" alta ", "Urgente"), ("urgente\t", "Urgente"), ("URGENTE ", "Urgente"), ("MEDIO", "Media"),
    ("bajo ", "Baja"), ("Media", "S/E"), ("Baja", "S/E"), ("ALTO", "S/E"), ("", "S/E"), (None, "S/E"),
])
def test_urgency_level(spark, raw, expected):
    assert one_col(spark, [raw]).select(urgency_level(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [
    (" Taller, Lopez ", "Taller López"), ("tayer lopes", "Taller López"), (None, "Serv. Internos"),
    ("NaN", "Serv. Internos"), ("SERV. INTERNOS", "Serv. Internos"), ("s/e", "S/E"), (" , ", ""),
    ("serv.internos", "Serv.Internos"), ("diesel-norte 3m", "Diesel-Norte 3M"), ("ßeta frío", "Sseta Frío"),
    ("torno y soldadura 'el güero'", "Torno Y Soldadura 'El Güero'"), ("\tMECANICA RODAL ", "Mecanica Rodal"),
])
def test_canonical_provider(spark, raw, expected):
    aliases = spark.createDataFrame(
        [("taller lopez", "Taller López"), ("tayer lopes", "Taller López"), ("none", "Serv. Internos"),
         ("nan", "Serv. Internos")], "alias string, canonical string")
    df = one_col(spark, [raw]).withColumn("_pkey", provider_key(F.col("s")))
    joined = df.join(aliases.withColumnRenamed("alias", "_pkey"), "_pkey", "left")
    assert joined.select(canonical_provider(F.col("_pkey"), F.col("canonical"))).first()[0] == expected


def test_strip_and_title_case(spark):
    df = one_col(spark, ["　 x \n", None, "ÁNGEL de la o", "x2y"])
    assert [r[0] for r in df.select(strip(F.col("s"))).collect()] == ["x", None, "ÁNGEL de la o", "x2y"]
    assert [r[0] for r in df.select(title_case(F.col("s"))).collect()] == [
        "　 X \n", None, "Ángel De La O", "X2Y"]


def test_money_and_decimal_labels(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("2.5", "3.5", "1234.5", "-40", "0")], "v decimal(29,4)")
    assert [r[0] for r in df.select(report.money(F.col("v"))).collect()] == ["$2", "$4", "$1,234", "$-40", "$0"]
    pct = spark.createDataFrame([(12.25,), (100.0,), (1234.56,)], "v double")
    assert [r[0] for r in pct.select(report.one_decimal(F.col("v"))).collect()] == ["12.2", "100.0", "1234.6"]


def test_report_date(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 3, 10),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(report.report_date(F.col("t"))).collect()] == ["03-04-2025", None]


def _report_rows(spark, folios):
    cols = [name for name, _ in report.REPORT_COLUMNS]
    rows = [tuple(f if c == "folio" else None for c in cols) for f in folios]
    ddl = ", ".join(f"`{h}` string" for _, h in report.REPORT_COLUMNS)
    return spark.createDataFrame(rows, ddl)


@pytest.mark.parametrize("longest, width", [(2, 8), (8, 11), (90, 40), (None, 10)])
def test_column_width_rule(spark, longest, width):
    folios = [None] if longest is None else ["x" * longest, "y"]
    widths = {r.column: r.width for r in report.column_widths(_report_rows(spark, folios)).collect()}
    assert widths["Folio"] == width
    assert widths["ID Solicitud"] == len("ID Solicitud") + 5


def _view(spark, rows):
    ddl = ("request_id bigint, year int, month_label string, month_start date, asset_class string, "
           "location string, user_name string, urgency string, cost decimal(19,4), repair_days bigint")
    return spark.createDataFrame(rows, ddl)


def test_top_k_ties_go_to_the_smaller_label_never_spend(spark):
    rows = [(i, 2025, "Jan-25", dt.date(2025, 1, 1), "Maquinaria Pesada", "L", f"user {chr(ord('k') - i)}",
             "S/E", Decimal(i * 100), None) for i in range(11)]
    got = metrics.top_k(_view(spark, rows), "user_name").collect()
    assert [r.user_name for r in got] == [f"user {c}" for c in "abcdefghij"]
    assert [r.rank for r in got] == list(range(1, 11))


def test_urgency_order_omits_absent_levels(spark):
    rows = [(1, 2025, "Jan-25", dt.date(2025, 1, 1), "Instalaciones", "L", "u", "S/E", Decimal(1), None),
            (2, 2025, "Jan-25", dt.date(2025, 1, 1), "Instalaciones", "L", "u", "Urgente", Decimal(2), None)]
    got = metrics.urgency_breakdown(_view(spark, rows)).collect()
    assert [(r.urgency, r.level_order, r.spend) for r in got] == [("Urgente", 3, Decimal(2)), ("S/E", 4, Decimal(1))]


def test_kpis_clamp_empty_and_missing_durations(spark):
    base = (2025, "Jan-25", dt.date(2025, 1, 1), "Instalaciones", "L", "u")
    view = _view(spark, [(1, *base, "Urgente", Decimal(1), 4), (2, *base, "S/E", Decimal(1), 0),
                         (3, *base, "S/E", Decimal(1), None)])
    k = metrics.dashboard_kpis(view).first()
    assert (k.requests, k.urgent, k.mttr_days) == (3, 1, 2.0)
    assert abs(k.urgent_pct - 100 / 3) < 1e-9
    empty = metrics.dashboard_kpis(view.limit(0)).first()
    assert tuple(empty) == (0, Decimal(0), 0, 0.0, 0.0)
    none_repaired = metrics.dashboard_kpis(view.where("request_id = 3")).first()
    assert none_repaired.mttr_days is None


def test_view_kpis_match_row_level_kpis(spark):
    base = ("Jan-25", dt.date(2025, 1, 1))
    rows = [(1, 2025, *base, "Instalaciones", "L", "u", "Urgente", Decimal("1.5"), 4),
            (2, 2025, *base, "Otros", "L", "u", "S/E", Decimal(7), 2),
            (3, 2024, *base, "Instalaciones", "L", "u", "S/E", Decimal(1), None),
            (4, 2025, *base, "Instalaciones", None, "u", "S/E", Decimal(1), 1),
            (5, 2025, *base, "Maquinaria Pesada", "M", "v", "Baja", Decimal(3), None)]
    view = _view(spark, rows)
    assert metrics.view_kpis(view).first() == metrics.dashboard_kpis(facets.default_view(view)).first()


def test_default_view_has_no_fallback_year(spark):
    rows = [(1, 2025, "Jan-25", dt.date(2025, 1, 1), "Otros", "L", "u", "S/E", Decimal(1), None),
            (2, 2024, "Jan-24", dt.date(2024, 1, 1), "Instalaciones", "L", "u", "S/E", Decimal(1), None)]
    view = _view(spark, rows)
    assert facets.default_view(view).count() == 0
    assert metrics.view_kpis(view).first().requests == 0


def test_empty_list_selects_nothing_and_nulls_never_match(spark):
    rows = [(1, 2025, "Jan-25", dt.date(2025, 1, 1), "Otros", None, "u", "S/E", Decimal(1), None),
            (2, None, None, None, "Otros", "L", "u", "S/E", Decimal(1), None)]
    view = _view(spark, rows)
    assert facets.filter_requests(view, facets.Selection(years=[])).count() == 0
    assert facets.filter_requests(view, facets.Selection(asset_classes=["Otros"])).count() == 0
    assert facets.filter_requests(view, facets.Selection(years=[2025], asset_classes=["Otros"],
                                                         locations=None)).count() == 0


def test_location_options_in_code_point_order(spark):
    rows = [(i, 2025, "Jan-25", dt.date(2025, 1, 1), "Instalaciones", loc, "u", "S/E", Decimal(1), None)
            for i, loc in enumerate(["Ávila", "Zamora", "alto", None])]
    assert [r.location for r in facets.location_options(_view(spark, rows)).collect()] == ["Zamora", "alto", "Ávila"]


def test_selection_kpis_of_an_empty_selection(spark):
    rows = [(1, 2025, "Jan-25", dt.date(2025, 1, 1), "Instalaciones", "L", "u", "S/E", Decimal(1), None)]
    got = metrics.selection_kpis(facets.filter_requests(_view(spark, rows), facets.Selection(years=[]))).collect()
    assert [tuple(r) for r in got] == [(None, 0, Decimal(0), 0, 0.0, 0.0)]


def test_both_lookup_strategies_give_the_same_rows(spark, sf001):
    from servicelens.operators.current import current_requests
    from servicelens.operators.enrich import wide_requests
    from servicelens.sources.tables import read_tables

    t = read_tables(spark, sf001)
    cur = current_requests(t.service_requests)
    broadcast = wide_requests(cur, t)
    narrow = wide_requests(cur, t, direct=False)
    assert broadcast.exceptAll(narrow).count() == 0 and narrow.exceptAll(broadcast).count() == 0
    assert broadcast.count() == narrow.count()


def test_provider_key_can_keep_commas(spark):
    df = one_col(spark, [" Taller, Lopez "])
    assert df.select(provider_key(F.col("s"), drop_commas=False)).first()[0] == "taller, lopez"
    assert df.select(provider_key(F.col("s"))).first()[0] == "taller lopez"


def test_normalize_columns(spark):
    from servicelens.sources.tables import normalize_columns

    df = spark.createDataFrame([(1, 2)], "` ID_Solicitud ` int, `Ubicación` int")
    assert normalize_columns(df).columns == ["id_solicitud", "ubicación"]


def test_percent_days_and_volume_labels(spark):
    df = spark.createDataFrame([(7, Decimal("1234.5"), 12.25, None)], "n bigint, s decimal(29,4), p double, d double")
    row = df.select(report.volume_label(F.col("n"), F.col("s")), report.percent(F.col("p")),
                    report.days(F.col("d")), report.days(F.col("p"))).first()
    assert tuple(row) == ("7 serv. ($1,234)", "12.2%", None, "12.2 días")


def test_elapsed_time_ignores_daylight_saving_gaps(spark):
    from servicelens.functions.parsing import micros_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        # 02:54 on 3 April 2022 did not exist in that zone (clocks jumped from 02:00 to 03:00).
        df = spark.createDataFrame([(dt.datetime(2022, 3, 18, 0, 8), dt.datetime(2022, 4, 3, 2, 54, 0, 123456))],
                                   "a timestamp_ntz, b timestamp_ntz")
        got = df.select(micros_between(F.col("a"), F.col("b")), repair_days(F.col("a"), F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == ((16 * 24 + 2) * 3600 + 46 * 60) * 1_000_000 + 123456
    assert got[1] == 16


@pytest.mark.parametrize("value, text", [
    (1234.5, "1234.5"), (1e10, "10000000000.0"), (0.0005, "0.0005"), (-3.0, "-3.0"), (0.1, "0.1"),
    (float("nan"), "nan"), (float("inf"), "inf"), (float("-inf"), "-inf"), (None, None),
])
def test_hour_meter_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(report.float_text(F.col("v"))).first()[0] == text


def test_elapsed_time_before_1970_and_with_fractions(spark):
    from servicelens.functions.parsing import micros_between, wall_clock_micros

    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 250000))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(wall_clock_micros(F.col("a")), micros_between(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (-500000, 750000)


def test_a_date_is_stripped_no_more_than_twice(spark):
    plan = one_col(spark, ["1/2/2024"]).repartition(1).select(parse_timestamp(F.col("s")))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("trim(") <= 2
