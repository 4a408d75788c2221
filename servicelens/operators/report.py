"""The exported request report, its column widths, and display labels of indicators and bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.parsing import COST_TYPE

# Report columns in export order: (column of the cleaned table, display header).
REPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("request_id", "ID Solicitud"),
    ("folio", "Folio"),
    ("location", "Ubicación"),
    ("reporter", "Empleado Reporta"),
    ("category", "Categoría"),
    ("machine", "No.Económico"),
    ("hour_meter", "Horometro"),
    ("serviced_at", "Fecha Reparación"),
    ("delivered_at", "Fecha Entrega"),
    ("urgency_raw", "Grado de Urgencia"),
    ("owner", "Responsable"),
    ("cost", "Costo Aproximado"),
    ("service_type", "Tipo de Servicio"),
    ("provider_raw", "Reparado Por"),
    ("description", "Descripción del Problema"),
    ("status", "Estatus de la Solicitud"),
)
DATE_COLUMNS = ("serviced_at", "delivered_at")

# Column width rule of the exported sheet: longest text plus PAD, an all-null
# column gets its header plus EMPTY_PAD, never wider than CAP.
PAD, EMPTY_PAD, CAP = 3, 5, 40


def report_date(c: Column) -> Column:
    """Day-month-year text such as 03-04-2025; null stays null."""
    return F.date_format(c, "dd-MM-yyyy")


def float_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text in plain notation (1234.5, 10000000000.0, 0.00001).

    Java prints large and tiny magnitudes in scientific notation; there the
    point is moved back among the same digits.  Non-finite values read nan,
    inf and -inf.
    """
    java = c.cast("string")
    part = [F.regexp_extract(java, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    power = part[3].try_cast("int")
    decimals = F.when(part[2] == "0", F.lit("")).otherwise(part[2])
    small = F.concat(part[0], F.lit("0."), F.repeat(F.lit("0"), -power - 1), part[1], decimals)
    padded = F.rpad(decimals, F.greatest(power, F.length(decimals)), "0")
    after = F.substring(padded, power + 1, F.length(padded))
    large = F.concat(part[0], part[1], F.substring(padded, F.lit(1), power), F.lit("."),
                     F.when(after == "", F.lit("0")).otherwise(after))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(~java.contains("E"), java)
        .when(power < 0, small)
        .when(power >= 0, large)
        .otherwise(java)
    )


def export_report(view: DataFrame, keep_year: bool = False) -> DataFrame:
    """The 16 report columns as exported text under their display headers.

    Urgency and provider are the raw texts; cost is the cleaned amount with
    four decimals; the two repair dates are formatted day-month-year.
    ``keep_year`` carries the registration year along to partition the files.
    """
    cols = []
    for name, header in REPORT_COLUMNS:
        c = F.col(name)
        if name in DATE_COLUMNS:
            c = report_date(c)
        elif name == "hour_meter":
            c = float_text(c)
        elif name == "cost":
            c = c.cast(COST_TYPE).cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(header))
    if keep_year:
        cols.append(F.col("year"))
    return view.select(*cols)


def column_widths(report: DataFrame) -> DataFrame:
    """Display width per report column from its longest text and its header, in one pass.

    One aggregate computes every column's longest value; ``stack`` then turns
    the single row into one row per column.
    """
    headers = [h for _, h in REPORT_COLUMNS]
    longest = report.agg(*[F.max(F.length(F.col(f"`{h}`"))).alias(f"c{i}") for i, h in enumerate(headers)])
    stacked = ", ".join(f"'{h}', {i + 1}, c{i}" for i, h in enumerate(headers))
    rows = longest.selectExpr(f"stack({len(headers)}, {stacked}) AS (column, position, longest)")
    header_len = F.length(F.col("column"))
    width = F.when(F.col("longest").isNull(), header_len + EMPTY_PAD).otherwise(
        F.greatest(F.col("longest"), header_len) + PAD
    )
    return rows.select("column", F.col("position").cast("int"), F.least(width, F.lit(CAP)).cast("int").alias("width"))


def money(c: Column) -> Column:
    """'$' and the amount rounded to whole units (halves to even) with thousands commas: $1,234, $-40."""
    return F.concat(F.lit("$"), F.format_number(c, 0))


def one_decimal(c: Column) -> Column:
    """A number with one decimal, halves to even, without thousands separators."""
    return F.regexp_replace(F.format_number(c, 1), ",", "")


def percent(c: Column) -> Column:
    """A share in percent with one decimal, halves to even: 12.5%."""
    return F.concat(one_decimal(c), F.lit("%"))


def days(c: Column) -> Column:
    """A number of days with one decimal, halves to even: 3.0 días; null stays null."""
    return F.concat(one_decimal(c), F.lit(" días"))


def volume_label(requests: Column, amount: Column) -> Column:
    """A request count with its spend: 7 serv. ($1,234)."""
    return F.concat(requests.cast("string"), F.lit(" serv. ("), money(amount), F.lit(")"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display texts of the four indicator cards."""
    return kpis.select(
        F.col("requests").cast("string").alias("requests_label"),
        money(F.col("spend")).alias("spend_label"),
        percent(F.col("urgent_pct")).alias("urgent_pct_label"),
        days(F.col("mttr_days")).alias("mttr_label"),
    )


def breakdown_labels(users: DataFrame, locations: DataFrame, urgency: DataFrame, providers: DataFrame) -> DataFrame:
    """Value labels of the ranking and urgency bars: spend, or count and spend for providers."""
    def spend_text(df: DataFrame, kind: str, key: str) -> DataFrame:
        return df.select(F.lit(kind).alias("breakdown"), F.col(key).alias("label"), money(F.col("spend")).alias("text"))

    provider_text = providers.select(
        F.lit("providers").alias("breakdown"),
        F.col("provider").alias("label"),
        volume_label(F.col("requests"), F.col("spend")).alias("text"),
    )
    return (
        spend_text(users, "users", "user_name")
        .unionByName(spend_text(locations, "locations", "location"))
        .unionByName(spend_text(urgency, "urgency", "urgency"))
        .unionByName(provider_text)
    )


def write_report(view: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Write the report partitioned by registration year; an empty selection writes nothing.

    Text is written exactly: leading and trailing white space is kept and
    multi-line descriptions are quoted.  In CSV an empty text and a missing
    value read back alike; choose ``fmt="parquet"`` to keep them apart.
    Returns whether files were written.
    """
    if view.isEmpty():
        return False
    writer = export_report(view, keep_year=True).write.mode("overwrite").partitionBy("year")
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
        )
    writer.format(fmt).save(path)
    return True
