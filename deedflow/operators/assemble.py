"""Assembly of the published transaction table: periods, buyer location, union and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import parse_day_first, quarter_label
from deedflow.operators.description import pincode
from deedflow.operators.keyed import first_per_key, global_positions, lookup
from deedflow.schemas import FINAL_COLUMNS

CATEGORY_RANK = {"Sale": 0, "Lease": 1, "Other": 2}


def derive_period(df: DataFrame, date_col: str = "registrationdate") -> DataFrame:
    """Add ``transaction_date`` (day-first parse), ``year`` and ``quarter`` (``Q<n>-<year>``)."""
    d = parse_day_first(F.col(date_col))
    out = df.withColumn("transaction_date", d)
    return out.withColumns({"year": F.year("transaction_date"), "quarter": quarter_label("transaction_date")})


def add_buyer_location(df: DataFrame, postal: DataFrame, text_col: str = "purchaserparty") -> DataFrame:
    """Add ``buyer_pincode`` and the main post office's locality, district and state."""
    out = df.withColumn("buyer_pincode", pincode(F.col(text_col)))
    main = first_per_key(postal, ["pincode"], "row_seq", keep=["office_name", "district", "state_name"]).select(
        F.col("pincode").alias("_pin"), F.col("office_name").alias("locality_of_buyer"),
        F.col("district"), F.col("state_name").alias("statename"))
    return lookup(out, main, [("buyer_pincode", "_pin")])


def union_categories(sales: DataFrame, others: DataFrame) -> DataFrame:
    """Enriched sales stacked with lease and other deeds, aligned by column name."""
    return sales.unionByName(others, allowMissingColumns=True)


def category_rank(category):
    out = F.when(category == "Sale", F.lit(0))
    for name in ("Lease", "Other"):
        out = out.when(category == name, F.lit(CATEGORY_RANK[name]))
    return out.otherwise(F.lit(3))


def transaction_order():
    """Sales by id text (nulls last), then leases, then others; ties by ``row_seq``."""
    rank = category_rank(F.col("property_category"))
    idx = F.when(F.col("property_category") == "Sale", F.col("index"))
    return [rank.asc(), idx.asc_nulls_last(), F.col("row_seq").asc()]


def order_positions(df: DataFrame) -> DataFrame:
    """Add ``position``, 1-based, in the published order."""
    keyed = df.select("row_seq", "property_category", "index")
    return global_positions(keyed, transaction_order()).select("row_seq", "position")


def publish(df: DataFrame) -> DataFrame:
    """The 49 published columns in order and type; reserved columns are null."""
    present = set(df.columns)
    return df.select(*[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in FINAL_COLUMNS])
