"""Declared schemas and column lists of the input tables and the published table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a raw registration export, in export order.
RAW_DEED_COLUMNS = [
    "srocode", "internaldocumentnumber", "docno", "docname", "registrationdate", "sroname",
    "micrno", "bank_type", "party_code", "sellerparty", "purchaserparty", "propertydescription",
    "areaname", "consideration_amt", "marketvalue", "dateofexecution", "stampdutypaid",
    "registrationfees",
]

MONEY = T.DecimalType(18, 2)

DEEDS = T.StructType(
    [T.StructField("row_seq", T.LongType())]
    + [
        T.StructField(c, MONEY if c in ("consideration_amt", "marketvalue", "stampdutypaid", "registrationfees")
                      else T.StringType())
        for c in RAW_DEED_COLUMNS
    ]
    + [
        T.StructField("city", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
    ]
)

# Columns that identify one registered deed: rows equal on all of them are copies.
DEED_IDENTITY = [
    "docno", "docname", "registrationdate", "sroname", "propertydescription", "areaname",
    "consideration_amt", "marketvalue",
]

# Columns that identify one sale transaction after reshaping.
SALE_IDENTITY = [
    "igr_village", "sroname", "docno", "transaction_type", "propertydescription",
    "registrationdate", "consideration_amt",
]


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

TABLES: dict[str, T.StructType] = {
    "deeds": DEEDS,
    "projects": _s(("index", L), ("modified_project_name", S), ("rera_location_v1", S), ("rera_location", S),
                   ("project_lat", D), ("project_lng", D), ("bhk_wise_ca", S),
                   ("carpet_wise_total_sold_units", S)),
    "corrections": _s(("correction_id", L), ("row_seq", L), ("reviewed_at", TS), ("project_name", S),
                      ("unit_no", S), ("property_type_raw", S), ("floor_no", S), ("net_carpet_area_sqmt", S),
                      ("location", S)),
    "correction_reviewers": _s(("correction_id", L), ("reviewer_id", L)),
    "model_replies": _s(("reply_id", L), ("row_seq", L), ("attempt", I), ("status", S), ("replied_at", TS),
                        ("reply", S)),
    "geocode_cache": _s(("row_seq", L), ("api_call_input", S), ("project_lat_x", D), ("project_lng_x", D),
                        ("manually_corrected", S)),
    "geocoder_answers": _s(("address", S), ("status", S), ("lat", D), ("lng", D)),
    "village_directory": _s(("row_seq", L), ("village", S), ("village_name_eng", S), ("present", S),
                            ("project_location_lat", D), ("project_location_lng", D)),
    "deed_types": _s(("docname", S), ("property_category", S), ("transaction_type", S)),
    "floor_words": _s(("label", S), ("floor_no", S)),
    "sro_offices": _s(("sro_code", S), ("city", S), ("sro_name", S)),
    "bhk_keywords": _s(("row_seq", L), ("keywords", S), ("bhk", S), ("final_bhk", S),
                       ("final_property_type", S)),
    "postal_directory": _s(("row_seq", L), ("pincode", L), ("office_name", S), ("district", S),
                           ("state_name", S)),
}

# The published transaction table, in order.
FINAL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("index", S), ("project_name", S), ("village_mr", S), ("location", S), ("igr_village", S),
    ("year", I), ("quarter", S), ("city", S), ("sro_name", S), ("sro_code", S), ("document_no", S),
    ("transaction_type", S), ("agreement_price", MONEY), ("market_value", MONEY),
    ("property_description", S), ("transaction_date", T.DateType()), ("floor_no", S), ("unit_no", S),
    ("property_type_raw", S), ("net_carpet_area_sqmt", D), ("balcony_sqmt", D), ("terrace_sqmt", D),
    ("seller_name", S), ("purchaser_name", S), ("property_category", S), ("internaldocumentnumber", S),
    ("micrno", S), ("bank_type", S), ("party_code", S), ("dateofexecution", S),
    ("stampdutypaid", MONEY), ("registrationfees", MONEY), ("project_lat", D), ("project_lng", D),
    ("location_lat", D), ("location_lng", D), ("property_type", S), ("bhk_br", S), ("buyer_pincode", L),
    ("locality_of_buyer", S), ("district", S), ("statename", S), ("tower", S), ("gross_carpet_sqft", D),
    ("rate_on_gca_sqft", D), ("is_duplicate", T.BooleanType()), ("primary_sale_or_secondary_sale", S),
    ("llm_processed", S), ("manual_processed", S),
]

# Columns of the published table that no step fills yet; they are kept for a stable layout.
RESERVED_NULL_COLUMNS = ["tower", "gross_carpet_sqft", "rate_on_gca_sqft", "is_duplicate",
                         "primary_sale_or_secondary_sale"]
