"""Explicit schemas of the inputs and of the typed ledger."""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("agreement_number", T.StringType()),
        T.StructField("agreement_title", T.StringType()),
        T.StructField("agreement_partner", T.StringType()),
        T.StructField("extending_agency", T.StringType()),
        T.StructField("type_of_flow", T.StringType()),
        T.StructField("type_of_agreement", T.StringType()),
        T.StructField("type_of_assistance", T.StringType()),
        T.StructField("recipient_country", T.StringType()),
        T.StructField("recipient_region", T.StringType()),
        T.StructField("main_sector", T.StringType()),
        T.StructField("adaptation_marker", T.IntegerType()),
        T.StructField("mitigation_marker", T.IntegerType()),
        T.StructField("disbursed_nok", T.DecimalType(20, 2)),
        T.StructField("disbursed_mill_nok", T.DoubleType()),
        T.StructField("amounts_extended_1000_nok", T.DecimalType(20, 5)),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Columns without which no statistic can be computed; loading stops if one is missing.
LEDGER_REQUIRED = (
    "year",
    "agreement_number",
    "agreement_partner",
    "extending_agency",
    "type_of_flow",
    "type_of_agreement",
    "type_of_assistance",
    "adaptation_marker",
    "mitigation_marker",
    "disbursed_nok",
    "disbursed_mill_nok",
    "amounts_extended_1000_nok",
)

EXTRACT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("agreement_number", T.StringType()),
        T.StructField("type_of_flow", T.StringType()),
        T.StructField("type_of_agreement", T.StringType()),
        T.StructField("extending_agency", T.StringType()),
        T.StructField("disbursed_mill_nok", T.DoubleType()),
    ]
)

SHARES = T.StructType(
    [
        T.StructField("agreement_partner", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("share", T.DecimalType(9, 6)),
    ]
)

CIM_LIST_TEXT = T.StructType(
    [
        T.StructField("agreement_number", T.StringType()),
        T.StructField("committed_mill_nok", T.StringType()),
        T.StructField("portfolio_year", T.IntegerType()),
    ]
)

CIM_LIST = T.StructType(
    [
        T.StructField("agreement_number", T.StringType()),
        T.StructField("committed_mill_nok", T.DecimalType(18, 2)),
        T.StructField("portfolio_year", T.IntegerType()),
    ]
)

KEY_LIST = T.StructType([T.StructField("agreement_number", T.StringType())])

SHARE_TABLE = T.StructType(
    [
        T.StructField("agreement_partner", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("share", T.DecimalType(9, 6)),
        T.StructField("provisional", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CAPITALISATION_LIST = T.StructType(
    [
        T.StructField("agreement_number", T.StringType()),
        T.StructField("agreement_title", T.StringType()),
        T.StructField("decision_year", T.IntegerType()),
    ]
)

FUND_TABLE = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("total_dim_gross_mnok", T.DoubleType()),
        T.StructField("mitigation_dim_gross_mnok", T.DoubleType()),
        T.StructField("mitigation_share_2yr_avg", T.DoubleType()),
        T.StructField("capitalisation_mnok", T.DoubleType()),
        T.StructField("mitigation_share_capitalisation_2yr_avg_mnok", T.DoubleType()),
    ]
)

IMPUTED_TABLE = T.StructType(
    [
        T.StructField("agreement_partner", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("share", T.DecimalType(9, 6)),
        T.StructField("disbursed_nok", T.DecimalType(20, 2)),
        T.StructField("amounts_extended_nok", T.DoubleType()),
        T.StructField("climate_aid_mnok", T.DoubleType()),
        T.StructField("climate_finance_mnok", T.DoubleType()),
    ]
)

LONG_TABLES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_label", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


# Schemas of the input tables as stored, by table name.
EXCLUDED_RECIPIENTS = T.StructType([T.StructField("recipient_country", T.StringType()), T.StructField("reason", T.StringType())])

INPUT_TABLES = {
    "convention_excluded_recipients": EXCLUDED_RECIPIENTS,
    "ledger": LEDGER,
    "oda_oof_extract": EXTRACT,
    "imputed_shares": SHARE_TABLE,
    "cim_agreements": CIM_LIST_TEXT,
    "capitalisation_agreements": CAPITALISATION_LIST,
}
