"""Reference SQL (DuckDB, input tables as views) for the building blocks in
``climaid.building_blocks``; each constant states what one block returns."""

from __future__ import annotations

from climaid.config import DEFAULT_METHOD as M
from climaid.plans import sql as Q
from climaid.plans.sql import _AID_LINES, _FINANCE_LINES, _FUND_CAP_PART, _FUND_LINES, _IN_CAP, _IN_CIM
from climaid.plans.sql import _comma_text, _grid, _mnok, _q, _strict

_LEDGER_COLS = "year, agreement_number, type_of_flow, type_of_agreement, type_of_assistance, disbursed_mill_nok"
_CHANNELS = (M.label_earmarked_aid, M.label_fund_capitalisation, M.label_imputed, M.label_total_aid)


def _channel_columns(rounded: bool) -> str:
    cols = []
    for label in _CHANNELS:
        value = f"max(CASE WHEN channel = {_q(label)} THEN mnok END)"
        cols.append(f"{'round_even(' + value + ', 0)' if rounded else value} AS \"{label}\"")
    return f"SELECT year, {', '.join(cols)} FROM ({Q.ODA_CLIMATE_SQL}) GROUP BY year ORDER BY year"


SCAN_LEDGER_SQL = Q.LEDGER_INGEST_SQL
SCAN_KEY_LIST_SQL = "SELECT DISTINCT agreement_number FROM capitalisation_agreements"
SCAN_PUBLISHED_TABLE_SQL = Q.ODA_CLIMATE_SQL
SINK_CSV_SQL = Q.IMPUTED_MULTILATERAL_SQL
SCAN_CSV_SQL = Q.IMPUTED_SHARES_LOAD_SQL
SCAN_CSV_SEMICOLON_SQL = Q.CIM_LIST_PARSE_SQL

PROJECT_COLUMNS_SQL = "SELECT agreement_partner, year, disbursed_nok FROM ledger"
RENAME_COLUMNS_SQL = f"""
SELECT year, earmarked AS "Øremerket klimabistand", multilateral AS "Klimarelatert multilateral kjernestøtte",
  total AS "Total klimabistand" FROM ({Q.REPORT_AID_BY_CHANNEL_SQL})
"""
LABEL_ROWS_SQL = f"SELECT year, mnok, {_q(M.label_earmarked_aid)} AS channel FROM ({Q.EARMARKED_CLIMATE_AID_SQL})"
DERIVE_COLUMNS_SQL = f"""
SELECT year, agreement_number, {_mnok('disbursed_nok')} AS disbursed_mnok,
  CAST(CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok * 1000 END AS DOUBLE)
    AS amounts_extended_nok
FROM ledger
"""
MAP_NUMERIC_COLUMNS_SQL = _channel_columns(rounded=True)

FILTER_EQUALS_SQL = f"SELECT {_LEDGER_COLS} FROM ledger WHERE type_of_flow = 'ODA'"
FILTER_NOT_EQUALS_SQL = f"SELECT {_LEDGER_COLS} FROM ledger WHERE type_of_agreement <> {_q(M.framework_agreement)}"
FILTER_YEAR_RANGE_SQL = f"SELECT {_LEDGER_COLS} FROM ledger WHERE year >= {M.first_year}"
FILTER_COMPOUND_SQL = (
    f"SELECT {_LEDGER_COLS} FROM ledger WHERE type_of_flow = 'ODA' "
    f"OR (type_of_flow = 'OOF' AND extending_agency = {_q(M.fund_name)})"
)
FILTER_IN_LIST_SQL = (
    f"SELECT {_LEDGER_COLS} FROM ledger WHERE type_of_assistance IN "
    f"({', '.join(_q(t) for t in M.earmarked_assistance)})"
)
FILTER_NOT_NULL_SQL = f"SELECT * FROM ({Q.IMPUTED_MULTILATERAL_SQL}) WHERE climate_aid_mnok IS NOT NULL"

LEFT_JOIN_PERIOD_SQL = f"""
SELECT t.climate_aid_type, t.year, t.mnok, e.total_earmarked
FROM ({Q.ODA_CLIMATE_TYPE_2LEVS_SQL}) t LEFT JOIN ({Q.EARMARKED_AID_TOTAL_SQL}) e ON t.year = e.year
"""
LEFT_JOIN_COMPOSITE_SQL = f"""
SELECT s.agreement_partner, s.year, s.share, c.disbursed_nok, c.amounts_extended_nok
FROM imputed_shares s LEFT JOIN ({Q.CORE_CONTRIBUTIONS_SQL}) c
  ON s.agreement_partner IS NOT DISTINCT FROM c.agreement_partner AND s.year = c.year
"""
SEMI_JOIN_KEYS_SQL = f"""
SELECT year, agreement_number, disbursed_mill_nok FROM {_AID_LINES}
WHERE agreement_partner = {_q(M.fund_name)} AND {_IN_CAP}
"""
ANTI_JOIN_FROM_YEAR_SQL = f"""
SELECT year, agreement_number, amounts_extended_1000_nok FROM {_FUND_LINES}
WHERE NOT (year >= {M.cim_cutover_year} AND {_IN_CIM})
"""

SUM_BY_PERIOD_SQL = f"""
SELECT year, CAST({_strict('mill_nok')} AS DOUBLE) AS disbursed_mnok FROM {_AID_LINES} GROUP BY year ORDER BY year
"""
SUM_BY_CATEGORY_PERIOD_SQL = f"""
SELECT climate_aid_type, year, {_mnok(_strict('net_climate_nok'))} AS mnok FROM {_AID_LINES}
GROUP BY climate_aid_type, year
"""
SUM_SCALED_SQL = f"""
SELECT year, {_mnok(_strict('gross_climate_nok'))} AS mnok FROM {_FINANCE_LINES} GROUP BY year ORDER BY year
"""
MERGE_SUBTOTALS_SQL = f"""
SELECT year, CASE WHEN count(mnok) = count(*) THEN sum(mnok) END AS mnok FROM (
  SELECT year, {_mnok(_strict('net_mitigation_nok'))} AS mnok FROM {_AID_LINES} GROUP BY year
  UNION ALL SELECT year, mnok FROM ({_FUND_CAP_PART})
) GROUP BY year ORDER BY year
"""
APPEND_TOTAL_ROW_SQL = _grid(
    f"""
SELECT climate_aid_type AS label, year, {_mnok(_strict('net_climate_nok'))} AS mnok
FROM {_AID_LINES} WHERE climate_aid_type <> 'None' GROUP BY climate_aid_type, year
""",
    "climate_aid_type",
    M.type_order,
    "Total",
)
SUM_ACROSS_COLUMNS_SQL = f"""
SELECT year, max(CASE WHEN channel = {_q(M.label_earmarked_aid)} THEN mnok END)
  + max(CASE WHEN channel = {_q(M.label_fund_capitalisation)} THEN mnok END) AS earmarked
FROM ({Q.ODA_CLIMATE_SQL}) GROUP BY year ORDER BY year
"""
MAX_PERIOD_SQL = f"SELECT max(year) AS year FROM ({Q.REPORT_AID_BY_CHANNEL_SQL})"

LATEST_PERIOD_ROWS_SQL = f"""
SELECT * FROM ({Q.REPORT_OBJECTIVE_AMOUNTS_SQL}) a
WHERE year = (SELECT max(year) FROM ({Q.REPORT_OBJECTIVE_AMOUNTS_SQL}))
"""
ORDER_BY_LEVELS_SQL = f"""
SELECT climate_aid_type, year, mnok FROM ({SUM_BY_CATEGORY_PERIOD_SQL}) WHERE climate_aid_type <> 'None'
ORDER BY CASE climate_aid_type WHEN 'Adaptation' THEN 0 WHEN 'Mitigation' THEN 1 WHEN 'Cross-cutting' THEN 2 ELSE 3 END,
  climate_aid_type, year
"""

UNION_BY_NAME_SQL = f"""
SELECT {_q(M.label_earmarked_aid)} AS channel, year, mnok FROM ({Q.EARMARKED_CLIMATE_AID_SQL})
UNION ALL SELECT {_q(M.label_fund_capitalisation)}, year, mnok FROM ({_FUND_CAP_PART})
UNION ALL SELECT {_q(M.label_imputed)}, year, mnok FROM ({Q.IMPUTED_MULTILATERAL_TOTAL_SQL})
"""
UNION_MISSING_COLUMNS_SQL = f"""
SELECT year, {_mnok(_strict('net_mitigation_nok'))} AS mnok, 'Mitigation' AS climate_aid_type,
  CAST(NULL AS VARCHAR) AS channel FROM {_AID_LINES} GROUP BY year
UNION ALL SELECT year, mnok, NULL, {_q(M.label_fund_capitalisation)} FROM ({_FUND_CAP_PART})
"""
PIVOT_CATEGORIES_SQL = _channel_columns(rounded=False)
_CHANNEL_ORDER = " ".join(f"WHEN {_q(x)} THEN {i}" for i, x in enumerate(_CHANNELS))
PIVOT_PERIODS_SQL = f"""
SELECT * FROM (PIVOT (SELECT channel, year, mnok FROM ({Q.ODA_CLIMATE_SQL})) ON year USING first(mnok) GROUP BY channel)
ORDER BY CASE channel {_CHANNEL_ORDER} END
"""
UNPIVOT_COLUMNS_SQL = f"""
SELECT year, type, nok_mill FROM (
  SELECT year, 'earmarked' AS type, earmarked AS nok_mill FROM ({Q.REPORT_AID_BY_CHANNEL_SQL})
  UNION ALL SELECT year, 'multilateral', multilateral FROM ({Q.REPORT_AID_BY_CHANNEL_SQL})
  UNION ALL SELECT year, 'total', total FROM ({Q.REPORT_AID_BY_CHANNEL_SQL})
) ORDER BY year, type
"""

CLAMP_GROSS_SQL = f"""
SELECT year, agreement_number, amounts_extended_1000_nok,
  CAST(CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok END AS DOUBLE) / 1000 AS gross_mnok
FROM ledger
"""
CONVERT_UNITS_SQL = """
SELECT year, agreement_number, disbursed_nok, CAST(disbursed_nok AS DOUBLE) / 1e3 AS disbursed_tnok,
  CAST(disbursed_nok AS DOUBLE) / 1e6 AS disbursed_mnok, CAST(disbursed_nok AS DOUBLE) / 1e9 AS disbursed_bnok
FROM ledger
"""
APPLY_SHARE_SQL = f"""
SELECT agreement_partner, year, share, disbursed_nok, CAST(disbursed_nok * share AS DOUBLE) AS climate_aid_nok
FROM ({LEFT_JOIN_COMPOSITE_SQL}) WHERE disbursed_nok IS NOT NULL
"""
RATIO_AND_PERCENT_SQL = f"""
SELECT climate_aid_type, year, mnok / NULLIF(total_earmarked, 0) AS fraction,
  mnok / NULLIF(total_earmarked, 0) * 100 AS percent
FROM ({LEFT_JOIN_PERIOD_SQL})
"""
ROUND_HALF_EVEN_AMOUNTS_SQL = f"""
SELECT channel, year, round_even(mnok, 0) AS mnok_0, round_even(mnok, 1) AS mnok_1 FROM ({Q.ODA_CLIMATE_SQL})
"""
RECODE_LABELS_SQL = f"""
SELECT CASE climate_aid_type WHEN 'Adaptation' THEN 'Tilpasning' WHEN 'Mitigation' THEN 'Utslippsreduksjon' END
  AS climate_aid_type, year, mnok
FROM ({Q.ODA_CLIMATE_TYPE_2LEVS_SQL})
"""
CAST_PERIOD_SQL = f"SELECT channel, CAST(year AS VARCHAR) AS year, mnok FROM ({Q.ODA_CLIMATE_SQL})"
FORMAT_DECIMAL_COMMA_SQL = f"""
SELECT year, {_comma_text('round_even(mnok / 1000, 1)')} AS total_bn FROM ({Q.ODA_CLIMATE_SQL})
WHERE channel = {_q(M.label_total_aid)} ORDER BY year
"""

_LINE_COLS = f"SELECT year, agreement_number, {{}} FROM ({Q.LEDGER_CLIMATE_COLUMNS_SQL})"
MARKER_WEIGHTS_SQL = f"""
SELECT year, agreement_number, adaptation_marker, mitigation_marker,
  CAST(CASE adaptation_marker WHEN 2 THEN 1.0 WHEN 1 THEN 0.4 ELSE 0 END AS DECIMAL(2,1)) AS wa,
  CAST(CASE mitigation_marker WHEN 2 THEN 1.0 WHEN 1 THEN 0.4 ELSE 0 END AS DECIMAL(2,1)) AS wm
FROM ledger
"""
CLIMATE_AMOUNT_NET_SQL = _LINE_COLS.format("climate_aid_nok_mill")
OBJECTIVE_AMOUNTS_NET_SQL = _LINE_COLS.format("climate_adaptation_nok_mill, climate_mitigation_nok_mill")
CLIMATE_AMOUNT_GROSS_SQL = _LINE_COLS.format("climate_aid_nok_gross_fix")
OBJECTIVE_AMOUNTS_GROSS_SQL = _LINE_COLS.format(
    "climate_adaptation_nok_mill_gross_fix, climate_mitigation_nok_mill_gross_fix"
)
CLASSIFY_CLIMATE_TYPE_SQL = _LINE_COLS.format("climate_aid_type")
