"""Reference SQL for the statistics, written for DuckDB over the input tables
registered as views under their names (``ledger``, ``oda_oof_extract``,
``imputed_shares``, ``cim_agreements``, ``capitalisation_agreements``).

Each constant states what one statistic returns, independently of the Spark plans:
row-level joins where the Spark plan aggregates first, a cross-joined label x year
grid where the Spark plan pivots.  The tests compare every statistic with its SQL.
Amounts are summed exactly as decimals and converted to million NOK at the end.
"""

from __future__ import annotations

from climaid.config import DEFAULT_METHOD as M

_LABELS_AID = (M.label_earmarked_aid, M.label_fund_capitalisation, M.label_imputed)
_LABELS_FINANCE = (M.label_earmarked_finance, M.label_fund_investments, M.label_imputed)
_TYPES2 = (M.type_adaptation, M.type_mitigation)
_TYPES3 = M.type_order


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strict(expr: str) -> str:
    return f"CASE WHEN count({expr}) = count(*) THEN sum({expr}) END"


def _mnok(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE) / 1e6"


# Ledger lines with Rio-marker weights and exact climate amounts (NOK, decimal).
CLIMATE_LINES_SQL = f"""
SELECT *,
  net_nok * w AS net_climate_nok, net_nok * wa AS net_adaptation_nok, net_nok * wm AS net_mitigation_nok,
  gross_nok * w AS gross_climate_nok, gross_nok * wa AS gross_adaptation_nok, gross_nok * wm AS gross_mitigation_nok,
  CASE WHEN wa > 0 AND wm > 0 THEN 'Cross-cutting' WHEN wa > 0 THEN 'Adaptation'
       WHEN wm > 0 THEN 'Mitigation' ELSE 'None' END AS climate_aid_type
FROM (
  SELECT *, greatest(wa, wm) AS w FROM (
    SELECT year, agreement_number, agreement_partner, extending_agency, type_of_flow, type_of_agreement,
      type_of_assistance, recipient_country, recipient_region, main_sector, disbursed_mill_nok,
      amounts_extended_1000_nok, registered_at,
      disbursed_nok AS net_nok,
      CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok * 1000 END AS gross_nok,
      CAST(disbursed_mill_nok AS DECIMAL(28,10)) AS mill_nok,
      CAST(CASE adaptation_marker WHEN 2 THEN 1.0 WHEN 1 THEN 0.4 ELSE 0 END AS DECIMAL(2,1)) AS wa,
      CAST(CASE mitigation_marker WHEN 2 THEN 1.0 WHEN 1 THEN 0.4 ELSE 0 END AS DECIMAL(2,1)) AS wm
    FROM ledger
  )
)
"""

# Published line-level climate columns.
LEDGER_CLIMATE_COLUMNS_SQL = f"""
SELECT year, agreement_number, agreement_partner, extending_agency, type_of_flow, type_of_agreement,
  type_of_assistance, recipient_country, recipient_region, main_sector, disbursed_mill_nok,
  amounts_extended_1000_nok,
  {_mnok('net_climate_nok')} AS climate_aid_nok_mill,
  {_mnok('net_adaptation_nok')} AS climate_adaptation_nok_mill,
  {_mnok('net_mitigation_nok')} AS climate_mitigation_nok_mill,
  CAST(gross_climate_nok AS DOUBLE) AS climate_aid_nok_gross_fix,
  {_mnok('gross_adaptation_nok')} AS climate_adaptation_nok_mill_gross_fix,
  {_mnok('gross_mitigation_nok')} AS climate_mitigation_nok_mill_gross_fix,
  climate_aid_type
FROM ({CLIMATE_LINES_SQL})
"""

_AID_WHERE = f"type_of_flow = 'ODA' AND type_of_agreement <> {_q(M.framework_agreement)} AND year >= {M.first_year}"
_FINANCE_WHERE = (
    f"(type_of_flow = 'ODA' OR (type_of_flow = 'OOF' AND extending_agency = {_q(M.fund_name)})) "
    f"AND type_of_agreement <> {_q(M.framework_agreement)} AND year >= {M.first_year}"
)
_NOT_WINDOW = f"agreement_number <> {_q(M.window_capitalisation_agreement)}"

AID_SCOPE_SQL = f"SELECT * FROM ({LEDGER_CLIMATE_COLUMNS_SQL}) WHERE {_AID_WHERE}"
FINANCE_SCOPE_SQL = f"SELECT * FROM ({LEDGER_CLIMATE_COLUMNS_SQL}) WHERE {_FINANCE_WHERE}"

_AID_LINES = f"(SELECT * FROM ({CLIMATE_LINES_SQL}) WHERE {_AID_WHERE})"
_FINANCE_LINES = f"(SELECT * FROM ({CLIMATE_LINES_SQL}) WHERE {_FINANCE_WHERE})"

EARMARKED_CLIMATE_AID_SQL = f"""
SELECT year, {_mnok(_strict('net_climate_nok'))} AS mnok FROM {_AID_LINES} GROUP BY year ORDER BY year
"""

EARMARKED_AID_TOTAL_SQL = f"""
SELECT year, CAST({_strict('mill_nok')} AS DOUBLE) AS total_earmarked FROM {_AID_LINES}
WHERE type_of_assistance IN ({', '.join(_q(t) for t in M.earmarked_assistance)})
GROUP BY year ORDER BY year
"""

EARMARKED_CLIMATE_FINANCE_SQL = f"""
SELECT year, {_mnok(_strict('gross_climate_nok'))} AS mnok FROM {_AID_LINES}
WHERE {_NOT_WINDOW} GROUP BY year ORDER BY year
"""

FUND_CLIMATE_INVESTMENTS_SQL = f"""
SELECT year, {_mnok(_strict('gross_climate_nok'))} AS mnok FROM {_FINANCE_LINES}
WHERE type_of_flow = 'OOF' AND type_of_assistance <> {_q(M.administration)} AND extending_agency = {_q(M.fund_name)}
GROUP BY year ORDER BY year
"""

CORE_CONTRIBUTIONS_SQL = f"""
SELECT agreement_partner, year, disbursed_nok,
  CAST(CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok * 1000 END AS DOUBLE)
    AS amounts_extended_nok
FROM ledger
WHERE type_of_flow = 'ODA' AND type_of_agreement <> {_q(M.framework_agreement)}
  AND type_of_assistance = {_q(M.core_contributions)}
"""

_CORE_EXACT = f"""
SELECT agreement_partner AS p_partner, year AS p_year, disbursed_nok,
  CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok * 1000 END AS gross_nok
FROM ledger
WHERE type_of_flow = 'ODA' AND type_of_agreement <> {_q(M.framework_agreement)}
  AND type_of_assistance = {_q(M.core_contributions)}
"""

# Share rows left-joined to payments; the exact products are kept for the totals.
_IMPUTED_EXACT = f"""
SELECT s.agreement_partner, s.year, s.share, c.disbursed_nok, c.gross_nok,
  c.disbursed_nok * s.share AS aid_nok, c.gross_nok * s.share AS finance_nok
FROM imputed_shares s
LEFT JOIN ({_CORE_EXACT}) c ON s.agreement_partner IS NOT DISTINCT FROM c.p_partner AND s.year = c.p_year
"""

IMPUTED_MULTILATERAL_SQL = f"""
SELECT agreement_partner, year, share, disbursed_nok, CAST(gross_nok AS DOUBLE) AS amounts_extended_nok,
  {_mnok('aid_nok')} AS climate_aid_mnok, {_mnok('finance_nok')} AS climate_finance_mnok
FROM ({_IMPUTED_EXACT})
"""

IMPUTED_MULTILATERAL_TOTAL_SQL = f"""
SELECT year, {_mnok('sum(aid_nok)')} AS mnok FROM ({_IMPUTED_EXACT})
WHERE aid_nok IS NOT NULL AND year >= {M.first_year} GROUP BY year ORDER BY year
"""

CLIMATE_FINANCE_GROSS_IMPUTED_SQL = f"""
SELECT year, {_mnok('sum(finance_nok)')} AS mnok FROM ({_IMPUTED_EXACT})
WHERE finance_nok IS NOT NULL AND year >= {M.first_year} GROUP BY year ORDER BY year
"""

IMPUTED_SHARE_KEY_REPEATS_SQL = """
SELECT agreement_partner, year, count(*) AS n_rows, count(DISTINCT share) AS n_shares
FROM imputed_shares GROUP BY agreement_partner, year HAVING count(*) >= 2
ORDER BY agreement_partner, year
"""

IMPUTED_SHARES_LOAD_SQL = "SELECT agreement_partner, year, share FROM imputed_shares"

_FUND_LINES = f"""
(SELECT * FROM ({CLIMATE_LINES_SQL})
 WHERE type_of_flow = 'OOF' AND extending_agency = {_q(M.fund_name)}
   AND type_of_assistance <> {_q(M.administration)} AND year >= {M.first_year})
"""

_LISTED_CIM = "agreement_number IN (SELECT agreement_number FROM cim_agreements WHERE agreement_number IS NOT NULL)"
_CIM_HAS_NULL = "EXISTS (SELECT 1 FROM cim_agreements WHERE agreement_number IS NULL)"
_IN_CIM = f"(COALESCE({_LISTED_CIM}, false) OR (agreement_number IS NULL AND {_CIM_HAS_NULL}))"
_LISTED_CAP = "agreement_number IN (SELECT agreement_number FROM capitalisation_agreements WHERE agreement_number IS NOT NULL)"
_CAP_HAS_NULL = "EXISTS (SELECT 1 FROM capitalisation_agreements WHERE agreement_number IS NULL)"
_IN_CAP = f"(COALESCE({_LISTED_CAP}, false) OR (agreement_number IS NULL AND {_CAP_HAS_NULL}))"

FUND_PORTFOLIO_SQL = f"""
SELECT year, {_mnok(_strict('gross_nok'))} AS total_dim_gross_mnok,
  {_mnok(_strict('gross_mitigation_nok'))} AS mitigation_dim_gross_mnok
FROM {_FUND_LINES}
WHERE NOT (year >= {M.cim_cutover_year} AND {_IN_CIM})
GROUP BY year ORDER BY year
"""

FUND_MITIGATION_SHARE_SQL = f"""
SELECT year, total_dim_gross_mnok, mitigation_dim_gross_mnok,
  CASE WHEN row_number() OVER (ORDER BY year) = 1 THEN 0.0
       ELSE (lag(mitigation_dim_gross_mnok) OVER (ORDER BY year) + mitigation_dim_gross_mnok)
            / NULLIF(lag(total_dim_gross_mnok) OVER (ORDER BY year) + total_dim_gross_mnok, 0) END
    AS mitigation_share_2yr_avg
FROM ({FUND_PORTFOLIO_SQL}) ORDER BY year
"""

FUND_CAPITALISATION_SQL = f"""
SELECT year, CAST({_strict('mill_nok')} AS DOUBLE) AS capitalisation_mnok
FROM {_AID_LINES}
WHERE agreement_partner = {_q(M.fund_name)} AND {_IN_CAP}
GROUP BY year ORDER BY year
"""

FUND_CLIMATE_CAPITALISATION_SQL = f"""
SELECT s.year, s.total_dim_gross_mnok, s.mitigation_dim_gross_mnok, s.mitigation_share_2yr_avg,
  c.capitalisation_mnok, s.mitigation_share_2yr_avg * c.capitalisation_mnok
    AS mitigation_share_capitalisation_2yr_avg_mnok
FROM ({FUND_MITIGATION_SHARE_SQL}) s LEFT JOIN ({FUND_CAPITALISATION_SQL}) c ON s.year = c.year
ORDER BY s.year
"""

FUND_CIM_INVESTMENTS_SQL = f"""
SELECT year, {_mnok(_strict('gross_nok'))} AS gross_mnok,
  {_mnok(_strict('gross_mitigation_nok'))} AS mitigation_gross_mnok,
  {_mnok(_strict('gross_climate_nok'))} AS climate_gross_mnok
FROM {_FUND_LINES}
WHERE year >= {M.cim_cutover_year} AND {_IN_CIM}
GROUP BY year ORDER BY year
"""

FUND_KEY_LISTS_SQL = """
SELECT DISTINCT 'cim' AS list, agreement_number FROM cim_agreements
UNION
SELECT DISTINCT 'capitalisation' AS list, agreement_number FROM capitalisation_agreements
ORDER BY list, agreement_number
"""

FUND_LIST_KEYS_UNMATCHED_SQL = f"""
SELECT list, agreement_number FROM ({FUND_KEY_LISTS_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.agreement_number = k.agreement_number)
ORDER BY list, agreement_number
"""

CIM_LIST_PARSE_SQL = """
SELECT agreement_number,
  CASE WHEN regexp_matches(trim(committed_mill_nok), '^-?[0-9][0-9.]*(,[0-9]+)?$')
       THEN TRY_CAST(replace(replace(committed_mill_nok, '.', ''), ',', '.') AS DECIMAL(18,2)) END
    AS committed_mill_nok,
  portfolio_year
FROM cim_agreements
"""

EXTRACT_NORMALIZE_HEADERS_SQL = """
SELECT year, agreement_number, type_of_flow, type_of_agreement, extending_agency, disbursed_mill_nok
FROM oda_oof_extract
"""

LEDGER_INGEST_SQL = """
SELECT year, agreement_number, agreement_title, agreement_partner, extending_agency, type_of_flow,
  type_of_agreement, type_of_assistance, recipient_country, recipient_region, main_sector,
  adaptation_marker, mitigation_marker, disbursed_nok, disbursed_mill_nok, amounts_extended_1000_nok,
  CAST(registered_at AS TIMESTAMP) AS registered_at
FROM ledger
"""


def _grid(parts: str, label_col: str, labels: tuple[str, ...], total: str | None) -> str:
    """Label x year grid over ``parts(label, year, mnok)``; optional total row."""
    order = " ".join(f"WHEN {_q(x)} THEN {i}" for i, x in enumerate(labels))
    total_sql = ""
    if total:
        terms = " + ".join(
            f"COALESCE((SELECT mnok FROM parts p WHERE p.label = {_q(x)} AND p.year = y.year), 0)" for x in labels
        )
        total_sql = f"UNION ALL SELECT {_q(total)}, y.year, CAST({terms} AS DOUBLE), {len(labels)} FROM years y"
    return f"""
WITH parts AS ({parts}),
labels AS (SELECT DISTINCT label FROM parts),
years AS (SELECT DISTINCT year FROM parts)
SELECT label AS {label_col}, year, mnok FROM (
  SELECT l.label, y.year, p.mnok, CASE l.label {order} END AS rank
  FROM labels l CROSS JOIN years y LEFT JOIN parts p ON p.label = l.label AND p.year = y.year
  {total_sql}
) ORDER BY rank, year
"""


def _labelled(label: str, query: str) -> str:
    return f"SELECT {_q(label)} AS label, year, CAST(mnok AS DOUBLE) AS mnok FROM ({query})"


_FUND_CAP_PART = f"""
SELECT year, mitigation_share_capitalisation_2yr_avg_mnok AS mnok FROM ({FUND_CLIMATE_CAPITALISATION_SQL})
WHERE year >= {M.first_year}
"""

ODA_CLIMATE_SQL = _grid(
    " UNION ALL ".join(
        [
            _labelled(M.label_earmarked_aid, EARMARKED_CLIMATE_AID_SQL),
            _labelled(M.label_fund_capitalisation, _FUND_CAP_PART),
            _labelled(M.label_imputed, IMPUTED_MULTILATERAL_TOTAL_SQL),
        ]
    ),
    "channel",
    _LABELS_AID,
    M.label_total_aid,
)


def _objective_parts(skip_nulls: bool) -> str:
    agg = (lambda e: f"sum({e})") if skip_nulls else _strict
    aid = f"""
SELECT year, {_mnok(agg('net_adaptation_nok'))} AS adaptation, {_mnok(agg('net_mitigation_nok'))} AS mitigation
FROM {_AID_LINES} GROUP BY year
"""
    combine = "sum(mnok)" if skip_nulls else "CASE WHEN count(mnok) = count(*) THEN sum(mnok) END"
    mitigation = f"""
SELECT year, {combine} AS mnok FROM (
  SELECT year, mitigation AS mnok FROM ({aid}) UNION ALL SELECT year, mnok FROM ({_FUND_CAP_PART})
) GROUP BY year
"""
    return " UNION ALL ".join(
        [
            _labelled(M.type_adaptation, f"SELECT year, adaptation AS mnok FROM ({aid})"),
            _labelled(M.type_mitigation, mitigation),
        ]
    )


ODA_CLIMATE_TYPE_2LEVS_SQL = _grid(_objective_parts(False), "climate_aid_type", _TYPES2, None)
ODA_CLIMATE_TYPE_2LEVS_COMPLETE_SQL = _grid(_objective_parts(True), "climate_aid_type", _TYPES2, None)


def _fraction(table_sql: str, labels: tuple[str, ...], drop_label: str | None = None) -> str:
    order = " ".join(f"WHEN {_q(x)} THEN {i}" for i, x in enumerate(labels))
    where = f"WHERE t.climate_aid_type <> {_q(drop_label)}" if drop_label else ""
    return f"""
SELECT t.climate_aid_type, t.year, t.mnok / NULLIF(e.total_earmarked, 0) AS pst_of_earmarked
FROM ({table_sql}) t LEFT JOIN ({EARMARKED_AID_TOTAL_SQL}) e ON t.year = e.year
{where}
ORDER BY CASE t.climate_aid_type {order} END, t.year
"""


ODA_CLIMATE_TYPE_2LEVS_PST_SQL = _fraction(ODA_CLIMATE_TYPE_2LEVS_SQL, _TYPES2)

_THREE_PARTS = f"""
WITH typed AS (
  SELECT climate_aid_type AS label, year, {_mnok(_strict('net_climate_nok'))} AS mnok
  FROM {_AID_LINES} WHERE climate_aid_type <> 'None' GROUP BY climate_aid_type, year
)
SELECT label, year, mnok FROM typed WHERE label <> 'Mitigation'
UNION ALL
SELECT 'Mitigation', year, CASE WHEN count(mnok) = count(*) THEN sum(mnok) END FROM (
  SELECT year, mnok FROM typed WHERE label = 'Mitigation' UNION ALL SELECT year, mnok FROM ({_FUND_CAP_PART})
) GROUP BY year
"""

ODA_CLIMATE_TYPE_3LEVS_SQL = _grid(_THREE_PARTS, "climate_aid_type", _TYPES3, M.label_total_earmarked_aid)
ODA_CLIMATE_TYPE_3LEVS_PST_SQL = _fraction(ODA_CLIMATE_TYPE_3LEVS_SQL, _TYPES3, M.label_total_earmarked_aid)

CLIMATE_FINANCE_SQL = _grid(
    " UNION ALL ".join(
        [
            _labelled(M.label_earmarked_finance, EARMARKED_CLIMATE_FINANCE_SQL),
            _labelled(M.label_fund_investments, FUND_CLIMATE_INVESTMENTS_SQL),
            _labelled(M.label_imputed, IMPUTED_MULTILATERAL_TOTAL_SQL),
        ]
    ),
    "channel",
    _LABELS_FINANCE,
    M.label_total_finance,
)

_FINANCE_TYPE_LINES = f"(SELECT * FROM {_FINANCE_LINES} WHERE {_NOT_WINDOW})"

CLIMATE_FINANCE_TYPE_2LEVS_SQL = _grid(
    f"""
SELECT 'Adaptation' AS label, year, {_mnok(_strict('gross_adaptation_nok'))} AS mnok FROM {_FINANCE_TYPE_LINES} GROUP BY year
UNION ALL
SELECT 'Mitigation', year, {_mnok(_strict('gross_mitigation_nok'))} FROM {_FINANCE_TYPE_LINES} GROUP BY year
""",
    "climate_aid_type",
    _TYPES2,
    None,
)

CLIMATE_FINANCE_TYPE_3LEVS_SQL = _grid(
    f"""
SELECT climate_aid_type AS label, year, {_mnok(_strict('gross_climate_nok'))} AS mnok
FROM {_FINANCE_TYPE_LINES} WHERE climate_aid_type <> 'None' GROUP BY climate_aid_type, year
""",
    "climate_aid_type",
    _TYPES3,
    M.label_total_earmarked_finance,
)

_PUBLISHED = [
    ("oda_climate", ODA_CLIMATE_SQL, "channel", "mnok"),
    ("oda_climate_type_2levs", ODA_CLIMATE_TYPE_2LEVS_SQL, "climate_aid_type", "mnok"),
    ("oda_climate_type_2levs_pst", ODA_CLIMATE_TYPE_2LEVS_PST_SQL, "climate_aid_type", "pst_of_earmarked"),
    ("oda_climate_type_3levs", ODA_CLIMATE_TYPE_3LEVS_SQL, "climate_aid_type", "mnok"),
    ("oda_climate_type_3levs_pst", ODA_CLIMATE_TYPE_3LEVS_PST_SQL, "climate_aid_type", "pst_of_earmarked"),
    ("climate_finance", CLIMATE_FINANCE_SQL, "channel", "mnok"),
    ("climate_finance_type_2levs", CLIMATE_FINANCE_TYPE_2LEVS_SQL, "climate_aid_type", "mnok"),
    ("climate_finance_type_3levs", CLIMATE_FINANCE_TYPE_3LEVS_SQL, "climate_aid_type", "mnok"),
]

CLIMATE_TABLES_LONG_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT {_q(name)} AS table_name, {label} AS row_label, CAST(year AS INTEGER) AS year, "
    f"CAST({value} AS DOUBLE) AS value FROM ({sql}))"
    for name, sql, label, value in _PUBLISHED
)


def _by_channel(table_sql: str, labels: tuple[str, ...]) -> str:
    c = [f"max(CASE WHEN channel = {_q(x)} THEN mnok END)" for x in labels]
    return f"""
SELECT year, round_even({c[0]} + {c[1]}, 0) AS earmarked, round_even({c[2]}, 0) AS multilateral,
  round_even({c[3]}, 0) AS total
FROM ({table_sql}) WHERE year > {M.report_after_year} GROUP BY year ORDER BY year
"""


REPORT_AID_BY_CHANNEL_SQL = _by_channel(ODA_CLIMATE_SQL, (*_LABELS_AID, M.label_total_aid))
REPORT_FINANCE_BY_CHANNEL_SQL = _by_channel(CLIMATE_FINANCE_SQL, (*_LABELS_FINANCE, M.label_total_finance))

REPORT_AID_STACKED_SQL = f"""
SELECT year, type, nok_mill FROM (
  SELECT year, 'earmarked' AS type, earmarked AS nok_mill, 0 AS i FROM ({REPORT_AID_BY_CHANNEL_SQL})
  UNION ALL SELECT year, 'multilateral', multilateral, 1 FROM ({REPORT_AID_BY_CHANNEL_SQL})
) ORDER BY year, i
"""

REPORT_AID_TABLE_SQL = f"""
SELECT measure, year, nok_mill FROM (
  SELECT 'earmarked' AS measure, year, earmarked AS nok_mill, 0 AS i FROM ({REPORT_AID_BY_CHANNEL_SQL})
  UNION ALL SELECT 'multilateral', year, multilateral, 1 FROM ({REPORT_AID_BY_CHANNEL_SQL})
  UNION ALL SELECT 'total', year, total, 2 FROM ({REPORT_AID_BY_CHANNEL_SQL})
) ORDER BY i, year
"""

TOTAL_ODA_BY_YEAR_SQL = f"""
SELECT year, CAST({_strict('CAST(disbursed_mill_nok AS DECIMAL(28,10))')} AS DOUBLE) AS total_oda
FROM oda_oof_extract
WHERE type_of_flow = 'ODA' AND type_of_agreement <> {_q(M.framework_agreement)} AND year > {M.report_after_year}
GROUP BY year ORDER BY year
"""

REPORT_SHARE_OF_ODA_SQL = f"""
SELECT o.year, o.total_oda, c.mnok AS climate_aid,
  round_even(c.mnok / NULLIF(o.total_oda, 0) * 100, 1) AS aid_pst
FROM ({TOTAL_ODA_BY_YEAR_SQL}) o
LEFT JOIN (SELECT year, mnok FROM ({ODA_CLIMATE_SQL}) WHERE channel = {_q(M.label_total_aid)}) c ON o.year = c.year
ORDER BY o.year
"""

_RELABEL = "CASE climate_aid_type WHEN 'Adaptation' THEN 'Tilpasning' WHEN 'Mitigation' THEN 'Utslippsreduksjon' END"

REPORT_OBJECTIVE_AMOUNTS_SQL = f"""
SELECT {_RELABEL} AS climate_aid_type, year, round_even(mnok, 0) AS nok_mill
FROM ({ODA_CLIMATE_TYPE_2LEVS_SQL}) WHERE year > {M.report_after_year}
ORDER BY 1, 2
"""

REPORT_OBJECTIVE_SHARE_OF_CLIMATE_SQL = f"""
SELECT a.climate_aid_type, a.year, a.nok_mill,
  round_even(a.nok_mill / NULLIF(r.earmarked, 0) * 100, 1) AS pst_of_earmarked_climate
FROM ({REPORT_OBJECTIVE_AMOUNTS_SQL}) a LEFT JOIN ({REPORT_AID_BY_CHANNEL_SQL}) r ON a.year = r.year
ORDER BY 1, 2
"""

REPORT_OBJECTIVE_SHARE_OF_EARMARKED_SQL = f"""
SELECT {_RELABEL} AS climate_aid_type, year, round_even(pst_of_earmarked * 100, 1) AS pst
FROM ({ODA_CLIMATE_TYPE_2LEVS_PST_SQL}) WHERE year > {M.report_after_year}
ORDER BY 1, 2
"""


def _comma_text(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = floor({expr}) "
        f"THEN CAST(CAST(floor({expr}) AS BIGINT) AS VARCHAR) "
        f"ELSE replace(printf('%.1f', {expr}), '.', ',') END"
    )


HEADLINE_TOTALS_SQL = f"""
WITH r AS ({REPORT_AID_BY_CHANNEL_SQL}),
latest AS (SELECT * FROM r WHERE year = (SELECT max(year) FROM r)),
s AS ({REPORT_SHARE_OF_ODA_SQL}),
pct AS (SELECT round_even(aid_pst, 0) AS p FROM s WHERE year = (SELECT max(year) FROM s))
SELECT (SELECT max(year) FROM latest) AS year,
  (SELECT max({_comma_text('round_even(total / 1000, 1)')}) FROM latest) AS total_bn,
  (SELECT max({_comma_text('round_even(earmarked / 1000, 1)')}) FROM latest) AS earmarked_bn,
  (SELECT max({_comma_text('round_even(multilateral / 1000, 1)')}) FROM latest) AS multilateral_bn,
  (SELECT max(CAST(CAST(floor(p) AS BIGINT) AS VARCHAR)) FROM pct) AS pct_of_oda
"""

HEADLINE_OBJECTIVES_SQL = f"""
WITH a AS ({REPORT_OBJECTIVE_AMOUNTS_SQL}),
c AS ({REPORT_OBJECTIVE_SHARE_OF_CLIMATE_SQL}),
e AS ({REPORT_OBJECTIVE_SHARE_OF_EARMARKED_SQL}),
la AS (SELECT * FROM a WHERE year = (SELECT max(year) FROM a)),
lc AS (SELECT * FROM c WHERE year = (SELECT max(year) FROM c)),
le AS (SELECT * FROM e WHERE year = (SELECT max(year) FROM e))
SELECT
  (SELECT max(nok_mill) FROM la WHERE climate_aid_type = 'Tilpasning') AS adaptation_mnok,
  (SELECT max(nok_mill) FROM la WHERE climate_aid_type = 'Utslippsreduksjon') AS mitigation_mnok,
  (SELECT max(round_even(pst_of_earmarked_climate, 0)) FROM lc WHERE climate_aid_type = 'Tilpasning')
    AS adaptation_pct_of_climate,
  (SELECT max(round_even(pst_of_earmarked_climate, 0)) FROM lc WHERE climate_aid_type = 'Utslippsreduksjon')
    AS mitigation_pct_of_climate,
  (SELECT max(round_even(pst, 0)) FROM le WHERE climate_aid_type = 'Tilpasning') AS adaptation_pct_of_earmarked,
  (SELECT max(round_even(pst, 0)) FROM le WHERE climate_aid_type = 'Utslippsreduksjon')
    AS mitigation_pct_of_earmarked
"""


def _breakdown(keys: str, lines: str, columns: dict[str, str]) -> str:
    cols = ", ".join(
        (f"CAST({_strict(m)} AS DOUBLE) AS {a}" if m == "mill_nok" else f"{_mnok(_strict(m))} AS {a}")
        for a, m in columns.items()
    )
    return f"SELECT {keys}, year, {cols} FROM {lines} GROUP BY {keys}, year"


_AID_BREAKDOWN = {
    "climate_aid_mnok": "net_climate_nok",
    "adaptation_mnok": "net_adaptation_nok",
    "mitigation_mnok": "net_mitigation_nok",
    "disbursed_mnok": "mill_nok",
}
_FINANCE_BREAKDOWN = {
    "climate_finance_mnok": "gross_climate_nok",
    "adaptation_gross_mnok": "gross_adaptation_nok",
    "mitigation_gross_mnok": "gross_mitigation_nok",
}

CLIMATE_AID_BY_PARTNER_SQL = _breakdown("agreement_partner", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_RECIPIENT_SQL = _breakdown("recipient_country", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_REGION_SQL = _breakdown("recipient_region", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_SECTOR_SQL = _breakdown("main_sector", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_AGENCY_SQL = _breakdown("extending_agency", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_AGREEMENT_SQL = _breakdown("agreement_number", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_AID_BY_ASSISTANCE_TYPE_SQL = _breakdown("type_of_assistance, climate_aid_type", _AID_LINES, _AID_BREAKDOWN)
CLIMATE_FINANCE_BY_RECIPIENT_SQL = _breakdown("recipient_country", _FINANCE_TYPE_LINES, _FINANCE_BREAKDOWN)
CLIMATE_FINANCE_BY_PARTNER_SQL = _breakdown("agreement_partner", _FINANCE_TYPE_LINES, _FINANCE_BREAKDOWN)

def _vintages(where: str, measure: str) -> str:
    return f"""
WITH v AS (
  SELECT year, greatest(year(registered_at), year) AS registered_by,
    sum({measure}) AS s, count(*) - count({measure}) AS nn, count(*) AS n
  FROM ({CLIMATE_LINES_SQL})
  WHERE {where}
  GROUP BY 1, 2
)
SELECT year, CAST(unnest(generate_series(registered_by, coalesce(following - 1, latest))) AS INTEGER) AS registered_by,
  mnok, lines_registered
FROM (
  SELECT year, registered_by, lead(registered_by) OVER w AS following, max(registered_by) OVER () AS latest,
    CASE WHEN sum(nn) OVER u = 0 THEN {_mnok('sum(s) OVER u')} END AS mnok,
    CAST(sum(n) OVER u AS BIGINT) AS lines_registered
  FROM v
  WINDOW w AS (PARTITION BY year ORDER BY registered_by),
    u AS (PARTITION BY year ORDER BY registered_by ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
ORDER BY year, registered_by
"""


CLIMATE_AID_VINTAGES_SQL = _vintages(_AID_WHERE, "net_climate_nok")
CLIMATE_FINANCE_VINTAGES_SQL = _vintages(f"{_FINANCE_WHERE} AND {_NOT_WINDOW}", "gross_climate_nok")


def _with_ledger(sql: str, where: str) -> str:
    """The query over only those ledger lines that ``where`` keeps."""
    return sql.replace("FROM ledger\n", f"FROM (SELECT * FROM ledger WHERE {where})\n")


_REPORTED_RECIPIENTS = (
    "recipient_country IS NULL OR recipient_country NOT IN "
    "(SELECT recipient_country FROM convention_excluded_recipients WHERE trim(recipient_country) <> '')"
)
CLIMATE_FINANCE_CONVENTION_RECIPIENTS_SQL = _with_ledger(CLIMATE_FINANCE_SQL, _REPORTED_RECIPIENTS)

_EARLIER = "year(registered_at) < (SELECT year(max(registered_at)) FROM ledger)"
CLIMATE_TABLES_REVISION_SQL = f"""
SELECT table_name, row_label, year, b.value AS value_before, n.value AS value_now
FROM ({_with_ledger(CLIMATE_TABLES_LONG_SQL, _EARLIER)}) b
FULL JOIN ({CLIMATE_TABLES_LONG_SQL}) n USING (table_name, row_label, year)
"""

_FAILED_CHECKS = {
    "no_scope": "type_of_flow IS NULL OR type_of_agreement IS NULL",
    "no_marker": "adaptation_marker IS NULL OR mitigation_marker IS NULL",
    "unknown_marker": "adaptation_marker NOT IN (0, 1, 2) OR mitigation_marker NOT IN (0, 1, 2)",
    "fund_spelling": " OR ".join(
        f"({c} <> {_q(M.fund_name)} AND lower(trim({c})) = lower({_q(M.fund_name)}))" for c in ("agreement_partner", "extending_agency")
    ),
    "amounts_differ": f"abs(disbursed_mill_nok - {_mnok('disbursed_nok')}) > 0.000001",
}
LEDGER_QUALITY_AUDIT_SQL = f"""
SELECT check_name, year, count(*) AS n_lines, {_mnok('sum(disbursed_nok)')} AS disbursed_mnok
FROM (
  SELECT 'repeated_line' AS check_name, year, disbursed_nok
  FROM (SELECT *, row_number() OVER (PARTITION BY l) AS copy FROM (SELECT *, l FROM ledger l)) WHERE copy > 1
  {" ".join(f"UNION ALL SELECT {_q(name)}, year, disbursed_nok FROM ledger WHERE {test}" for name, test in _FAILED_CHECKS.items())}
)
GROUP BY ALL
"""

CORE_CONTRIBUTIONS_WITHOUT_SHARE_SQL = f"""
WITH known AS (SELECT agreement_partner AS p, year AS y FROM imputed_shares WHERE share IS NOT NULL)
SELECT agreement_partner, year, count(*) AS n_payments, {_mnok('sum(disbursed_nok)')} AS disbursed_mnok,
  CASE WHEN EXISTS (SELECT 1 FROM known WHERE p IS NOT DISTINCT FROM agreement_partner) THEN 'year'
       WHEN EXISTS (SELECT 1 FROM known WHERE lower(trim(p)) = lower(trim(agreement_partner))) THEN 'spelling'
       ELSE 'partner' END AS reason
FROM ({CORE_CONTRIBUTIONS_SQL})
WHERE year >= {M.first_year} AND NOT EXISTS (SELECT 1 FROM known WHERE p IS NOT DISTINCT FROM agreement_partner AND y = year)
GROUP BY agreement_partner, year
"""


def _report_rows(name: str, sql: str, label: str, year: str, values: tuple[str, ...], text: bool = False) -> str:
    return " UNION ALL ".join(
        f"SELECT {_q(name)} AS dataset, CAST({label} AS VARCHAR) AS label, CAST({year} AS INTEGER) AS year, {_q(v)} AS measure, "
        f"CAST({'NULL' if text else v} AS DOUBLE) AS value, CAST({v if text else 'NULL'} AS VARCHAR) AS value_text FROM ({sql})"
        for v in values
    )


_CHANNELS = ("earmarked", "multilateral", "total")
_OBJECTIVES = ("adaptation", "mitigation")
CLIMATE_REPORT_PUBLISH_SQL = " UNION ALL ".join(
    [
        _report_rows("report_aid_by_channel", REPORT_AID_BY_CHANNEL_SQL, "NULL", "year", _CHANNELS),
        _report_rows("report_aid_stacked", REPORT_AID_STACKED_SQL, "type", "year", ("nok_mill",)),
        _report_rows("report_aid_table", REPORT_AID_TABLE_SQL, "measure", "year", ("nok_mill",)),
        _report_rows("total_oda_by_year", TOTAL_ODA_BY_YEAR_SQL, "NULL", "year", ("total_oda",)),
        _report_rows("report_share_of_oda", REPORT_SHARE_OF_ODA_SQL, "NULL", "year", ("total_oda", "climate_aid", "aid_pst")),
        _report_rows("report_objective_amounts", REPORT_OBJECTIVE_AMOUNTS_SQL, "climate_aid_type", "year", ("nok_mill",)),
        _report_rows(
            "report_objective_share_of_climate", REPORT_OBJECTIVE_SHARE_OF_CLIMATE_SQL, "climate_aid_type", "year",
            ("nok_mill", "pst_of_earmarked_climate"),
        ),
        _report_rows("report_objective_share_of_earmarked", REPORT_OBJECTIVE_SHARE_OF_EARMARKED_SQL, "climate_aid_type", "year", ("pst",)),
        _report_rows("report_finance_by_channel", REPORT_FINANCE_BY_CHANNEL_SQL, "NULL", "year", _CHANNELS),
        _report_rows(
            "headline_totals", HEADLINE_TOTALS_SQL, "NULL", "year", ("total_bn", "earmarked_bn", "multilateral_bn", "pct_of_oda"), text=True
        ),
        _report_rows(
            "headline_objectives", HEADLINE_OBJECTIVES_SQL, "NULL", "NULL",
            tuple(f"{o}_{m}" for m in ("mnok", "pct_of_climate", "pct_of_earmarked") for o in _OBJECTIVES),
        ),
    ]
)

IMPUTED_SHARES_CARRIED_FORWARD_SQL = """
SELECT agreement_partner, year, coalesce(carried.share, share) AS share, provisional, coalesce(carried.year, year) AS share_year FROM (
  SELECT s.*, CASE WHEN s.provisional THEN (
    SELECT {'share': f.share, 'year': f.year} FROM imputed_shares f
    WHERE f.agreement_partner = s.agreement_partner AND NOT f.provisional AND f.share IS NOT NULL AND f.year < s.year
    ORDER BY f.year DESC, f.loaded_at DESC, f.share DESC LIMIT 1
  ) END AS carried FROM imputed_shares s
)
"""


def _renewable(sql: str) -> str:
    """The query with renewable energy as the fund's only climate investments."""
    return sql.replace(
        _mnok(_strict("gross_mitigation_nok")),
        _mnok(_strict("CASE WHEN main_sector = 'Energy generation, renewable sources' THEN gross_mitigation_nok ELSE 0 * gross_nok END")),
    )


FUND_RENEWABLE_SHARE_SQL = f"""
SELECT year, total_dim_gross_mnok, mitigation_dim_gross_mnok AS renewable_dim_gross_mnok,
  mitigation_share_2yr_avg AS renewable_share_2yr_avg
FROM ({_renewable(FUND_MITIGATION_SHARE_SQL)}) ORDER BY year
"""


def _written(sql: str) -> str:
    return sql.replace("FROM imputed_shares s\n", f"FROM ({IMPUTED_SHARES_CARRIED_FORWARD_SQL}) s\n")


_WRITTEN_AID_SQL = _written(ODA_CLIMATE_SQL.replace(_FUND_CAP_PART, _renewable(_FUND_CAP_PART)))
_WRITTEN_FINANCE_SQL = _written(
    CLIMATE_FINANCE_CONVENTION_RECIPIENTS_SQL.replace("sum(aid_nok)", "sum(finance_nok)").replace("WHERE aid_nok IS NOT NULL", "WHERE finance_nok IS NOT NULL")
)
WRITTEN_METHOD_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT {_q(name)} AS table_name, channel, year, p.mnok AS published_mnok, w.mnok AS written_mnok "
    f"FROM ({published}) p FULL JOIN ({written}) w USING (channel, year))"
    for name, published, written in (
        ("oda_climate", ODA_CLIMATE_SQL, _WRITTEN_AID_SQL),
        ("climate_finance", CLIMATE_FINANCE_SQL, _WRITTEN_FINANCE_SQL),
    )
)

CLIMATE_AID_TO_FINANCE_BRIDGE_SQL = f"""
WITH aid AS ({ODA_CLIMATE_SQL}), finance AS ({CLIMATE_FINANCE_SQL}),
years AS (SELECT year FROM aid UNION SELECT year FROM finance),
lines AS (SELECT * FROM {_AID_LINES})
SELECT year,
  coalesce((SELECT mnok FROM aid a WHERE a.year = y.year AND channel = {_q(M.label_total_aid)}), 0) AS total_climate_aid,
  coalesce((SELECT {_mnok("sum(gross_climate_nok - net_climate_nok)")} FROM lines l WHERE l.year = y.year), 0) AS gross_basis,
  coalesce((SELECT -{_mnok("sum(gross_climate_nok)")} FROM lines l WHERE l.year = y.year
    AND agreement_number = {_q(M.window_capitalisation_agreement)}), 0) AS window_capitalisation,
  coalesce((SELECT -{_mnok("sum(gross_climate_nok)")} FROM lines l WHERE l.year = y.year AND agreement_number IS NULL), 0) AS unnumbered_lines,
  coalesce((SELECT -mnok FROM aid a WHERE a.year = y.year AND channel = {_q(M.label_fund_capitalisation)}), 0) AS fund_capitalisation,
  coalesce((SELECT mnok FROM finance f WHERE f.year = y.year AND channel = {_q(M.label_fund_investments)}), 0) AS fund_investments,
  coalesce((SELECT mnok FROM finance f WHERE f.year = y.year AND channel = {_q(M.label_total_finance)}), 0) AS total_climate_finance
FROM years y ORDER BY year
"""

CLIMATE_AID_BY_LEVEL_SQL = " UNION ALL ".join(
    f"SELECT {_q(level)} AS level, recipient_region, recipient_country, year, * EXCLUDE (recipient_region, recipient_country, year) "
    f"FROM ({_breakdown(f'{region} AS recipient_region, {country} AS recipient_country', _AID_LINES, _AID_BREAKDOWN).rpartition('GROUP BY')[0]} GROUP BY {keys})"
    for level, region, country, keys in (
        ("country", "recipient_region", "recipient_country", "ALL"),
        ("region", "recipient_region", "CAST(NULL AS VARCHAR)", "ALL"),
        ("total", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)", "ALL"),
    )
)

ODA_EXTRACTS_COMPARED_SQL = """
SELECT year, type_of_flow, type_of_agreement, extending_agency,
  count(*) FILTER (side = 'ledger') AS ledger_lines, count(*) FILTER (side = 'extract') AS extract_lines,
  CAST(sum(amount) FILTER (side = 'ledger') AS DOUBLE) AS ledger_mnok, CAST(sum(amount) FILTER (side = 'extract') AS DOUBLE) AS extract_mnok
FROM (
  SELECT 'ledger' AS side, year, type_of_flow, type_of_agreement, extending_agency, CAST(disbursed_mill_nok AS DECIMAL(28,10)) AS amount FROM ledger
  UNION ALL
  SELECT 'extract', year, type_of_flow, type_of_agreement, extending_agency, CAST(disbursed_mill_nok AS DECIMAL(28,10)) FROM oda_oof_extract
) GROUP BY ALL
"""

_FUND_FINANCE_WHERE = f"{_FINANCE_WHERE} AND type_of_flow = 'OOF' AND type_of_assistance <> {_q(M.administration)}"
CONVENTION_FINANCE_REPORT_SQL = _with_ledger(
    f"""
SELECT 'earmarked' AS part, year, type_of_flow, recipient_country, main_sector, climate_aid_type,
  CAST(NULL AS VARCHAR) AS agreement_partner, {_mnok('sum(gross_climate_nok)')} AS mnok
FROM ({CLIMATE_LINES_SQL})
WHERE (({_AID_WHERE} AND {_NOT_WINDOW}) OR ({_FUND_FINANCE_WHERE})) AND climate_aid_type <> 'None' GROUP BY ALL
UNION ALL
SELECT 'core', year, NULL, NULL, NULL, NULL, agreement_partner, {_mnok('sum(aid_nok)')} FROM ({_IMPUTED_EXACT})
WHERE aid_nok IS NOT NULL AND year >= {M.first_year} GROUP BY ALL
""",
    _REPORTED_RECIPIENTS,
)

_LINE_COLUMNS = "year, agreement_number, agreement_partner, extending_agency, type_of_assistance, recipient_country, recipient_region, main_sector"
_CORE_WHERE = f"{_AID_WHERE} AND type_of_assistance = {_q(M.core_contributions)}"
_CORE_SHARE = "(SELECT sum(share) FROM imputed_shares s WHERE s.agreement_partner IS NOT DISTINCT FROM l.agreement_partner AND s.year = l.year)"
_FUND_SHARE = f"(SELECT mitigation_share_2yr_avg FROM ({FUND_MITIGATION_SHARE_SQL}) f WHERE f.year = l.year)"
CLIMATE_FIGURES_BY_LEDGER_LINE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT {_q(table)} AS table_name, {_q(channel)} AS channel, {_LINE_COLUMNS}, {value} AS mnok FROM ({CLIMATE_LINES_SQL}) l WHERE {where}"
        for table, channel, where, value in (
            ("oda_climate", M.label_earmarked_aid, _AID_WHERE, _mnok("net_climate_nok")),
            ("oda_climate", M.label_fund_capitalisation, f"{_AID_WHERE} AND agreement_partner = {_q(M.fund_name)} AND {_IN_CAP}", f"disbursed_mill_nok * {_FUND_SHARE}"),
            ("oda_climate", M.label_imputed, _CORE_WHERE, _mnok(f"(net_nok * CAST({_CORE_SHARE} AS DECIMAL(12,6)))")),
            ("climate_finance", M.label_earmarked_finance, f"{_AID_WHERE} AND {_NOT_WINDOW}", _mnok("gross_climate_nok")),
            ("climate_finance", M.label_fund_investments, _FUND_FINANCE_WHERE, _mnok("gross_climate_nok")),
            ("climate_finance", M.label_imputed, _CORE_WHERE, _mnok(f"(net_nok * CAST({_CORE_SHARE} AS DECIMAL(12,6)))")),
        )
    )
    + ") WHERE mnok <> 0"
)
