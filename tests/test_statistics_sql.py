"""Every statistic against its reference SQL (DuckDB) on the smallest data set and on
the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

import climaid.statistics as S
from climaid.plans import sql as Q

from data import data_root, duck_for
from compare import assert_rows_match

PAIRS = {
    "fund_renewable_share": (S.fund_renewable_share, Q.FUND_RENEWABLE_SHARE_SQL),
    "imputed_shares_carried_forward": (S.imputed_shares_carried_forward, Q.IMPUTED_SHARES_CARRIED_FORWARD_SQL),
    "written_method_comparison": (S.written_method_comparison, Q.WRITTEN_METHOD_COMPARISON_SQL),
    "climate_aid_to_finance_bridge": (S.climate_aid_to_finance_bridge, Q.CLIMATE_AID_TO_FINANCE_BRIDGE_SQL),
    "climate_aid_by_level": (S.climate_aid_by_level, Q.CLIMATE_AID_BY_LEVEL_SQL),
    "oda_extracts_compared": (S.oda_extracts_compared, Q.ODA_EXTRACTS_COMPARED_SQL),
    "convention_finance_report": (S.convention_finance_report, Q.CONVENTION_FINANCE_REPORT_SQL),
    "climate_figures_by_ledger_line": (S.climate_figures_by_ledger_line, Q.CLIMATE_FIGURES_BY_LEDGER_LINE_SQL),
    "climate_finance_convention_recipients": (S.climate_finance_convention_recipients, Q.CLIMATE_FINANCE_CONVENTION_RECIPIENTS_SQL),
    "climate_tables_revision": (S.climate_tables_revision, Q.CLIMATE_TABLES_REVISION_SQL),
    "ledger_quality_audit": (S.ledger_quality_audit, Q.LEDGER_QUALITY_AUDIT_SQL),
    "core_contributions_without_share": (S.core_contributions_without_share, Q.CORE_CONTRIBUTIONS_WITHOUT_SHARE_SQL),
    "climate_report_publish": (S.climate_report_publish, Q.CLIMATE_REPORT_PUBLISH_SQL),
    "ledger_climate_columns": (S.ledger_climate_columns_of, Q.LEDGER_CLIMATE_COLUMNS_SQL),
    "aid_scope": (S.aid_scope, Q.AID_SCOPE_SQL),
    "finance_scope": (S.finance_scope, Q.FINANCE_SCOPE_SQL),
    "core_contributions": (S.core_contributions, Q.CORE_CONTRIBUTIONS_SQL),
    "imputed_multilateral": (S.imputed_multilateral, Q.IMPUTED_MULTILATERAL_SQL),
    "imputed_multilateral_total": (S.imputed_multilateral_total, Q.IMPUTED_MULTILATERAL_TOTAL_SQL),
    "climate_finance_gross_imputed": (S.climate_finance_gross_imputed, Q.CLIMATE_FINANCE_GROSS_IMPUTED_SQL),
    "imputed_share_key_repeats": (S.imputed_share_key_repeats, Q.IMPUTED_SHARE_KEY_REPEATS_SQL),
    "earmarked_climate_aid": (S.earmarked_climate_aid, Q.EARMARKED_CLIMATE_AID_SQL),
    "earmarked_aid_total": (S.earmarked_aid_total, Q.EARMARKED_AID_TOTAL_SQL),
    "earmarked_climate_finance": (S.earmarked_climate_finance, Q.EARMARKED_CLIMATE_FINANCE_SQL),
    "fund_climate_investments": (S.fund_climate_investments, Q.FUND_CLIMATE_INVESTMENTS_SQL),
    "fund_portfolio": (S.fund_portfolio, Q.FUND_PORTFOLIO_SQL),
    "fund_mitigation_share": (S.fund_mitigation_share, Q.FUND_MITIGATION_SHARE_SQL),
    "fund_capitalisation": (S.fund_capitalisation, Q.FUND_CAPITALISATION_SQL),
    "fund_climate_capitalisation": (S.fund_climate_capitalisation, Q.FUND_CLIMATE_CAPITALISATION_SQL),
    "fund_cim_investments": (S.fund_cim_investments, Q.FUND_CIM_INVESTMENTS_SQL),
    "fund_key_lists": (S.fund_key_lists, Q.FUND_KEY_LISTS_SQL),
    "fund_list_keys_unmatched": (S.fund_list_keys_unmatched, Q.FUND_LIST_KEYS_UNMATCHED_SQL),
    "ledger_ingest": (S.ledger_ingest, Q.LEDGER_INGEST_SQL),
    "extract_normalize_headers": (S.extract_normalize_headers, Q.EXTRACT_NORMALIZE_HEADERS_SQL),
    "cim_list_parse": (S.cim_list_parse, Q.CIM_LIST_PARSE_SQL),
    "oda_climate": (S.oda_climate, Q.ODA_CLIMATE_SQL),
    "oda_climate_type_2levs": (S.oda_climate_type_2levs, Q.ODA_CLIMATE_TYPE_2LEVS_SQL),
    "oda_climate_type_2levs_complete": (S.oda_climate_type_2levs_complete, Q.ODA_CLIMATE_TYPE_2LEVS_COMPLETE_SQL),
    "oda_climate_type_2levs_pst": (S.oda_climate_type_2levs_pst, Q.ODA_CLIMATE_TYPE_2LEVS_PST_SQL),
    "oda_climate_type_3levs": (S.oda_climate_type_3levs, Q.ODA_CLIMATE_TYPE_3LEVS_SQL),
    "oda_climate_type_3levs_pst": (S.oda_climate_type_3levs_pst, Q.ODA_CLIMATE_TYPE_3LEVS_PST_SQL),
    "climate_finance": (S.climate_finance, Q.CLIMATE_FINANCE_SQL),
    "climate_finance_type_2levs": (S.climate_finance_type_2levs, Q.CLIMATE_FINANCE_TYPE_2LEVS_SQL),
    "climate_finance_type_3levs": (S.climate_finance_type_3levs, Q.CLIMATE_FINANCE_TYPE_3LEVS_SQL),
    "climate_tables_publish": (S.climate_tables_publish, Q.CLIMATE_TABLES_LONG_SQL),
    "climate_aid_by_partner": (S.climate_aid_by_partner, Q.CLIMATE_AID_BY_PARTNER_SQL),
    "climate_aid_by_recipient": (S.climate_aid_by_recipient, Q.CLIMATE_AID_BY_RECIPIENT_SQL),
    "climate_aid_by_region": (S.climate_aid_by_region, Q.CLIMATE_AID_BY_REGION_SQL),
    "climate_aid_by_sector": (S.climate_aid_by_sector, Q.CLIMATE_AID_BY_SECTOR_SQL),
    "climate_aid_by_agency": (S.climate_aid_by_agency, Q.CLIMATE_AID_BY_AGENCY_SQL),
    "climate_aid_by_agreement": (S.climate_aid_by_agreement, Q.CLIMATE_AID_BY_AGREEMENT_SQL),
    "climate_aid_by_assistance_type": (S.climate_aid_by_assistance_type, Q.CLIMATE_AID_BY_ASSISTANCE_TYPE_SQL),
    "climate_finance_by_recipient": (S.climate_finance_by_recipient, Q.CLIMATE_FINANCE_BY_RECIPIENT_SQL),
    "climate_finance_by_partner": (S.climate_finance_by_partner, Q.CLIMATE_FINANCE_BY_PARTNER_SQL),
    "report_aid_by_channel": (S.report_aid_by_channel, Q.REPORT_AID_BY_CHANNEL_SQL),
    "report_aid_stacked": (S.report_aid_stacked, Q.REPORT_AID_STACKED_SQL),
    "report_aid_table": (S.report_aid_table, Q.REPORT_AID_TABLE_SQL),
    "total_oda_by_year": (S.total_oda_by_year, Q.TOTAL_ODA_BY_YEAR_SQL),
    "report_share_of_oda": (S.report_share_of_oda, Q.REPORT_SHARE_OF_ODA_SQL),
    "report_objective_amounts": (S.report_objective_amounts, Q.REPORT_OBJECTIVE_AMOUNTS_SQL),
    "report_objective_share_of_climate": (S.report_objective_share_of_climate, Q.REPORT_OBJECTIVE_SHARE_OF_CLIMATE_SQL),
    "report_objective_share_of_earmarked": (
        S.report_objective_share_of_earmarked,
        Q.REPORT_OBJECTIVE_SHARE_OF_EARMARKED_SQL,
    ),
    "report_finance_by_channel": (S.report_finance_by_channel, Q.REPORT_FINANCE_BY_CHANNEL_SQL),
    "headline_totals": (S.headline_totals, Q.HEADLINE_TOTALS_SQL),
    "headline_objectives": (S.headline_objectives, Q.HEADLINE_OBJECTIVES_SQL),
    "climate_aid_vintages": (S.climate_aid_vintages, Q.CLIMATE_AID_VINTAGES_SQL),
    "climate_finance_vintages": (S.climate_finance_vintages, Q.CLIMATE_FINANCE_VINTAGES_SQL),
    "earmarked_climate_aid_stream": (S.earmarked_climate_aid_stream, Q.EARMARKED_CLIMATE_AID_SQL),
}

# Published tables whose row order is part of the result.
ORDERED = {
    "oda_climate",
    "oda_climate_type_2levs",
    "oda_climate_type_2levs_complete",
    "oda_climate_type_2levs_pst",
    "oda_climate_type_3levs",
    "oda_climate_type_3levs_pst",
    "climate_finance",
    "climate_finance_convention_recipients",
    "climate_finance_type_2levs",
    "climate_finance_type_3levs",
    "climate_tables_publish",
    "report_aid_table",
    "climate_aid_vintages",
    "climate_finance_vintages",
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    con = duck_for(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    func, sql = PAIRS[name]
    df = func(spark, path)
    actual = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    expected = [tuple(r) for r in result.fetchall()]
    expected_cols = [d[0] for d in result.description]
    assert df.columns == expected_cols
    assert_rows_match(actual, expected, ordered=name in ORDERED, exact=True)
