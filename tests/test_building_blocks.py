"""Every building block against its reference SQL (DuckDB) on the smallest data set
and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

import climaid.building_blocks as B
from climaid import building_blocks_sql as Q

from compare import assert_rows_match
from data import data_root, duck_for

PAIRS = {
    "scan_ledger": (B.scan_ledger, Q.SCAN_LEDGER_SQL),
    "scan_key_list": (B.scan_key_list, Q.SCAN_KEY_LIST_SQL),
    "scan_published_table": (B.scan_published_table, Q.SCAN_PUBLISHED_TABLE_SQL),
    "sink_csv": (B.sink_csv, Q.SINK_CSV_SQL),
    "project_columns": (B.project_columns, Q.PROJECT_COLUMNS_SQL),
    "rename_columns": (B.rename_columns, Q.RENAME_COLUMNS_SQL),
    "label_rows": (B.label_rows, Q.LABEL_ROWS_SQL),
    "derive_columns": (B.derive_columns, Q.DERIVE_COLUMNS_SQL),
    "map_numeric_columns": (B.map_numeric_columns, Q.MAP_NUMERIC_COLUMNS_SQL),
    "filter_equals": (B.filter_equals, Q.FILTER_EQUALS_SQL),
    "filter_not_equals": (B.filter_not_equals, Q.FILTER_NOT_EQUALS_SQL),
    "filter_year_range": (B.filter_year_range, Q.FILTER_YEAR_RANGE_SQL),
    "filter_compound": (B.filter_compound, Q.FILTER_COMPOUND_SQL),
    "filter_in_list": (B.filter_in_list, Q.FILTER_IN_LIST_SQL),
    "filter_not_null": (B.filter_not_null, Q.FILTER_NOT_NULL_SQL),
    "left_join_period": (B.left_join_period, Q.LEFT_JOIN_PERIOD_SQL),
    "left_join_composite": (B.left_join_composite, Q.LEFT_JOIN_COMPOSITE_SQL),
    "semi_join_keys": (B.semi_join_keys, Q.SEMI_JOIN_KEYS_SQL),
    "anti_join_from_year": (B.anti_join_from_year, Q.ANTI_JOIN_FROM_YEAR_SQL),
    "sum_by_period": (B.sum_by_period, Q.SUM_BY_PERIOD_SQL),
    "sum_by_category_period": (B.sum_by_category_period, Q.SUM_BY_CATEGORY_PERIOD_SQL),
    "sum_scaled": (B.sum_scaled, Q.SUM_SCALED_SQL),
    "merge_subtotals": (B.merge_subtotals, Q.MERGE_SUBTOTALS_SQL),
    "append_total_row": (B.append_total_row, Q.APPEND_TOTAL_ROW_SQL),
    "sum_across_columns": (B.sum_across_columns, Q.SUM_ACROSS_COLUMNS_SQL),
    "max_period": (B.max_period, Q.MAX_PERIOD_SQL),
    "latest_period_rows": (B.latest_period_rows, Q.LATEST_PERIOD_ROWS_SQL),
    "order_by_levels": (B.order_by_levels, Q.ORDER_BY_LEVELS_SQL),
    "union_by_name": (B.union_by_name, Q.UNION_BY_NAME_SQL),
    "union_missing_columns": (B.union_missing_columns, Q.UNION_MISSING_COLUMNS_SQL),
    "pivot_categories": (B.pivot_categories, Q.PIVOT_CATEGORIES_SQL),
    "pivot_periods": (B.pivot_periods, Q.PIVOT_PERIODS_SQL),
    "unpivot_columns": (B.unpivot_columns, Q.UNPIVOT_COLUMNS_SQL),
    "clamp_gross": (B.clamp_gross, Q.CLAMP_GROSS_SQL),
    "convert_units": (B.convert_units, Q.CONVERT_UNITS_SQL),
    "apply_share": (B.apply_share, Q.APPLY_SHARE_SQL),
    "ratio_and_percent": (B.ratio_and_percent, Q.RATIO_AND_PERCENT_SQL),
    "round_half_even_amounts": (B.round_half_even_amounts, Q.ROUND_HALF_EVEN_AMOUNTS_SQL),
    "recode_labels": (B.recode_labels, Q.RECODE_LABELS_SQL),
    "cast_period": (B.cast_period, Q.CAST_PERIOD_SQL),
    "format_decimal_comma": (B.format_decimal_comma, Q.FORMAT_DECIMAL_COMMA_SQL),
    "marker_weights": (B.marker_weights, Q.MARKER_WEIGHTS_SQL),
    "climate_amount_net": (B.climate_amount_net, Q.CLIMATE_AMOUNT_NET_SQL),
    "objective_amounts_net": (B.objective_amounts_net, Q.OBJECTIVE_AMOUNTS_NET_SQL),
    "climate_amount_gross": (B.climate_amount_gross, Q.CLIMATE_AMOUNT_GROSS_SQL),
    "objective_amounts_gross": (B.objective_amounts_gross, Q.OBJECTIVE_AMOUNTS_GROSS_SQL),
    "classify_climate_type": (B.classify_climate_type, Q.CLASSIFY_CLIMATE_TYPE_SQL),
}

ORDERED = {"pivot_periods", "append_total_row", "format_decimal_comma", "map_numeric_columns", "merge_subtotals", "order_by_levels", "pivot_categories", "sum_across_columns", "sum_by_period", "sum_scaled", "unpivot_columns"}



@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    con = duck_for(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_block_matches_reference_sql(spark, folder, name):
    path, con = folder
    func, sql = PAIRS[name]
    df = func(spark, path)
    actual = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert_rows_match(actual, [tuple(r) for r in result.fetchall()], ordered=name in ORDERED, exact=True)


def test_wide_table_has_a_column_per_year(spark, small_dir):
    wide = B.pivot_periods(spark, small_dir)
    long = B.scan_published_table(spark, small_dir)
    years = sorted({r.year for r in long.collect()})
    assert wide.columns == ["channel", *[str(y) for y in years]]
    assert [r.channel for r in wide.collect()] == [
        "Earmarked climate aid (ex. Norfund)",
        "Norfund capitalisation (climate share)",
        "Imputed multialteral climate share",
        "Total climate aid",
    ]
