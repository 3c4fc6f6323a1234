"""Edge cases of the column expressions and relational operators on small rows built
here, odd rows included."""

from decimal import Decimal

from pyspark.sql import functions as F

from climaid.functions.expressions import decimal_comma_text, round_half_even, snake_case, whole_number_text
from climaid.functions.markers import climate_type, marker_weight
from climaid.operators.membership import drop_listed, keep_listed
from climaid.operators.partials import strict_sum, skipping_sum, sum_partials, to_partials
from climaid.operators.periods import latest_rows, pooled_two_period_ratio
from climaid.operators.tables import label_year_table, strict_union_sum


def test_snake_case():
    assert snake_case("Disbursed (mill NOK)") == "disbursed_mill_nok"
    assert snake_case("Type of Flow") == "type_of_flow"
    assert snake_case("disbursed_mill_nok") == "disbursed_mill_nok"
    assert snake_case("  Year ") == "year"
    assert snake_case("Beløp (NOK)") == "beløp_nok"
    assert snake_case("År") == "år"


def test_marker_weights_and_types(spark):
    rows = [(2, 0), (1, 2), (0, 1), (None, None), (3, 2), (1, 1)]
    df = spark.createDataFrame(rows, "a int, m int")
    wa, wm = marker_weight(F.col("a")), marker_weight(F.col("m"))
    got = df.select(wa.alias("wa"), wm.alias("wm"), climate_type(wa, wm).alias("t")).collect()
    assert [(r.wa, r.wm, r.t) for r in got] == [
        (Decimal("1.0"), Decimal("0.0"), "Adaptation"),
        (Decimal("0.4"), Decimal("1.0"), "Cross-cutting"),
        (Decimal("0.0"), Decimal("0.4"), "Mitigation"),
        (Decimal("0.0"), Decimal("0.0"), "None"),
        (Decimal("0.0"), Decimal("1.0"), "Mitigation"),
        (Decimal("0.4"), Decimal("0.4"), "Cross-cutting"),
    ]


def test_rounding_and_text(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.04,), (6.3,), (7.0,), (-0.4,), (55.5,), (None,)], "x double")
    got = df.select(
        round_half_even(F.col("x"), 0).alias("whole"),
        decimal_comma_text(round_half_even(F.col("x"), 1)).alias("t"),
        whole_number_text(round_half_even(F.col("x"), 0)).alias("w"),
    ).collect()
    assert [r.whole for r in got] == [0.0, 2.0, 2.0, -0.0, 6.0, 7.0, -0.0, 56.0, None]
    assert [r.t for r in got] == ["0,5", "1,5", "2,5", "0", "6,3", "7", "-0,4", "55,5", None]
    assert [r.w for r in got] == ["0", "2", "2", "0", "6", "7", "0", "56", None]


def test_strict_and_skipping_sums_roll_up(spark):
    rows = [("a", 1, Decimal("1.5")), ("a", 1, None), ("a", 2, Decimal("2.0")), ("b", 1, None), ("b", 2, Decimal("4.0"))]
    df = to_partials(spark.createDataFrame(rows, "k string, g int, net_x decimal(10,2)"), {"net": "net_x"})
    once = sum_partials(df, ["k"], ["net_x"]).select("k", strict_sum("net_x").alias("s"), skipping_sum("net_x").alias("n"))
    staged = sum_partials(sum_partials(df, ["k", "g"], ["net_x"]), ["k"], ["net_x"]).select(
        "k", strict_sum("net_x").alias("s"), skipping_sum("net_x").alias("n")
    )
    expected = {("a", None, Decimal("3.50")), ("b", None, Decimal("4.00"))}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in staged.collect()} == expected


def test_pooled_ratio(spark):
    rows = [(2014, 10.0, 100.0), (2016, 30.0, 100.0), (2017, None, 50.0), (2018, 0.0, 0.0), (2019, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "year int, m double, t double")
    got = {r.year: r.s for r in df.select("year", pooled_two_period_ratio("m", "t").alias("s")).collect()}
    # 2016 pools with 2014 (previous row across the gap); a null term or zero denominator gives null.
    assert got == {2014: 0.0, 2016: 0.2, 2017: None, 2018: None, 2019: None}
    one = spark.createDataFrame([(2020, 1.0, 2.0)], "year int, m double, t double")
    assert [r.s for r in one.select(pooled_two_period_ratio("m", "t").alias("s")).collect()] == [0.0]
    none = spark.createDataFrame([], "year int, m double, t double")
    assert none.select(pooled_two_period_ratio("m", "t")).collect() == []


def test_key_list_membership_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([("X", 2021), ("X ", 2022), (None, 2022), ("Y", 2023), ("X", 2023)], "k string, year int")
    keys = spark.createDataFrame([("X",), ("X",), (None,)], "agreement_number string")
    kept = {tuple(r) for r in keep_listed(df, "k", keys).collect()}
    assert kept == {("X", 2021), (None, 2022), ("X", 2023)}
    dropped = drop_listed(df, "k", keys, only_where=F.col("year") >= 2022)
    assert {tuple(r) for r in dropped.collect()} == {("X", 2021), ("X ", 2022), ("Y", 2023)}
    no_null = spark.createDataFrame([("X",)], "agreement_number string")
    assert {tuple(r) for r in keep_listed(df, "k", no_null).collect()} == {("X", 2021), ("X", 2023)}


def test_label_year_table_grid(spark):
    parts = spark.createDataFrame(
        [("A", 2014, 1.0), ("A", 2016, None), ("C", 2015, 2.0)], "label string, year int, mnok double"
    )
    got = [tuple(r) for r in label_year_table(parts, "label", "mnok", ["A", "B", "C"], "Total").collect()]
    assert got == [
        ("A", 2014, 1.0), ("A", 2015, None), ("A", 2016, None),
        ("C", 2014, None), ("C", 2015, 2.0), ("C", 2016, None),
        ("Total", 2014, 1.0), ("Total", 2015, 2.0), ("Total", 2016, 0.0),
    ]
    empty = spark.createDataFrame([], "label string, year int, mnok double")
    assert label_year_table(empty, "label", "mnok", ["A"], "Total").collect() == []


def test_strict_union_sum(spark):
    a = spark.createDataFrame([(2020, 1.0), (2021, None), (2022, 3.0)], "year int, mnok double")
    b = spark.createDataFrame([(2020, 2.0), (2021, 5.0), (2023, None)], "year int, mnok double")
    strict = {r.year: r.mnok for r in strict_union_sum(a, b).collect()}
    assert strict == {2020: 3.0, 2021: None, 2022: 3.0, 2023: None}
    skip = {r.year: r.mnok for r in strict_union_sum(a, b, skip_nulls=True).collect()}
    assert skip == {2020: 3.0, 2021: 5.0, 2022: 3.0, 2023: None}


def test_latest_rows(spark):
    df = spark.createDataFrame([("a", 2020), ("a", 2022), ("b", 2022), ("b", 2021), ("c", 2019)], "k string, year int")
    assert sorted(tuple(r) for r in latest_rows(df).collect()) == [("a", 2022), ("b", 2022)]
    per_key = sorted(tuple(r) for r in latest_rows(df, ["k"]).collect())
    assert per_key == [("a", 2022), ("b", 2022), ("c", 2019)]
