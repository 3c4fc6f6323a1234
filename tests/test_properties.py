"""Properties of the statistics: checks that hold for any ledger, on the given data
and on random small ledgers (made up here, with nulls and repeated lines)."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import climaid.statistics as S
from climaid.plans import fund, scopes
from climaid.plans.lines import climate_lines, summarise_lines
from climaid.schemas import LEDGER


def test_exclusive_types_add_up_to_the_first_two_channels(spark, small_dir):
    oda = {(r.channel, r.year): r.mnok for r in S.oda_climate(spark, small_dir).collect()}
    three = {(r.climate_aid_type, r.year): r.mnok for r in S.oda_climate_type_3levs(spark, small_dir).collect()}
    checked = 0
    for year in {y for _, y in three}:
        cells = [three.get((t, year)) for t in ("Adaptation", "Mitigation", "Cross-cutting")]
        parts = [oda.get(("Earmarked climate aid (ex. Norfund)", year)), oda.get(("Norfund capitalisation (climate share)", year))]
        if None in cells or None in parts:
            continue
        checked += 1
        assert abs(three[("Total earmarked climate aid", year)] - sum(parts)) < 1e-6
    assert checked > 0


def test_pooled_fund_share_is_a_fraction(spark, small_dir):
    shares = [r.mitigation_share_2yr_avg for r in S.fund_mitigation_share(spark, small_dir).collect()]
    assert shares and all(s is None or 0.0 <= s <= 1.0 for s in shares)


WEIGHT = {2: Decimal("1.0"), 1: Decimal("0.4")}

line = st.tuples(
    st.sampled_from([2013, 2014, 2015, 2022]),
    st.sampled_from(["ODA", "OOF", "PSI", None]),
    st.sampled_from(["Standard", "Rammeavtale", None]),
    st.sampled_from(["Norfund", "Ministry", None]),
    st.sampled_from([0, 1, 2, None]),
    st.sampled_from([0, 1, 2, None]),
    st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**7, places=2, allow_nan=False)),
)


def brute_force_yearly(rows):
    """Strict yearly sums of net climate aid in million NOK, line by line in Python."""
    out = {}
    for year, flow, kind, _agency, ma, mm, net in rows:
        if flow != "ODA" or kind is None or kind == "Rammeavtale" or year < 2014:
            continue
        w = max(WEIGHT.get(ma, Decimal(0)), WEIGHT.get(mm, Decimal(0)))
        total, seen = out.get(year, (Decimal(0), False))
        if net is None or seen is None:
            out[year] = (None, None)
        else:
            out[year] = (total + net * w, False)
    return {y: (None if s is None else float(s) / 1e6) for y, (s, _) in out.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_yearly_sums_match_brute_force_on_lines_and_summary(spark, rows):
    rows = rows + rows[:3]  # repeated lines count each time
    data = [
        (y, "AGR", None, "P", agency, flow, kind, "Bilateral", None, None, None, ma, mm, net,
         None if net is None else float(net) / 1e6, Decimal("1.00000"), None)
        for (y, flow, kind, agency, ma, mm, net) in rows
    ]
    ledger = spark.createDataFrame(data, LEDGER)
    lines = climate_lines(ledger)
    expected = brute_force_yearly(rows)
    for source in (lines, summarise_lines(lines)):
        got = {r.year: r.mnok for r in scopes.earmarked_climate_aid(source).collect()}
        assert set(got) == set(expected)
        for year, value in expected.items():
            assert (got[year] is None) == (value is None)
            if value is not None:
                assert abs(got[year] - value) <= 1e-9 * max(1.0, abs(value))


def test_fund_table_is_the_same_from_summary(spark, small_dir):
    from climaid.sources.tables import read_table

    lines = climate_lines(read_table(spark, small_dir, "ledger"))
    cim, cap = read_table(spark, small_dir, "cim_agreements"), read_table(spark, small_dir, "capitalisation_agreements")
    a = sorted(map(tuple, fund.fund_table(lines, cim, cap).collect()))
    b = sorted(map(tuple, fund.fund_table(summarise_lines(lines), cim, cap).collect()))
    assert a == b
