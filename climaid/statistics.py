"""Every statistic as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet (``ledger.parquet``,
``oda_oof_extract.parquet``, ``imputed_shares.parquet``, ``cim_agreements.parquet``,
``capitalisation_agreements.parquet``).  Each function returns a lazy DataFrame; the
yearly tables first store one aggregated pass over the ledger (see
``climaid.plans.lines.summarise_lines``) so that a table reads the ledger once.
Jobs that store tables write under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD
from climaid.operators.membership import join_lookup
from climaid.operators.tables import sort_bounded
from climaid.plans import audit, comparisons
from climaid.plans import fund as fund_plans
from climaid.plans import imputed as imputed_plans
from climaid.plans import report
from climaid.plans import scopes
from climaid.plans import tables as table_plans
from climaid.plans import breakdowns
from climaid.plans.breakdowns import climate_aid_by, climate_finance_by
from climaid.plans import vintages as vintage_plans
from climaid.streaming.yearly import start_yearly_climate_aid
from climaid.plans.jobs import (
    RunLayout,
    build_tables,
    long_tables,
    publish_climate_tables,
    run_fund_and_imputed_jobs,
    store_summary,
)
from climaid.plans.report_job import publish_report
from climaid.plans.lines import climate_lines, ledger_climate_columns, summarise_lines
from climaid.sources.ledger import ingest_ledger, normalise_headers
from climaid.sources.lists import fund_key_lists as key_lists_of, parse_cim_list
from climaid.sources.tables import read_table, table_path
from climaid.sources.workspace import materialise, work_folder

M = DEFAULT_METHOD


def _by_year(df: DataFrame) -> DataFrame:
    return sort_bounded(df, "year")


def _by(*cols):
    return lambda df: sort_bounded(df, *cols)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_lines(read_table(spark, data_dir, "ledger"), M)


def _cim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cim_agreements")


def _cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capitalisation_agreements")


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "imputed_shares").select("agreement_partner", "year", "share")


def run_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder for a job's stored tables, one per input folder and job."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, job, key)


# --- line level ------------------------------------------------------------------


def ledger_climate_columns_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with its climate columns."""
    return ledger_climate_columns(_lines(spark, data_dir))


def aid_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines counted as climate aid, with climate columns."""
    return ledger_climate_columns(scopes.aid_scope(_lines(spark, data_dir), M))


def finance_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines counted as climate finance, with climate columns."""
    return ledger_climate_columns(scopes.finance_scope(_lines(spark, data_dir), M))


def core_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core contributions to multilaterals, net and clamped gross, every year."""
    return imputed_plans.core_contributions(_lines(spark, data_dir), M)


def imputed_multilateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate share of each core contribution from its partner's yearly share."""
    return imputed_plans.imputed_multilateral(_shares(spark, data_dir), _lines(spark, data_dir), M)


# --- yearly sums -----------------------------------------------------------------


def earmarked_climate_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net climate aid over all aid-scope lines."""
    return scopes.earmarked_climate_aid(_lines(spark, data_dir), M).transform(_by_year)


def earmarked_aid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly total earmarked aid."""
    return scopes.earmarked_aid_total(_lines(spark, data_dir), M).transform(_by_year)


def earmarked_climate_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross climate finance over aid-scope lines without the window capitalisation."""
    return scopes.earmarked_climate_finance(_lines(spark, data_dir), M).transform(_by_year)


def fund_climate_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross climate-weighted investments of the fund."""
    return scopes.fund_climate_investments(_lines(spark, data_dir), M).transform(_by_year)


def imputed_multilateral_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly imputed multilateral climate aid from the first year."""
    return imputed_plans.imputed_multilateral_total(_shares(spark, data_dir), _lines(spark, data_dir), M).transform(_by_year)


def climate_finance_gross_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly imputed multilateral climate finance on gross amounts."""
    return imputed_plans.imputed_multilateral_total(
        _shares(spark, data_dir), _lines(spark, data_dir), M, basis="gross"
    ).transform(_by_year)


def imputed_share_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner-years listed more than once in the share table."""
    return imputed_plans.imputed_share_key_repeats(_shares(spark, data_dir))


# --- fund ------------------------------------------------------------------------


def fund_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross investments of the fund's ordinary portfolio and their mitigation part."""
    return fund_plans.fund_portfolio(_lines(spark, data_dir), _cim(spark, data_dir), M).transform(_by_year)


def fund_mitigation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-period pooled mitigation share of the fund's ordinary portfolio."""
    portfolio = fund_plans.fund_portfolio(_lines(spark, data_dir), _cim(spark, data_dir), M)
    return fund_plans.fund_mitigation_share(portfolio).transform(_by_year)


def fund_capitalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly capital paid into the fund under its listed capitalisation agreements."""
    return fund_plans.fund_capitalisation(_lines(spark, data_dir), _cap(spark, data_dir), M).transform(_by_year)


def fund_climate_capitalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate share of the fund's capitalisation per year."""
    lines = _lines(spark, data_dir)
    return fund_plans.fund_table(lines, _cim(spark, data_dir), _cap(spark, data_dir), M).transform(_by_year)


def fund_cim_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross investments of the fund's climate window from its cut-over year."""
    return fund_plans.fund_cim_investments(_lines(spark, data_dir), _cim(spark, data_dir), M).transform(_by_year)


def fund_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agreement numbers of the fund's two lists."""
    return key_lists_of(_cim(spark, data_dir), _cap(spark, data_dir))


def fund_list_keys_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries that match no ledger line exactly (null entries included).

    Ledger agreement numbers are reduced to distinct values first (combined map-side),
    then matched against the small list, so the list is never joined to raw lines.
    """
    keys = key_lists_of(_cim(spark, data_dir), _cap(spark, data_dir))
    ledger_numbers = read_table(spark, data_dir, "ledger").select(F.col("agreement_number").alias("_n")).distinct()
    listed_numbers = keys.select(F.col("agreement_number").alias("_k"))
    matched = join_lookup(ledger_numbers, listed_numbers, F.col("_n") == F.col("_k"), "left_semi")
    return keys.join(matched, keys["agreement_number"] == matched["_n"], "left_anti")


# --- inputs ----------------------------------------------------------------------


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger delivery under the explicit schema and store it typed."""
    target = f"{run_folder(spark, data_dir, 'ledger_ingest')}/ledger"
    return ingest_ledger(spark, table_path(data_dir, "ledger"), target)


def extract_normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second ledger extract with unique snake-case column names."""
    return normalise_headers(read_table(spark, data_dir, "oda_oof_extract"))


def cim_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate-window list with its decimal-comma amounts parsed."""
    return parse_cim_list(_cim(spark, data_dir))


# --- published tables ------------------------------------------------------------


@dataclass(frozen=True)
class TableInputs:
    lines: DataFrame
    fund: DataFrame
    imputed_total: DataFrame


def table_inputs(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> TableInputs:
    """The summary of the ledger (stored once), the yearly fund table and the yearly
    imputed multilateral total, all computed from the summary.  ``ledger`` replaces the
    folder's own, to count only some of its lines."""
    lines = climate_lines(ledger, M) if ledger is not None else _lines(spark, data_dir)
    return inputs_from_summary(spark, data_dir, materialise(summarise_lines(lines, M), "ledger-summary"))


def inputs_from_summary(spark: SparkSession, data_dir: str, summary: DataFrame) -> TableInputs:
    fund = fund_plans.fund_table(summary, _cim(spark, data_dir), _cap(spark, data_dir), M)
    imputed_total = imputed_plans.imputed_multilateral_total(_shares(spark, data_dir), summary, M)
    return TableInputs(summary, fund, imputed_total)


def oda_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid per year in three channels with a total row."""
    t = table_inputs(spark, data_dir)
    return table_plans.oda_climate(t.lines, t.fund, t.imputed_total, M)


def oda_climate_type_2levs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per year by objective."""
    t = table_inputs(spark, data_dir)
    return table_plans.oda_climate_type_2levs(t.lines, t.fund, M)


def oda_climate_type_2levs_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective amounts with sums that skip nulls."""
    t = table_inputs(spark, data_dir)
    return table_plans.oda_climate_type_2levs(t.lines, t.fund, M, skip_nulls=True)


def oda_climate_type_2levs_pst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective amounts as fractions of total earmarked aid."""
    t = table_inputs(spark, data_dir)
    two = table_plans.oda_climate_type_2levs(t.lines, t.fund, M)
    return table_plans.oda_climate_type_2levs_pst(two, scopes.earmarked_aid_total(t.lines, M), M)


def oda_climate_type_3levs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per year by exclusive type with an earmarked total."""
    t = table_inputs(spark, data_dir)
    return table_plans.oda_climate_type_3levs(t.lines, t.fund, M)


def oda_climate_type_3levs_pst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive climate types as fractions of total earmarked aid."""
    t = table_inputs(spark, data_dir)
    three = table_plans.oda_climate_type_3levs(t.lines, t.fund, M)
    return table_plans.oda_climate_type_3levs_pst(three, scopes.earmarked_aid_total(t.lines, M), M)


def climate_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate finance per year in three channels with a total row."""
    t = table_inputs(spark, data_dir)
    return table_plans.climate_finance(t.lines, t.imputed_total, M)


def climate_finance_type_2levs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate finance per year by objective."""
    t = table_inputs(spark, data_dir)
    return table_plans.climate_finance_type_2levs(t.lines, M)


def climate_finance_type_3levs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate finance per year by exclusive type with an earmarked total."""
    t = table_inputs(spark, data_dir)
    return table_plans.climate_finance_type_3levs(t.lines, M)


def climate_finance_convention_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate finance in three channels without the recipient countries that reporting under
    the climate convention leaves out.  Lines without a recipient country stay."""
    t = table_inputs(spark, data_dir, _convention_ledger(spark, data_dir))
    return table_plans.climate_finance(t.lines, t.imputed_total, M)


def _convention_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without the recipients that reporting under the climate convention leaves out."""
    excluded = comparisons.excluded_countries(read_table(spark, data_dir, "convention_excluded_recipients"))
    ledger = read_table(spark, data_dir, "ledger")
    return join_lookup(ledger, excluded, F.col("recipient_country") == F.col("_excluded"), "left_anti")


def convention_finance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report to the climate convention: earmarked finance by recipient, sector and type, and core support."""
    lines = climate_lines(_convention_ledger(spark, data_dir), M)
    return breakdowns.convention_finance_report(lines, _shares(spark, data_dir), run_folder(spark, data_dir, "convention_report"), M)


def written_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published climate aid and climate finance beside the figures that the written method describes."""
    return comparisons.written_method_comparison(
        _lines(spark, data_dir), _cim(spark, data_dir), _cap(spark, data_dir), read_table(spark, data_dir, "imputed_shares"),
        read_table(spark, data_dir, "convention_excluded_recipients"), M,
    )


def climate_aid_to_finance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How total climate aid becomes total climate finance, one amount per difference in method."""
    return comparisons.aid_to_finance_bridge(
        _lines(spark, data_dir), _cim(spark, data_dir), _cap(spark, data_dir), _shares(spark, data_dir), M
    ).transform(_by_year)


def oda_extracts_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amounts of the two ledger extracts, by the categories that both carry."""
    return comparisons.extracts_compared(read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "oda_oof_extract"))


def climate_tables_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the eight tables before and after the latest calendar year's
    registrations.  Both versions come from one summary, which keeps the late lines apart."""
    ledger = read_table(spark, data_dir, "ledger")
    lines = _lines(spark, data_dir).withColumn("registered_before", vintage_plans.before_latest_registrations(ledger))
    summary = materialise(summarise_lines(lines, M, ("registered_before",)), "ledger-summary")

    def version(rows: DataFrame, value: str) -> DataFrame:
        t = inputs_from_summary(spark, data_dir, rows.drop("registered_before"))
        table = long_tables(build_tables(t.lines, t.fund, t.imputed_total, M), M)
        return materialise(table.select("table_name", "row_label", "year", F.col("value").alias(value)), value)

    before = version(summary.where("registered_before"), "value_before")
    return before.join(version(summary, "value_now"), ["table_name", "row_label", "year"], "full")


def climate_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: store the fund and imputed tables, then publish the eight tables
    (wide, one column per year) and return them long."""
    layout = RunLayout(run_folder(spark, data_dir, "climate_tables_publish"))
    ledger = read_table(spark, data_dir, "ledger")
    summary = store_summary(ledger, M)
    run_fund_and_imputed_jobs(
        spark, ledger, summary, _cim(spark, data_dir), _cap(spark, data_dir), _shares(spark, data_dir), layout, M
    )
    return publish_climate_tables(spark, ledger, layout.fund, layout.imputed, layout.published, M, summary=summary)


def climate_report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight tables, then write the report's eleven datasets from them and the
    second extract, and return these in long form."""
    climate_tables_publish(spark, data_dir)
    published = RunLayout(run_folder(spark, data_dir, "climate_tables_publish")).published
    extract = read_table(spark, data_dir, "oda_oof_extract")
    return publish_report(spark, published, extract, run_folder(spark, data_dir, "climate_report"), M)


def ledger_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines that the statistics would drop, leave unweighted or count twice, per check and year."""
    return audit.ledger_quality_audit(read_table(spark, data_dir, "ledger"), M)


def core_contributions_without_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core contributions that add nothing to climate aid because no share matches them, and why."""
    return audit.contributions_without_share(_shares(spark, data_dir), _lines(spark, data_dir), M)


# --- breakdowns ------------------------------------------------------------------


def climate_aid_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per receiving partner and year."""
    return climate_aid_by(_lines(spark, data_dir), ["agreement_partner"], M)


def climate_aid_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per recipient country and year."""
    return climate_aid_by(_lines(spark, data_dir), ["recipient_country"], M)


def climate_aid_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per recipient region and year."""
    return climate_aid_by(_lines(spark, data_dir), ["recipient_region"], M)


def climate_aid_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per sector and year."""
    return climate_aid_by(_lines(spark, data_dir), ["main_sector"], M)


def climate_aid_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per paying agency and year."""
    return climate_aid_by(_lines(spark, data_dir), ["extending_agency"], M)


def climate_aid_by_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per agreement and year."""
    return climate_aid_by(_lines(spark, data_dir), ["agreement_number"], M)


def climate_aid_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per year by recipient country and region, with subtotals and the total."""
    return breakdowns.climate_aid_by_level(_lines(spark, data_dir), M)


def climate_figures_by_ledger_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every ledger line adds to each channel of published climate aid and climate finance."""
    return breakdowns.figures_by_line(_lines(spark, data_dir), _cim(spark, data_dir), _cap(spark, data_dir), _shares(spark, data_dir), M)


def climate_aid_by_assistance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per assistance type, exclusive climate type and year."""
    return climate_aid_by(_lines(spark, data_dir), ["type_of_assistance", "climate_aid_type"], M)


def climate_finance_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate finance per recipient country and year."""
    return climate_finance_by(_lines(spark, data_dir), ["recipient_country"], M)


def climate_finance_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate finance per partner and year."""
    return climate_finance_by(_lines(spark, data_dir), ["agreement_partner"], M)


def imputed_shares_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilateral climate shares, provisional years filled from the partner's latest final share."""
    return imputed_plans.shares_carried_forward(read_table(spark, data_dir, "imputed_shares"))


def fund_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund's pooled two-period share of renewable-energy investments."""
    return fund_plans.fund_renewable_share(_lines(spark, data_dir), _cim(spark, data_dir), M).transform(_by_year)


# --- registration vintages and incremental totals --------------------------------


def climate_aid_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid per statistics year as known by the end of each registration year."""
    lines = climate_lines(read_table(spark, data_dir, "ledger"), M)
    return vintage_plans.climate_aid_vintages(lines, M).transform(_by("year", "registered_by"))


def climate_finance_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate finance per statistics year as known by the end of each registration year."""
    lines = climate_lines(read_table(spark, data_dir, "ledger"), M)
    return vintage_plans.climate_finance_vintages(lines, M).transform(_by("year", "registered_by"))


def earmarked_climate_aid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net climate aid maintained by a streaming query over the ledger files
    (read once, until no file is left), returned from its snapshot table.  The ledger may be one file
    or a folder of files: a pattern as its path stands for either."""
    folder = run_folder(spark, data_dir, "earmarked_climate_aid_stream")
    query = start_yearly_climate_aid(
        spark, f"{data_dir.rstrip('/')}/ledger.parque[t]", f"{folder}/snapshot", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema("year int, mnok double").parquet(f"{folder}/snapshot").transform(_by_year)


# --- report ----------------------------------------------------------------------


class ReportInputs:
    """The tables the report datasets start from, each built on first use from one
    stored summary of the ledger.  The two base tables are stored as well (they are
    a few dozen rows), so datasets that read them several times - the headline
    figures read each one up to six times - do not recompute them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def tables(self) -> TableInputs:
        return self._get("inputs", lambda: table_inputs(self._spark, self._data_dir))

    @property
    def oda_climate(self) -> DataFrame:
        t = self.tables
        return self._get(
            "oda", lambda: materialise(table_plans.oda_climate(t.lines, t.fund, t.imputed_total, M), "oda-climate")
        )

    @property
    def two_levels(self) -> DataFrame:
        t = self.tables
        return self._get(
            "two", lambda: materialise(table_plans.oda_climate_type_2levs(t.lines, t.fund, M), "objectives")
        )

    @property
    def two_levels_pst(self) -> DataFrame:
        t = self.tables
        return self._get(
            "pst",
            lambda: table_plans.oda_climate_type_2levs_pst(self.two_levels, scopes.earmarked_aid_total(t.lines, M), M),
        )

    @property
    def by_channel(self) -> DataFrame:
        return self._get("channel", lambda: report.report_aid_by_channel(self.oda_climate, M))


def report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs(spark, data_dir)


def report_aid_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid per year after 2014 as earmarked, multilateral and total."""
    return report_inputs(spark, data_dir).by_channel.transform(_by_year)


def report_aid_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earmarked and multilateral climate aid per year in long form."""
    return report.report_aid_stacked(report_inputs(spark, data_dir).by_channel)


def report_aid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three climate aid measures as rows with one value per year."""
    return report.report_aid_table(report_inputs(spark, data_dir).by_channel)


def total_oda_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net ODA per year after 2014 from the second extract."""
    return report.total_oda_by_year(read_table(spark, data_dir, "oda_oof_extract"), M).transform(_by_year)


def report_share_of_oda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total climate aid as a percentage of total ODA per year."""
    r = report_inputs(spark, data_dir)
    total = report.total_oda_by_year(read_table(spark, data_dir, "oda_oof_extract"), M)
    return report.report_share_of_oda(total, r.oda_climate, M).transform(_by_year)


def report_objective_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptation and mitigation climate aid after 2014 in whole millions."""
    return report.report_objective_amounts(report_inputs(spark, data_dir).two_levels, M).transform(
        _by("climate_aid_type", "year")
    )


def report_objective_share_of_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each objective as a percentage of earmarked climate aid."""
    r = report_inputs(spark, data_dir)
    amounts = report.report_objective_amounts(r.two_levels, M)
    return report.report_objective_share_of_climate(amounts, r.by_channel).transform(_by("climate_aid_type", "year"))


def report_objective_share_of_earmarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each objective as a percentage of total earmarked aid."""
    return report.report_objective_share_of_earmarked(report_inputs(spark, data_dir).two_levels_pst, M).transform(
        _by("climate_aid_type", "year")
    )


def report_finance_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate finance per year after 2014 as earmarked, multilateral and total."""
    t = table_inputs(spark, data_dir)
    finance = table_plans.climate_finance(t.lines, t.imputed_total, M)
    return report.report_finance_by_channel(finance, M).transform(_by_year)


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year headline figures of climate aid and its share of ODA."""
    r = report_inputs(spark, data_dir)
    total = report.total_oda_by_year(read_table(spark, data_dir, "oda_oof_extract"), M)
    return report.headline_totals(r.by_channel, report.report_share_of_oda(total, r.oda_climate, M))


def headline_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year headline figures of the two objectives."""
    r = report_inputs(spark, data_dir)
    amounts = report.report_objective_amounts(r.two_levels, M)
    return report.headline_objectives(
        amounts,
        report.report_objective_share_of_climate(amounts, r.by_channel),
        report.report_objective_share_of_earmarked(r.two_levels_pst, M),
        M,
    )
