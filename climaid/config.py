"""Methodology constants.

The defaults are the choices of the published statistics: which years count, which
agreement is the climate-window capitalisation, how Rio markers are weighted and how
rows are labelled.  Labels are configuration: the misspelt multilateral label is kept
because the report looks it up under that spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Methodology:
    # First statistics year of the published tables (``year >= first_year``).
    first_year: int = 2014
    # The report shows years strictly after this one.
    report_after_year: int = 2014
    # From this year on, climate-window agreements leave the fund's ordinary portfolio.
    cim_cutover_year: int = 2022
    # Rio-marker weights: principal objective (2) counts fully, significant (1) 40 %.
    principal_weight: Decimal = Decimal("1.0")
    significant_weight: Decimal = Decimal("0.4")
    # Category spellings the statistics test for.
    oda: str = "ODA"
    oof: str = "OOF"
    framework_agreement: str = "Rammeavtale"
    fund_name: str = "Norfund"
    core_contributions: str = "Core contributions to multilat"
    administration: str = "Administration"
    earmarked_assistance: tuple[str, ...] = (
        "Bilateral",
        "Earmarked to multilaterals",
        "Triangular co-operation",
    )
    # Agreement that capitalises the fund's climate investment window; it is
    # mitigation-marked, so climate finance leaves it out to avoid counting twice.
    window_capitalisation_agreement: str = "QZA-22/0133"
    # Exclusive climate types and their published order.
    type_adaptation: str = "Adaptation"
    type_mitigation: str = "Mitigation"
    type_cross_cutting: str = "Cross-cutting"
    type_none: str = "None"
    # Row labels of the published tables.
    label_earmarked_aid: str = "Earmarked climate aid (ex. Norfund)"
    label_fund_capitalisation: str = "Norfund capitalisation (climate share)"
    label_imputed: str = "Imputed multialteral climate share"
    label_total_aid: str = "Total climate aid"
    label_total_earmarked_aid: str = "Total earmarked climate aid"
    label_earmarked_finance: str = "Earmarked climate finance (ex. Norfund)"
    label_fund_investments: str = "Norfund investments (climate share)"
    label_total_finance: str = "Total climate finance"
    label_total_earmarked_finance: str = "Total earmarked climate finance"
    # Norwegian report labels for the two objectives.
    report_labels: dict = field(
        default_factory=lambda: {"Adaptation": "Tilpasning", "Mitigation": "Utslippsreduksjon"}
    )

    @property
    def type_order(self) -> tuple[str, str, str]:
        return (self.type_adaptation, self.type_mitigation, self.type_cross_cutting)


DEFAULT_METHOD = Methodology()

# Names of the eight published tables, in workbook order.
PUBLISHED_TABLES = (
    "oda_climate",
    "oda_climate_type_2levs",
    "oda_climate_type_2levs_pst",
    "oda_climate_type_3levs",
    "oda_climate_type_3levs_pst",
    "climate_finance",
    "climate_finance_type_2levs",
    "climate_finance_type_3levs",
)
