"""Rules that select which XBRL concepts to extract and map them to measures."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.sources.settings import read_settings

# Default us-gaap concepts when no rules table is given, by (kind, measure), in priority order.
STANDARD_CONCEPTS = {
    ("balance", "total_assets"): ["Assets"],
    ("balance", "cash"): ["CashAndCashEquivalentsAtCarryingValue"],
    ("balance", "debt"): [
        "LongTermDebt",
        "LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities",
        "DebtAndCapitalLeaseObligations",
        "SeniorNotes",
        "LineOfCredit",
        "SecuredDebt",
        "UnsecuredDebt",
        "NotesAndLoansPayable",
        "DebtInstrumentCarryingAmount",
        "NotesPayable",
        "LongTermDebtAndCapitalLeaseObligations",
        "LongTermDebtNoncurrent",
        "LongTermDebtCurrent",
    ],
    ("flow", "revenues"): ["Revenues"],
    ("flow", "operating_income"): ["OperatingIncomeLoss"],
    ("flow", "pretax_income"): [
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"
    ],
    ("flow", "net_income"): [
        "NetIncomeLoss",
        "ProfitLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
    ],
    ("flow", "income_tax"): ["IncomeTaxExpenseBenefit"],
    ("flow", "interest_expense"): [
        "InterestExpense",
        "InterestExpenseDebt",
        "InterestAndDebtExpense",
        "InterestExpenseNonoperating",
        "InterestExpenseDebtExcludingAmortization",
        "InterestExpenseBorrowings",
        "InterestExpenseOperating",
    ],
    ("flow", "depreciation_amortization"): [
        "DepreciationDepletionAndAmortization",
        "DepreciationAndAmortization",
        "DepreciationAmortizationAndAccretionNet",
        "RealEstateInvestmentPropertyDepreciation",
        "Depreciation",
    ],
    ("flow", "impairment"): [
        "ImpairmentOfRealEstate",
        "AssetImpairmentCharges",
        "ImpairmentOfLongLivedAssetsHeldForUse",
    ],
    ("flow", "gain_on_sale"): [
        "GainLossOnSaleOfProperties",
        "GainsLossesOnSalesOfInvestmentRealEstate",
        "GainLossOnDispositionOfAssets1",
        "GainLossOnDispositionOfAssets",
        "GainLossOnDispositionOfRealEstateDiscontinuedOperations",
    ],
    ("unused", "none"): ["UnsecuredLongTermDebt", "LongTermNotesPayable"],
}


class ConceptRule(NamedTuple):
    concept: str
    kind: str
    measure_name: str
    tag_order: int


@dataclass(frozen=True)
class ConceptRules:
    """Concept rules held on the driver, so they can be applied as scan filters instead of joins."""

    rules: tuple[ConceptRule, ...]

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Self:
        rows = read_settings(rules_df.select(*ConceptRule._fields), "concept rules")
        return cls(tuple(ConceptRule(*row) for row in rows))

    @classmethod
    def standard(cls) -> Self:
        return cls(
            tuple(
                ConceptRule(concept, kind, measure, priority)
                for (kind, measure), concepts in STANDARD_CONCEPTS.items()
                for priority, concept in enumerate(concepts, start=1)
            )
        )

    def without(self, measure: str) -> Self:
        """Return a copy without the rules for ``measure``, so its facts are never read."""
        return type(self)(
            tuple(rule for rule in self.rules if rule.measure_name != measure)
        )

    def concepts(
        self, *, kind: str | None = None, measure: str | None = None
    ) -> list[str]:
        """Return the matching concept names, sorted by measure and then by priority."""
        sorted_rules = sorted(
            self.rules, key=lambda rule: (rule.measure_name, rule.tag_order)
        )
        return [
            rule.concept
            for rule in sorted_rules
            if kind in (None, rule.kind) and measure in (None, rule.measure_name)
        ]

    def numbers(self, concepts: Iterable[str], column: str = "concept_no") -> str:
        """Build a SQL predicate matching ``column`` to the concepts' indices; see `numbered`."""
        all_concepts = self.concepts()
        indices = [
            str(all_concepts.index(concept) + 1)
            for concept in concepts
            if concept in all_concepts
        ]
        return f"{column} in ({', '.join(indices)})" if indices else "false"

    def numbered(self, facts_df: DataFrame) -> DataFrame:
        """Replace ``concept`` with ``concept_no``, its 1-based index in `concepts`.

        Integers are cheaper to shuffle, sort and compare. Within a measure, a lower index has
        higher priority.
        """
        concept_no = F.array_position(F.lit(self.concepts()), F.col("concept")).cast(
            "int"
        )
        return facts_df.withColumn("concept_no", concept_no).drop("concept")

    def measures(self) -> dict[str, str]:
        """Return the concept-to-measure mapping, excluding unused concepts."""
        return {
            rule.concept: rule.measure_name
            for rule in self.rules
            if rule.kind != "unused"
        }
