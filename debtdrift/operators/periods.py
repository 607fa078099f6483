"""Balances at a date, and single quarters out of reported periods.

Filings give flows as quarters, as year-to-date totals or as both, and a fourth quarter only inside
the year. The total that is three months shorter is found by a window, not by a self-join, so the
facts are read once and stay partitioned by company.

``scope`` names extra columns that split the rows into separate worlds, such as an as-of date.
``row_count`` is the number of facts, where it is known. It only sizes the tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.sizing import spread

# The lengths in days, ends included, that count as so many months. The slack admits fiscal
# years that run in weeks.
PERIOD_DAYS = {3: (80, 100), 6: (170, 195), 9: (260, 290), 12: (350, 380)}
NOMINAL_QUARTER_DAYS = 91
# How far a derived quarter counts as being from the usual length: behind every reported one.
DERIVED_DISTANCE = 1000
DERIVATIONS = ("direct", "ytd_diff")
SERIES_KEY = ("cik", "concept")
# A traced fact is carried into the trailing sums of four quarters.
_TRACED_COPIES = 4

_DISTANCE = (
    f"if(months = 3, abs(duration_days - {NOMINAL_QUARTER_DAYS}), {DERIVED_DISTANCE})"
)
# One number rather than a struct keeps the choice among candidates in a hash aggregate.
_PREFERENCE = f"ifnull({_DISTANCE} * 1000 + duration_days, 0)"


def duration_matches_sql(days: str, months: int) -> str:
    """SQL for whether a number of days counts as 3, 6, 9 or 12 months."""
    shortest, longest = PERIOD_DAYS[months]
    return f"({days} >= {shortest} and {days} <= {longest})"


def is_balance(rules: ConceptRules) -> Column:
    """Whether a staged fact is a balance sheet value at a date."""
    return F.col("concept").isin(rules.concepts(kind="balance")) & F.expr(
        "period_start is null"
    )


def is_flow(rules: ConceptRules) -> Column:
    """Whether a staged fact is an income statement value over a period."""
    return F.col("concept").isin(rules.concepts(kind="flow")) & F.expr(
        "period_start is not null"
    )


def quarterly_balances(facts: DataFrame, rules: ConceptRules) -> DataFrame:
    """Usable balances. A negative or null restatement erases a value and revives no older one."""
    usable = facts.where(is_balance(rules)).where("val >= 0")
    return usable.selectExpr("cik", "concept", "period_end", "val")


def classify_durations(facts: DataFrame) -> DataFrame:
    """Add ``months``: 3, 6, 9 or 12, and null for instants and periods of any other length."""
    cases = " ".join(
        f"when {duration_matches_sql('duration_days', m)} then {m}L"
        for m in PERIOD_DAYS
    )
    return facts.selectExpr("*", f"case {cases} end as months")


def quarter_candidates(
    facts: DataFrame, rules: ConceptRules, row_count: int = 0
) -> DataFrame:
    """Every way to get a single quarter: as reported, or as the difference of two totals.

    A total has at most 31 shorter partners, one per day on which such a period can end.
    """
    flows = classify_durations(facts.where(is_flow(rules))).where("months is not null")
    shorter = f"collect_list(struct(period_end, val)) over ({_prior_ytd_window(SERIES_KEY)}) as partners"
    partnered = spread(flows, *SERIES_KEY, row_count=row_count).selectExpr("*", shorter)
    paired = partnered.selectExpr("*", "explode_outer(partners) as shorter")
    return paired.where("months = 3 or shorter is not null").selectExpr(
        "cik",
        "concept",
        "period_start",
        "ifnull(date_add(shorter.period_end, 1), period_start) as quarter_start",
        "period_end",
        "months",
        "if(months = 3, val, val - shorter.val) as val",
        "if(months = 3, 'direct', 'ytd_diff') as derivation",
        f"{_DISTANCE} as dist",
    )


def with_ytd_differences(
    periods: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add to classified periods whether each ``yields_quarter``, and that ``quarter_val``.

    Of several shorter totals, the one that ends last is subtracted.
    """
    shorter = _prior_ytd_window(series)
    return periods.selectExpr(
        "*",
        f"ifnull(months = 3 or count(months) over ({shorter}) > 0, false) as yields_quarter",
        f"if(months > 3, val - max_by(val, period_end) over ({shorter}), val) as quarter_val",
    )


def compute_quarterly_values(
    facts: DataFrame,
    rules: ConceptRules,
    scope: Sequence[str] = (),
    copies: int = 1,
    row_count: int = 0,
) -> DataFrame:
    """Balances and quarterly flows together, one row per company, concept number and date.

    A reported quarter beats a derived one, the length nearest 91 days wins, and then the later
    start. ``derivation`` is null for balances. This holds the only shuffle by company; panel,
    ratios and trends all reuse its partitioning. It is sized for ``copies`` of each stored fact,
    one per value of the scope.
    """
    series = [*scope, "cik", "concept_no"]
    return (
        with_ytd_differences(
            _partition_usable_facts(facts, rules, copies, row_count), series
        )
        .where("yields_quarter or months is null")
        .groupBy(*series, "period_end")
        .agg(
            F.expr(f"min_by(quarter_val, {_PREFERENCE}) as val"),
            F.expr(
                "case when min(months) = 3 then 'direct' when min(months) > 3 then 'ytd_diff' end"
                " as derivation"
            ),
        )
    )


def compute_values_with_lineage(facts: DataFrame, rules: ConceptRules) -> DataFrame:
    """The values of `quarterly_values`, each with the one or two staged facts that it is made of.

    ``terms`` lists them as a ``fact`` and its ``weight``, which is -1 for a subtracted total.
    """
    series = ["cik", "concept_no"]
    fact = "struct(concept_no, period_start, period_end, val, accn, filed)"
    subtracted = (
        f"max_by({fact}, period_end) over ({_prior_ytd_window(series)}) as subtracted"
    )
    both = f"array(struct({fact} as fact, 1L as weight), struct(subtracted as fact, -1L as weight))"
    traced = (
        f"struct(quarter_val as val, slice({both}, 1, if(months > 3, 2, 1)) as terms)"
    )
    return (
        with_ytd_differences(
            _partition_usable_facts(facts, rules, _TRACED_COPIES), series
        )
        .selectExpr("*", subtracted)
        .where("yields_quarter or months is null")
        .groupBy(*series, "period_end")
        .agg(F.expr(f"min_by({traced}, {_PREFERENCE}) as chosen"))
        .select(*series, "period_end", "chosen.*")
    )


def quarterly_flows(
    facts: DataFrame, rules: ConceptRules, row_count: int = 0
) -> DataFrame:
    """One value per company, flow concept and quarter, with how it was derived."""
    concept = F.element_at(F.lit(rules.concepts()), F.col("concept_no")).alias(
        "concept"
    )
    flows = compute_quarterly_values(
        facts.where(is_flow(rules)), rules, row_count=row_count
    )
    return flows.select("cik", concept, "period_end", "val", "derivation")


def _partition_usable_facts(
    facts: DataFrame, rules: ConceptRules, copies: int, row_count: int = 0
) -> DataFrame:
    usable = (is_balance(rules) & F.expr("val >= 0")) | (
        is_flow(rules) & F.expr("months > 0")
    )
    # Stated on its own, the list of concepts reaches the Parquet scan.
    listed = facts.where(F.col("concept").isin(list(rules.measures())))
    numbered = rules.numbered(classify_durations(listed).where(usable))
    return spread(numbered, "cik", copies=copies, row_count=row_count)


def _prior_ytd_window(series: Sequence[str]) -> str:
    """The window of periods that share a row's start and are three months shorter."""
    same_start = ", ".join([*series, "period_start"])
    return f"partition by {same_start} order by months range between 3 preceding and 3 preceding"
