"""Incremental updates that recompute only the companies affected by a load.

This is safe because a company's ratios depend only on its own facts.
"""

from functools import partial

from pyspark.sql import DataFrame

from debtdrift.jobs.load import merge_fact_loads
from debtdrift.operators import audit
from debtdrift.operators.lookup import Lookup, build_cik_lookup
from debtdrift.operators.models import Models
from debtdrift.operators.quarantine import split_raw_tables
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.scratch import materialize
from debtdrift.sources.tables import RawTables
from debtdrift.sources.warehouse import Warehouse


def read_model_inputs(
    warehouse: Warehouse, *, sound_only: bool, touched: Lookup | None = None
) -> RawTables:
    """Read the raw tables, filtering the facts to the ``touched`` companies if given.

    ``sound_only`` excludes the rows that the nightly run quarantines. An incremental update must
    use the same setting as the build it updates.
    """
    raw = RawTables.of(warehouse)
    if touched:
        semi_join = partial(touched.join, how="left_semi", row_id="fact_key")
        raw = raw._replace(
            facts=warehouse.read("raw_facts", semi_join).select(*raw.facts.columns)
        )
    return split_raw_tables(raw)[0] if sound_only else raw


def refresh_ratios(
    warehouse: Warehouse,
    touched: Lookup,
    rules: ConceptRules,
    *,
    sound_only: bool = False
) -> None:
    """Recompute and upsert the ratios of the ``touched`` companies, deleting obsolete quarters."""
    raw = read_model_inputs(warehouse, sound_only=sound_only, touched=touched)
    rebuilt = materialize(Models(raw, rules).credit_ratios)
    semi_join = partial(touched.join, how="left_semi", row_id="quarter_id")
    obsolete = warehouse.read("credit_ratios", semi_join).join(
        rebuilt, "quarter_id", "left_anti"
    )
    warehouse.upsert("credit_ratios", rebuilt, ["quarter_id"], deletes=obsolete)


def apply_fact_loads(
    warehouse: Warehouse,
    loads: DataFrame,
    rules: ConceptRules,
    *,
    sound_only: bool = False
) -> DataFrame:
    """Merge loads and update the stored ratios in one commit, returning a per-quarter diff."""
    before = warehouse.read("credit_ratios")
    with warehouse.transaction():
        touched = build_cik_lookup(merge_fact_loads(warehouse, loads))
        refresh_ratios(warehouse, touched, rules, sound_only=sound_only)
    return audit.diff_ratio_tables(before, warehouse.read("credit_ratios"))
