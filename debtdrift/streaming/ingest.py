"""Streaming ingestion into the fact table and its downstream marts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from debtdrift.jobs.build import build_marts, rebuild_ranking
from debtdrift.jobs.incremental import read_model_inputs, refresh_ratios
from debtdrift.jobs.load import merge_fact_loads, upsert_newer
from debtdrift.jobs.runs import report_rejects
from debtdrift.operators import extract
from debtdrift.operators.lookup import Lookup, build_cik_lookup
from debtdrift.operators.models import Models
from debtdrift.operators.staging import stage_filings
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import TABLE_SCHEMAS
from debtdrift.sources.scratch import cached
from debtdrift.sources.warehouse import Warehouse
from debtdrift.streaming.sinks import start_stream


def start_fact_upsert(
    warehouse: Warehouse, loads_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of fact loads into ``raw_facts``. Older loads never overwrite newer ones."""
    return start_stream(
        warehouse,
        "fact_upsert",
        loads_df,
        lambda batch_df: merge_fact_loads(warehouse, batch_df),
        interval,
    )


def start_document_ingest(
    warehouse: Warehouse,
    fact_docs_df: DataFrame,
    company_lookup: Lookup,
    rules: ConceptRules,
    interval: str | None = None,
) -> StreamingQuery:
    """Flatten a stream of fact documents into ``raw_facts``, keeping the latest fetch per key.

    Invalid documents are recorded in ``fact_document_problems`` and do not fail the stream.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        with cached(
            extract.parse_fact_documents(
                extract.attach_company(batch_df, company_lookup)
            )
        ) as parsed_df:
            facts_df = extract.flatten_company_facts(parsed_df, rules)
            upsert_newer(warehouse, "raw_facts", facts_df, "fact_key", ["fetch_id"])
            rejects_df = warehouse.upsert(
                "fact_document_problems",
                extract.find_fact_document_rejects(parsed_df, rules),
                ["file_name", "fetch_id", "problem"],
            )
        report_rejects(rejects_df, "fact document problems")

    warehouse.create("raw_facts", f"{TABLE_SCHEMAS['raw_facts']}, fetch_id bigint")
    return start_stream(
        warehouse, "document_ingest", fact_docs_df, ingest_batch, interval
    )


def start_ranking_refresh(
    warehouse: Warehouse,
    loads_df: DataFrame,
    rules: ConceptRules,
    interval: str | None = None,
    *,
    sound_only: bool = False,
) -> StreamingQuery:
    """Merge a stream of fact loads, committing facts, ratios and ranking atomically per batch.

    Ratios are rebuilt only for companies in the batch, then all companies are re-ranked. If the
    marts do not exist yet, the first batch runs a full build.
    """

    def process_batch(batch_df: DataFrame) -> None:
        merged_df = merge_fact_loads(warehouse, batch_df)
        if "credit_ratios" in warehouse:
            refresh_ratios(
                warehouse, build_cik_lookup(merged_df), rules, sound_only=sound_only
            )
            rebuild_ranking(warehouse, stage_filings(warehouse.read("raw_filings")))
        else:
            build_marts(
                warehouse,
                Models(read_model_inputs(warehouse, sound_only=sound_only), rules),
            )

    return start_stream(warehouse, "ranking_refresh", loads_df, process_batch, interval)
