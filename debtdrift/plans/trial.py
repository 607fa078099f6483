"""Scratch warehouses that let a query run a job without modifying its input directory."""

from debtdrift.jobs.build import build_marts
from debtdrift.jobs.load import adopt_raw_tables
from debtdrift.operators.models import Models
from debtdrift.sources.scratch import create_scratch_dir
from debtdrift.sources.tables import TableFolder
from debtdrift.sources.warehouse import Warehouse


def open_warehouse(inputs: TableFolder, location: str | None = None) -> Warehouse:
    """Open the warehouse at ``location``, or create one in an application-scoped scratch dir."""
    return Warehouse(
        inputs.spark, location or create_scratch_dir(inputs.spark, "warehouse")
    )


def create_raw_warehouse(
    inputs: TableFolder, *table_names: str, location: str | None = None
) -> Warehouse:
    """Create a warehouse initialized from the given raw input tables (all three by default)."""
    return adopt_raw_tables(open_warehouse(inputs, location), inputs, *table_names)


def create_mart_warehouse(inputs: TableFolder) -> Warehouse:
    """Create a scratch warehouse with the ratio and ranking marts built from the raw tables."""
    warehouse = open_warehouse(inputs)
    build_marts(warehouse, Models(inputs, inputs.rules))
    return warehouse
