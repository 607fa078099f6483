"""Market leverage index that controls for company entry and exit.

Log leverage is fitted with company and quarter fixed effects. Demeaning each company's rows (the
within transformation) eliminates the company effects exactly. This leaves one normal equation per
calendar quarter, whose coefficients are sums over companies. Spark aggregates them in one pass,
and only the quarter-by-quarter system is solved on the driver.
"""

from collections.abc import Iterable, Iterator

import numpy
import pyarrow
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from debtdrift.functions.workers import register_module_by_value
from debtdrift.operators.ratios import latest_per_calendar_quarter
from debtdrift.sources.settings import create_literal_df

register_module_by_value(__name__)

_EQUATION_TERMS_SCHEMA = (
    "quarter int, other int, overlap double, companies bigint, excess double"
)


def compute_market_leverage_index(ratios: DataFrame) -> DataFrame:
    """Compute the company count and index per calendar quarter (quarter with most companies = 100).

    The index is null for quarters not connected to that base quarter through shared companies.
    """
    observations = latest_per_calendar_quarter(
        ratios.where("debt_to_ebitda is not null")
    )
    struct_sql = (
        "struct(unix_date(calendar_quarter) as quarters, ln(debt_to_ebitda) as logs)"
    )
    cells = (
        observations.groupBy("cik")
        .agg(F.expr(f"collect_list({struct_sql}) as seen"))
        .select("seen.quarters", "seen.logs")
        .mapInArrow(_compute_equation_terms, _EQUATION_TERMS_SCHEMA)
        .groupBy(
            *(
                F.date_from_unix_date(column).alias(column)
                for column in ("quarter", "other")
            )
        )
        .agg(*(F.sum(term).alias(term) for term in ("overlap", "companies", "excess")))
    )
    schema = "calendar_quarter date, companies bigint, leverage_index double"
    return create_literal_df(ratios.sparkSession, _solve_index(cells.collect()), schema)


def _compute_equation_terms(
    batches: Iterable[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Compute each company batch's contribution to the normal equations with one matrix product."""
    for batch in batches:
        company_idx = batch["quarters"].value_parent_indices().to_numpy()
        epoch_days, logs = (column.flatten().to_numpy() for column in batch.columns)
        quarters, quarter_idx = numpy.unique(epoch_days, return_inverse=True)
        incidence = numpy.zeros((batch.num_rows, len(quarters)))
        incidence[company_idx, quarter_idx] = 1
        counts = incidence.sum(axis=1)
        overlap = incidence.T @ (incidence / counts[:, None])
        demeaned_sums = numpy.bincount(
            quarter_idx,
            logs - (numpy.bincount(company_idx, logs) / counts)[company_idx],
        )
        row, column = overlap.nonzero()
        yield pyarrow.record_batch(
            {
                "quarter": quarters[row],
                "other": quarters[column],
                "overlap": overlap[row, column],
                "companies": numpy.bincount(quarter_idx)[row] * (row == column),
                "excess": demeaned_sums[row] * (row == column),
            }
        )


def _solve_index(cells: list[Row]) -> list[tuple]:
    diagonal = sorted(cell for cell in cells if cell.quarter == cell.other)
    if not diagonal:
        return []
    quarter_to_idx = {cell.quarter: i for i, cell in enumerate(diagonal)}
    matrix = numpy.diag([float(cell.companies) for cell in diagonal])
    for cell in cells:
        matrix[quarter_to_idx[cell.quarter], quarter_to_idx[cell.other]] -= cell.overlap

    base = quarter_to_idx[
        max(diagonal, key=lambda cell: (cell.companies, cell.quarter)).quarter
    ]
    connected = [base]
    for quarter in connected:
        connected += [
            other for other in matrix[quarter].nonzero()[0] if other not in connected
        ]
    free = connected[1:]
    effects = numpy.linalg.solve(
        matrix[numpy.ix_(free, free)], [diagonal[i].excess for i in free]
    )
    index = {base: 100.0, **dict(zip(free, 100 * numpy.exp(effects), strict=True))}
    return [
        (cell.quarter, cell.companies, index.get(i)) for i, cell in enumerate(diagonal)
    ]
