"""Recover quarters that can only be derived by combining several reported periods.

Each period is a graph edge from the day before its start to its end. Traversing an edge forward
adds its value and traversing it backward subtracts it, so any path between two dates sums to the
flow between them. For example, a year minus its first three quarters gives the fourth.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.workers import register_module_by_value
from debtdrift.operators import periods
from debtdrift.sources.rules import ConceptRules

register_module_by_value(__name__)

# A series with more gaps than this has its search split across multiple tasks.
GAPS_PER_SEARCH = 100

_SHORTEST, _LONGEST = periods.PERIOD_DAYS[3]
_RECOVERED_QUARTERS_SCHEMA = "cik bigint, concept string, opening bigint, closing bigint, links bigint, val double"


def recover_missing_quarters(facts: DataFrame, rules: ConceptRules) -> DataFrame:
    """Derive quarters missing from the quarterly flows by searching the period graph.

    ``links`` is the shortest path length and ``val`` is the minimum total among shortest paths.
    Spark collects the periods per company and concept, a set bounded by the calendar, and keeps
    only series with gaps. Each series then needs only a small breadth-first search.
    """
    flows = facts.where(periods.is_flow(rules)).where("duration_days >= 1")
    classified = periods.classify_durations(flows).repartition("cik", "concept")
    differenced = periods.with_ytd_differences(classified)
    edge = "struct(unix_date(period_start) - 1 as opening, unix_date(period_end) as closing, val)"
    series = differenced.groupBy("cik", "concept").agg(
        F.expr(f"collect_list({edge}) filter (where val is not null) as links"),
        F.expr(
            "collect_list(unix_date(period_end)) filter (where yields_quarter) as covered"
        ),
    )
    is_quarter_end = f"exists(days, opening -> {periods.duration_matches_sql('closing - opening', 3)})"
    gaps = f"sort_array(filter(array_except(days, covered), closing -> {is_quarter_end})) as gaps"
    gap_chunks = f"""array_compact(transform(gaps, (gap, n) ->
        if(n % {GAPS_PER_SEARCH} = 0, slice(gaps, n + 1, {GAPS_PER_SEARCH}), null)))"""
    # The search is CPU-heavy on little data, so Spark must not size its partitions by bytes.
    num_partitions = facts.sparkSession.sparkContext.defaultParallelism
    return (
        series.selectExpr("*", "array_union(links.opening, links.closing) as days")
        .selectExpr(
            "cik", "concept", "links.opening", "links.closing", "links.val", gaps
        )
        .selectExpr("* except (gaps)", f"posexplode({gap_chunks}) as (run, gaps)")
        .repartition(num_partitions, "cik", "concept", "run")
        .drop("run")
        .mapInArrow(_search_batches, _RECOVERED_QUARTERS_SCHEMA)
        .selectExpr(
            "cik",
            "concept",
            "date_from_unix_date(int(opening + 1)) as quarter_start",
            "date_from_unix_date(int(closing)) as period_end",
            "links",
            "val",
        )
    )


def _search_batches(
    batches: Iterable[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    for batch in batches:
        series = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        rows = [
            (cik, concept, *quarter)
            for cik, concept, *edge_arrays, gaps in series
            for quarter in _find_shortest_paths(zip(*edge_arrays, strict=True), gaps)
        ]
        if rows:
            names = [
                field.split()[0] for field in _RECOVERED_QUARTERS_SCHEMA.split(",")
            ]
            yield pyarrow.record_batch(
                [list(column) for column in zip(*rows, strict=True)], names
            )


def _find_shortest_paths(
    edges: Iterable[tuple], gaps: list[int]
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(opening, closing, links, total)`` per quarter ending at one of the sorted gaps."""
    adjacency = defaultdict(list)
    for opening, closing, val in edges:
        adjacency[opening].append((closing, val))
        adjacency[closing].append((opening, -val))

    for origin in adjacency:
        lo = bisect_left(gaps, origin + _SHORTEST)
        hi = bisect_right(gaps, origin + _LONGEST)
        targets = set(gaps[lo:hi])
        visited = {origin}
        frontier = {origin: 0.0}
        depth = 0
        while targets and frontier:
            reached = {}
            for node, total in frontier.items():
                for neighbor, val in adjacency[node]:
                    if neighbor not in visited and (
                        neighbor not in reached or total + val < reached[neighbor]
                    ):
                        reached[neighbor] = total + val
            frontier, depth = reached, depth + 1
            visited.update(reached)
            for closing in targets & reached.keys():
                yield origin, closing, depth, reached[closing]
            targets -= reached.keys()
