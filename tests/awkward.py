"""A small market dataset in which edge cases occur far more often than in real data.

All data is synthetic, including the deliberately corrupted dates and documents.
"""

import json
import random
from datetime import timedelta

from debtdrift.sources.rules import STANDARD_CONCEPTS
from tests import rows

HOT_CIK = 9_900_000_001
IDENTICAL_CIKS = (501, 502, 503)
FLAT_CIKS = (601, 602)
BAD_DATES = (
    "2024-02-30",
    "2024-03",
    "2024-3-31 ",
    "2024-03-3T",
    "2024-03-31\n",
    "n/a",
    "",
    None,
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>Too many requests</html>",
    '{"error": "gone"}',
    '{"facts": null, "filings": {"recent": null}}',
    '{"facts": {}, "filings": {"recent": {}}}',
    '{"facts": {"us-gaap": {"Assets": null, "Revenues": {"units": null}}, "dei": null}}',
    "null",
    "[]",
)
SELECTIONS = (
    ("%", "%", "%", "0"),
    ("undefined", "null", "", None),
    ("RET_IL", "ranked%", None, " 12.5 "),
    ("a\\b%", "%", "%", "NaN"),
    ("\\", "%", "%", "50d"),
    ("NULL", "%", "%", "-1"),
    ("%", "Not ranked", "%", ".5"),
    ("%", "%", "drift%", "5e1"),
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ciks = [*range(1, 25), HOT_CIK]
    names = ("Élan Trust", "alpha REIT", 'Zed "Z" Corp', 'Zed "Z" Corp', "桜 Estates")
    companies = [
        rows.company(
            cik, None, rng.choice(("retail", "hotel", "a\\b")), name=names[cik % 5]
        )
        for cik in (*ciks[1:], *IDENTICAL_CIKS, *FLAT_CIKS, 777)
    ]
    companies.append(rows.company(2, "A-SHARE", "tower"))

    facts = [row for cik in ciks for row in _make_fact_history(cik, rng)]
    hot_key_facts = [row for row in facts if row["cik"] == HOT_CIK]
    facts += [
        _make_restatement(rng.choice(hot_key_facts), f"h{n}", rng)
        for n in range(len(facts) // 2)
    ]
    facts += [
        _make_restatement(row, f"r{n}", rng)
        for n, row in enumerate(rng.sample(facts, 400))
    ]
    for row in rng.sample(facts, 40):
        row[rng.choice(("period_start", "period_end", "filed"))] = rng.choice(BAD_DATES)
    for quarter in range(-2, 17):
        facts += [
            row
            for c in IDENTICAL_CIKS
            for row in rows.quarterly_facts(c, quarter, debt=400 + 9 * quarter)
        ]
        facts += [row for c in FLAT_CIKS for row in rows.quarterly_facts(c, quarter)]
    facts = list({row["fact_key"]: row for row in facts}.values())
    rng.shuffle(facts)

    filings = [
        _make_filing(cik, quarter, rng)
        for cik in ciks
        for quarter in range(8, 17 + cik % 2)
    ]
    filings += [
        rows.filing(cik, f"joint-{cik // 2}", "", "10-K/A") for cik in range(4, 16)
    ]
    filings += [
        rows.filing(c, f"old-{c}", None, ticker=f"X{(c + 1) // 2}")
        for c in range(4, 12)
    ]

    restated = [
        _make_restatement(row, row["accn"], rng) for row in rng.sample(facts, 150)
    ]
    new_facts = [
        row
        for cik in (*range(2, 12), 601, 777)
        for row in rows.quarterly_facts(cik, 17)
    ]
    new_filings = [_make_filing(cik, 17 + cik % 2, rng) for cik in ciks] + filings[:9]
    return {
        "raw_companies": companies,
        "raw_facts": facts,
        "raw_filings": filings,
        "fact_loads": _make_loads(restated + new_facts, rng),
        "filing_loads": _make_loads(new_filings, rng),
        "basket": [
            *(
                {**c, "display_name": rng.choice((None, "Short"))}
                for c in companies[2:]
            ),
            *(
                {"ticker": ticker, "subsector": "office"}
                for ticker in ("t5", "T6 ", "T1")
            ),
        ],
        "report_filters": [
            dict(
                zip(("sector", "data_status", "trend", "min_score"), selection),
                filter_id=filter_id,
            )
            for filter_id, selection in enumerate(SELECTIONS)
        ],
        **_make_documents(companies, facts + new_facts, filings + new_filings, rng),
        "covenants": [
            _make_covenant(covenant_id, cik, rng)
            for covenant_id, cik in enumerate(
                [*ciks[3:], *IDENTICAL_CIKS, *FLAT_CIKS] * 3 + [HOT_CIK] * 40
            )
        ],
    }


def _make_fact_history(cik: int, rng: random.Random) -> list[dict]:
    """Generate a company's facts with a random mix of concepts and of quarterly and YTD values."""
    base_values = {
        "total_assets": 9000,
        "debt": 2500,
        "interest_expense": 35,
        "gain_on_sale": 9,
    }
    optional_measures = (
        "operating_income",
        "pretax_income",
        "income_tax",
        "impairment",
        "gain_on_sale",
    )
    date_offset = timedelta(days=rng.choice((0, 0, -3, 5)))
    facts = []
    for (kind, measure), concepts in STANDARD_CONCEPTS.items():
        num_concepts = rng.randint(
            0 if measure in optional_measures else 1, min(3, len(concepts))
        )
        for concept in rng.sample(concepts, num_concepts):
            ytd_total = 0
            for quarter in range(rng.choice((-4, -4, 0)), 12 if cik % 11 == 0 else 17):
                start, end = (day + date_offset for day in rows.quarter(quarter))
                val = base_values.get(measure, 60) * rng.randint(80, 125) // 100
                val *= (
                    rng.choice((1, -1))
                    if measure in ("impairment", "gain_on_sale")
                    else 1
                )
                ytd_total = ytd_total * (quarter % 4 > 0) + val
                year_start = rows.quarter(quarter - quarter % 4)[0] + date_offset
                periods = (
                    [(year_start, end, ytd_total)]
                    if kind == "flow"
                    else [(None, end, val)]
                )
                if kind == "flow" and rng.random() < 0.4:
                    periods.append(
                        (start + timedelta(days=rng.randint(-1, 1)), end, val + 1)
                    )
                if rng.random() < (0.01 if measure == "total_assets" else 0.08):
                    periods.append(
                        (periods[0][0], end - timedelta(days=1), ytd_total + 2)
                    )
                filed = end + timedelta(days=40)
                facts += [
                    rows.fact(
                        cik,
                        concept,
                        *period,
                        f"{cik}-{quarter}",
                        filed,
                        fp=f"Q{quarter % 5}",
                    )
                    for period in periods
                    if rng.random() > (0.6 if concept == "SeniorNotes" else 0.005)
                ]
    return facts


def _make_restatement(row: dict, accn: str, rng: random.Random) -> dict:
    val = row["val"] or 0
    val = rng.choice((val, val + 3) * 40 + (None, 0, -val, val * 1000))
    filed = f"{rng.choice((2025, 2026))}-0{rng.choice((3, 6))}-30"
    restated = rows.fact(
        row["cik"],
        row["concept"],
        row["period_start"],
        row["period_end"],
        val,
        accn,
        filed,
    )
    return {**restated, "fy": rng.choice((None, 2025))}


def _make_filing(cik: int, quarter: int, rng: random.Random) -> dict:
    end = rows.quarter(quarter)[1]
    dates = [end, end + timedelta(days=rng.choice((30, 45, 46, 90, 91)))]
    if rng.random() < 0.1:
        dates[rng.randrange(2)] = rng.choice(BAD_DATES)
    form = rng.choice(("10-Q", "10-Q", "10-Q", "10-K", "10-Q/A"))
    return rows.filing(cik, f"{cik}-{quarter}", dates[0], form, dates[1])


def _make_covenant(covenant_id: int, cik: int, rng: random.Random) -> dict:
    start_quarter = rng.randint(-2, 12)
    dates = [
        str(rows.quarter(n)[1])
        for n in (start_quarter, start_quarter + rng.randint(-1, 12))
    ]
    if rng.random() < 0.3:
        dates[rng.randrange(2)] = rng.choice((*BAD_DATES, *[None] * 8))
    return {
        "covenant_id": covenant_id,
        "cik": cik,
        **dict(zip(("valid_from", "valid_to"), dates)),
        "max_leverage": rng.choice((None, 0.0, -1.0, 1.0, 1.2, 5.0, 7.0, 10.0)),
        "min_coverage": rng.choice((None, 0.0, 3.0, 4.0, 5.0)),
    }


def _make_loads(extracted: list[dict], rng: random.Random) -> list[dict]:
    corrected = [{**row, "form": "10-K"} for row in rng.sample(extracted, 15)]
    loads = [
        rows.with_load_metadata(
            row, row_id, minutes=rng.choice((0, 9, 10, 719, 720, 800_000))
        )
        for row_id, row in enumerate(extracted + corrected)
    ]
    return loads + rng.sample(loads, 12)


def _make_documents(
    companies, facts, filings, rng: random.Random
) -> dict[str, list[dict]]:
    fact_bodies, filing_bodies = [], []
    for cik in (*range(1, 20), *IDENTICAL_CIKS, HOT_CIK, 7, 8):
        company_facts = [
            row for row in facts if row["cik"] == cik and rng.random() > 0.002
        ]
        company_facts += [
            {**row, "form": rng.choice((None, "8-K", "10-K"))}
            for row in company_facts[:4]
        ]
        body = rows.facts_body(company_facts)
        body["facts"]["ifrs-full"] = {
            "Assets": {"units": {"EUR": [{"val": 1}], "USD": []}}
        }
        fact_bodies.append((cik, body))
        body = rows.submissions_body([row for row in filings if row["cik"] == cik])
        body["filings"]["recent"]["form"] += ["10-K"] * (cik % 3)
        filing_bodies.append((cik, body))
    for bodies in (fact_bodies, filing_bodies):
        payload = json.dumps(bodies[5][1])
        corrupted = (
            payload[:-1],
            payload[: len(payload) // 2],
            payload + "}",
            payload + " x",
            f"[{payload}]",
        )
        bodies += [
            (20, body)
            for body in (*MALFORMED_BODIES, *corrupted, payload.replace('"', "'"))
        ]

    changed_companies = [
        rows.company(1),
        rows.company(99, "T9"),
        rows.company(4, name=None),
    ]
    return {
        "fact_docs": [rows.document(*pair, n) for n, pair in enumerate(fact_bodies)],
        "submission_docs": [
            rows.document(*pair, n) for n, pair in enumerate(filing_bodies)
        ],
        "ticker_docs": [
            rows.ticker_page(
                [*changed_companies, rows.company(None, "T10")], page_no=10
            ),
            rows.ticker_page([rows.company(98, "T8"), *companies], page_no=2),
            {
                **rows.ticker_page([], 11),
                "body": rows.ticker_page(companies)["body"][:-9],
            },
            {**rows.ticker_page([], 12), "body": None},
        ],
    }
