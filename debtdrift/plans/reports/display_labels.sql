select
    cik, ticker,
    ifnull(display_name, company_name) as company_name,
    ifnull(map {
        'data_center': 'Data Center', 'gaming_netlease': 'Gaming & Net Lease',
        'healthcare': 'Healthcare',
        'hotel': 'Hotels & Lodging', 'industrial': 'Industrial', 'life_science': 'Life Science',
        'office': 'Office', 'residential': 'Residential', 'retail': 'Retail',
        'specialty': 'Specialty',
        'storage': 'Self-Storage', 'tower': 'Cell Towers'
    }[trend.subsector], trend.subsector) as sector,
    ifnull(map {
        'operating_income+da': 'Operating income + D&A',
        'pretax+interest+da': 'Pre-tax income + interest + D&A',
        'net_income+tax+interest+da': 'Net income + tax + interest + D&A',
        'net_income+interest+da (tax=0)': 'Net income + interest + D&A (no tax line)'
    }[latest_ebitda_method], latest_ebitda_method) as ebitda_basis
from company_trends trend left join basket using (ticker)
