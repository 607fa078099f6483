-- The balances that add up to each total debt.
with formulas (debt_method, concepts) as (values
    ('LongTermDebtAndCapitalLeaseObligationsIncludingCurrent',
        ['LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities']),
    ('SeniorNotes+LineOfCredit+Secured+Unsecured',
        ['SeniorNotes', 'LineOfCredit', 'SecuredDebt', 'UnsecuredDebt']),
    ('Secured+Unsecured', ['SecuredDebt', 'UnsecuredDebt']),
    ('LongTermDebtAndCapitalLeaseObligations(noncurrent)',
        ['LongTermDebtAndCapitalLeaseObligations']),
    ('LongTermDebtNoncurrent+Current', ['LongTermDebtNoncurrent', 'LongTermDebtCurrent'])
),
wanted as (
    select quarter_id, cik, period_end, unnest(ifnull(concepts, [debt_method])) as concept
    from credit_ratios left join formulas using (debt_method)
    where total_debt is not null
)
select
    quarter_id, 'total_debt' as figure,
    concat(cik, '|', concept, '||', max(balance.period_end)) as fact_id, 1 as weight
from wanted join quarterly_balances balance using (cik, concept)
where balance.period_end = wanted.period_end
    or (concept = 'SeniorNotes' and balance.period_end < wanted.period_end)
group by quarter_id, cik, concept
