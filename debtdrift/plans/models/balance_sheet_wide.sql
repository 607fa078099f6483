with sheets as (
    select cik, period_end, map_from_entries(list((concept, val))) as item
    from quarterly_balances
    group by all
)
select
    cik,
    period_end,
    item['Assets'] as total_assets,
    item['CashAndCashEquivalentsAtCarryingValue'] as cash,
    item['LongTermDebt'] as ltd,
    item['SecuredDebt'] as secured,
    item['UnsecuredDebt'] as unsecured,
    item['SeniorNotes'] as senior_notes,
    item['LineOfCredit'] as line_of_credit,
    item['LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities'] as ltd_cl_incl,
    item['NotesAndLoansPayable'] as notes_loans,
    item['DebtInstrumentCarryingAmount'] as debt_carrying,
    item['NotesPayable'] as notes_payable,
    item['DebtAndCapitalLeaseObligations'] as debt_cap_lease,
    item['LongTermDebtAndCapitalLeaseObligations'] as ltd_cl,
    item['LongTermDebtNoncurrent'] as ltd_noncurrent,
    item['LongTermDebtCurrent'] as ltd_current,
    last_value(item['SeniorNotes'] ignore nulls)
        over (partition by cik order by period_end rows 3 preceding) as senior_notes_carried
from sheets
