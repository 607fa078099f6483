select cik, period_end, method_no::bigint as method_no, debt_method, list_sum(terms) as amount
from balance_sheet_wide, lateral (values
    (1, 'LongTermDebt', ltd, [ltd]),
    (2, 'LongTermDebtAndCapitalLeaseObligationsIncludingCurrent', ltd_cl_incl, [ltd_cl_incl]),
    (3, 'DebtAndCapitalLeaseObligations', debt_cap_lease, [debt_cap_lease]),
    (4, 'SeniorNotes+LineOfCredit+Secured+Unsecured', senior_notes_carried,
        [senior_notes_carried, line_of_credit, secured, unsecured]),
    (5, 'Secured+Unsecured', ifnull(secured, unsecured), [secured, unsecured]),
    (6, 'NotesAndLoansPayable', notes_loans, [notes_loans]),
    (7, 'DebtInstrumentCarryingAmount', debt_carrying, [debt_carrying]),
    (8, 'NotesPayable', notes_payable, [notes_payable]),
    (9, 'LongTermDebtAndCapitalLeaseObligations(noncurrent)', ltd_cl, [ltd_cl]),
    (10, 'LongTermDebtNoncurrent+Current', ltd_noncurrent, [ltd_noncurrent, ltd_current])
) formula (method_no, debt_method, required, terms)
where required is not null
