WITH {{ shared/ledger }}
SELECT month_end AS month_end_date, unnest(['ACTUAL', 'BUDGET']) AS scenario FROM calendar
EXCEPT
SELECT month_end_date, scenario FROM ledger
