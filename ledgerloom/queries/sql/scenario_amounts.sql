WITH {{ shared/ledger }}
SELECT year, quarter, entity, cost_center, {{ shared/actual_and_budget }}, {{ shared/variance }}
FROM reported
GROUP BY year, quarter, entity, cost_center
