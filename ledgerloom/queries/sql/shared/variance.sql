actual - budget AS variance, (actual - budget)::DOUBLE / nullif(budget, 0)::DOUBLE AS variance_pct
