"""Financial analysis, reconciliation and forecasting."""
