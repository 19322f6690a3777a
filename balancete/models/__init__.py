"""Models trained on ledger data. Predictive models are evaluated on held-out data and persist their metrics."""
