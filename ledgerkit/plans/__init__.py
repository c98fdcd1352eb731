"""DataFrame plans: marts, trial balance, report exchange, loading and audit."""
