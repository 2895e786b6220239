"""Table builders and analytic queries, declared as DataFrame plans."""
