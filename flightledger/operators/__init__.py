"""DataFrame-to-DataFrame operators: facts, attribution, conflicts, audits, reconcile, triggers."""
