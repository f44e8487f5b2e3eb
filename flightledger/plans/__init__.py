"""End-to-end refresh plans: one scope, many triggers in one batch, full rebuilds."""
