"""Quality checks over a stream of register rows.

The reconciliation itself is a batch recompute from full extracts; the rule
profiles, however, are row-local projections, so they apply unchanged to a
Structured Streaming source of register rows (see ``register_checks``).
"""
