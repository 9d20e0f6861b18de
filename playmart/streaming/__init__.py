"""Structured Streaming jobs that keep warehouse tables up to date.

Log records can arrive days late and must not be dropped, so watermarks cannot be used to evict
state. Each job therefore keeps its state in warehouse tables, and each micro-batch reads only the
days it affects. Every write is keyed by its batch, so replaying a batch after a restart is
idempotent.

Each job takes a streaming DataFrame and returns the started query. Without an ``interval`` it
processes all available data and stops; with one, such as ``"5 minutes"``, it keeps running.
"""
