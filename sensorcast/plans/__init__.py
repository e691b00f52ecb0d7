"""Composed jobs: the batch forecaster over wide history, and the message-log
backfills that reproduce the streaming results in one batch pass."""
