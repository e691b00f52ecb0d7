"""Readers for the three input forms: wide history tables, the keyless static node
table, and keyed JSON message logs (archived or live)."""
