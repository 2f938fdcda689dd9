"""Wallet payments: current and historical order states, time zone conversion and batch-to-ledger reconciliation."""
