"""The climate statistics, from ledger lines to published tables and report figures."""
