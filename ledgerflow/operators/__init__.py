"""DataFrame-to-DataFrame operators over staged ledger tables."""
