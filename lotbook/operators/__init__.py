"""DataFrame transformations for ledger accounting."""
