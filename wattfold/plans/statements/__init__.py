"""Finance reports derived from a settlement: balances, statements and alternative bill allocations."""
