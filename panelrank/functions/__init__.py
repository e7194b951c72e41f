"""Column-level building blocks: header normalisation, rule labels, arithmetic."""
