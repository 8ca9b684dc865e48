"""Analytics built on the indicators: allocations, reports, scenarios and debt terms."""
