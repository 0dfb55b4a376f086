"""Billing rules that derive prices, totals, terms and routing. Load jobs never apply them to extracted rows."""
