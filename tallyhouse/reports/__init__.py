"""Reports on sales, items, customers and receivables. No currency conversion is applied unless stated otherwise."""
