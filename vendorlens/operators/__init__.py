"""DataFrame operators: filters, deduplication, group statistics, sketches and graph steps."""
