"""Open receivables: reconciliation against invoice lines, and allocation to product categories."""
