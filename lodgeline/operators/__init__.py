"""Table-to-table operators: page selection, frontier expansion, extraction, search, display."""
