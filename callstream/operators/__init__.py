"""DataFrame-to-DataFrame operators: call measures, windows, joins, numbering and generation."""
