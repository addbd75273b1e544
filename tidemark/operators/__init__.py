"""DataFrame -> DataFrame operators: parsing, watermarks, windows, running
aggregates, routing, placement and text rendering."""
