"""Generic DataFrame operators with no vacancy-specific logic: record linkage, graphs, timelines and geometry."""
