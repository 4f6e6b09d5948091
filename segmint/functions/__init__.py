"""Column builders: the campaign calendar and line and cell measures."""
