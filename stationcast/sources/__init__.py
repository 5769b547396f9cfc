"""Readers for the input tables and the parsers of the station list,
fetch log, raw lines and observation archive."""
