"""Readers for the raw inputs: unpacked feed tables, zipped feed files, symbol lists and contract specifications."""
