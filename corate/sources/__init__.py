"""Readers and writers: typed tables, raw delimited lines, stored stages, text output."""
