"""Readers for landed tables, tester report files and tracker logs; table sinks."""
