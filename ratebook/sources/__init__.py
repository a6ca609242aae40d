"""Readers and writers: input tables, ZIP archives, the warehouse and relational databases."""
