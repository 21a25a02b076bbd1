"""Directed multigraphs on plain DataFrames: degrees, PageRank, components and hop counts."""
