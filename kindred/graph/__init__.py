"""Algorithms for the neighbour graph and the bipartite user-item graph."""
