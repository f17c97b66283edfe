"""Distributed building blocks: current versions, shares, ranks, count expansion."""
