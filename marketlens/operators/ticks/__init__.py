"""Equity trades and quotes. Ticks are ordered by ``time``, with ``seq`` breaking ties."""
