"""DataFrame transformations that convert parsed payloads into rows for each warehouse table.

Rows to be merged include their source ``poll_no`` and ``team_key``, so that a sync can
count changes per poll and team.
"""
