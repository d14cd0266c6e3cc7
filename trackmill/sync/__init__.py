"""Incremental sync: team and document selection, merging and audit logging.

A *run* processes one poll. A *scope* is one entity type for one team, or one site-wide list; it
succeeds or fails independently. Teams and polls are handled as columns rather than in loops, so a *pass*
processes all pending polls for all teams with one merge per table.
"""
