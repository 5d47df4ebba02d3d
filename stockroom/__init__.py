"""Set-based Spark jobs for a spare-parts warehouse and its goods notes.

The package reads the stock tables (sites, rooms, racks, shelves, parts, partners, staff,
notes, note lines, assignments and the audit log) from Parquet, answers the search forms
through two join views, applies batches of change requests as DataFrame operations, checks
keys, references and role rules, and keeps an audit trail and snapshots from which earlier
states can be rebuilt.
"""

__all__ = ["schema", "session"]
