"""Writers for batch files, archives, quarantine tables and run reports.

All writers are safe to rerun after an interruption. They never clear a folder: each file is either
added or fully replaced by a newer version.
"""
