"""Report definitions. Each lazily transforms a ledger into one DataFrame covering all shops and periods.

Plans perform no I/O; `balancete.jobs` runs them against an input folder and writes to an output folder.
"""
