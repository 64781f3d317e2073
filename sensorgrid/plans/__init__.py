"""The batch jobs and reports.

Each takes a session and the folder that holds the input tables, and returns a DataFrame. A job
that writes also takes an ``output`` folder. Without one it writes to scratch space, which suits
a trial run.
"""
