"""Batch jobs that write exports and maintain stored tables.

Each module defines a job that takes an output folder, and a query that runs the job in a scratch
folder and returns its output. A job writes only to its own subfolders of the output folder.
"""
