"""Streaming versions of the audit, census and bed-return jobs.

Each job reads one table as a stream of files, keeps its state in the checkpoint
folder and writes a table; started again with the same checkpoint folder it resumes
where it stopped, without losing or repeating input.
"""
