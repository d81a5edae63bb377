"""Structured Streaming versions of the analyses.

Each job reads an input table as a stream of files (in arrival order), keeps
its state in a checkpoint folder, and publishes results to an output folder
with writes that are idempotent per micro-batch, so a restarted stream neither
loses nor double-counts rows.  Calling a job runs it until the data available
now is processed and returns the published result.  Calling it again with the
same ``out_dir`` resumes from the checkpoint and processes only new files.
"""
