"""Runnable jobs: each reads the input tables under a root folder and returns a DataFrame.

Every function here takes ``(spark, root)`` and composes operators from
:mod:`custlens.operators`.  Jobs that write take their output folder from the
session's shared checkpoint root.
"""
