"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and output.

Each operator takes and returns DataFrames. The subpackage builds on the library's session and file helpers, and
nothing else in the library depends on it.
"""
