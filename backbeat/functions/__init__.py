"""Column expressions shared by the operators: text, time and JSON helpers.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation; none runs Python per row.
"""
