"""The output of each refresh step as a separate table, alongside the input values it was computed from.

Use these tables to trace an incorrect published metric to the step that introduced the error.
"""
