"""Reusable scalar `Column` expressions.

They use only built-in functions and are independent of the session time zone.
"""
