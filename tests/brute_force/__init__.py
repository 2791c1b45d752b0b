"""Brute-force reference implementations in plain Python that share no code with the library.

Each function named after a query takes the loaded tables and yields that query's rows as tuples
in column order.
"""
