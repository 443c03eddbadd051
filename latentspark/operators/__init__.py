"""Reusable table operators: bounded broadcasts, top-k, factorization, blocked all-pairs."""
