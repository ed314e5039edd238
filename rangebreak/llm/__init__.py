"""Preparing training text at corpus scale: repeats, near-duplicates, leaks, secrets, tokens and classifiers.

Each module holds one operator on a documents table; ``queries`` applies each of them to a data
folder. Python workers receive Arrow batches and work on flat NumPy arrays; Spark partitions the
rows and moves everything that has to meet. Null texts count as empty texts throughout.
"""
