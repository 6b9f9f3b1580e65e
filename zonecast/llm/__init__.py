"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out) and the job that applies it to the tables of a folder.  Nothing outside this
package imports it.
"""
