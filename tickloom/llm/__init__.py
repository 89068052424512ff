"""Operators that prepare text corpora for training language models.

`queries` applies each operator to the tables in an input directory. Nothing outside this subpackage
imports it, so the rest of the library works without it or its dependencies.
"""
