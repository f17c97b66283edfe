"""Operators and jobs that turn a document corpus into training data.

The modules here stand alone: nothing else in the library imports them.
"""
