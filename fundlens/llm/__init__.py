"""Operators that prepare document corpora for training language models."""

from fundlens.functions.shipping import ship_by_value

# Functions of this package run inside tasks on machines that may lack a copy of it.
ship_by_value(__name__)
