"""Scalar column expressions shared by the operators."""

from sellerlens.functions import arith, labels, parse

__all__ = ["arith", "labels", "parse"]
