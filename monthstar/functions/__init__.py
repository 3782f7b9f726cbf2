"""Scalar column expressions: typing raw text and date arithmetic."""
