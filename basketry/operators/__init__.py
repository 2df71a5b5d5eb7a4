"""Analytic operators over typed invoice lines; each returns a lazy DataFrame."""
