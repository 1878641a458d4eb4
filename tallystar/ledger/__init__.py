"""Datasets derived directly from the inputs and shared by loads, audits and reports."""
